"""Boundary-case tests for the analytics queries, using tiny archives and hand-computed results."""

from datetime import timedelta

import pytest

from dueboard.analytics import (
    backlog,
    changes,
    faults,
    lifecycles,
    outages,
    quality,
    technicians,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import AS_OF, archive, make_snapshot


def day(offset):
    """Return the snapshot timestamp ``offset`` days after ``AS_OF``. Day 0 is a Monday."""
    return AS_OF + timedelta(days=offset)


def text(**offset):
    return f"{AS_OF + timedelta(**offset):%d.%m.%Y %H:%M:%S}"


def make_tickets(ticket_ids, **columns):
    return [{"ticket_id": ticket_id, **columns} for ticket_id in ticket_ids]


@pytest.fixture
def history(spark):
    """Return a factory that builds an archive from daily ticket lists. None means no export."""

    def build_archive(*days):
        snapshots = (
            (n, tickets) for n, tickets in enumerate(days) if tickets is not None
        )
        return archive(
            spark, *(make_snapshot(*tickets, as_of=day(n)) for n, tickets in snapshots)
        )

    return build_archive


def test_detects_consecutive_truncated_exports_but_not_sustained_drop(history):
    df = history(*([{}] * size for size in (100, 10, 10, 100, 10, 10)))
    assert collect_sorted_rows(quality.detect_truncated_exports(df)) == [
        (1, day(n), 100, 90, 0.9) for n in (1, 2)
    ]


def test_duplicate_tickets_are_compared_column_by_column(history):
    variants = [{}, {}, {"col_d": ""}, {"col_f": ""}, {"queue": "CSOD"}]
    df = history(
        [{"ticket_id": "A", **overrides} for overrides in variants]
        + make_tickets(["B", None, None])
    )
    assert collect_sorted_rows(quality.find_duplicate_tickets(df)) == [
        (1, AS_OF, "A", 5, 1, 4, 3)
    ]


def test_repeat_fault_window_is_720_hours_inclusive(history):
    times = [
        text(),
        text(hours=720),
        text(hours=1440, seconds=1),
        text(hours=1440, seconds=1),
    ]
    tickets = [
        {"line_id": line_id, "reported_at": ts}
        for line_id in ("7", "0000000")
        for ts in times
    ]
    result_df = faults.find_repeat_faults(history(tickets))
    assert collect_sorted_rows(result_df) == [(1, "T2", "7", day(30), 1, "T1", 720.0)]


def test_burst_gap_is_60_minutes_inclusive(history):
    times = [*(text(hours=hour) for hour in range(5)), text(hours=5, seconds=1)]
    tickets = [{"reported_at": ts, "line_id": str(n % 2)} for n, ts in enumerate(times)]
    linked = {"reported_at": text(hours=4, minutes=30), "group_id": ""}
    result_df = faults.detect_unlinked_fault_bursts(history([*tickets, linked]))
    assert collect_sorted_rows(result_df) == [
        (1, "North", AS_OF, AS_OF + timedelta(hours=4), 5, 2)
    ]


def test_tied_technicians_share_a_rank(history):
    df = history([{"technician": name} for name in "AAABBCCDDE"])
    actual = collect_sorted_rows(
        technicians.rank_overdue_technicians(df), "technician", "week_rank"
    )
    assert actual == [("A", 1), ("B", 2), ("C", 2), ("D", 2)]


def test_missing_day_ends_streak(history):
    overdue = [{}]
    df = history(
        overdue,
        overdue * 2,
        overdue,
        None,
        overdue,
        overdue,
        None,
        overdue,
        overdue,
        overdue,
    )
    result_df = technicians.find_overdue_streaks(df)
    assert collect_sorted_rows(
        result_df, "streak_start", "streak_days", "peak_total", "ongoing"
    ) == [
        (day(0).date(), 3, 2, False),
        (day(7).date(), 3, 1, True),
    ]


def test_workload_counts_every_active_row(history):
    tickets = [{}, {"group_id": "-"}, {"queue": None}, {"order_status": "ОТКАЖАН"}]
    result_df = technicians.compute_technician_workload(
        history([*tickets, {"technician": "Crew 2"}])
    )
    assert [row[3:] for row in collect_sorted_rows(result_df)] == [
        ("Crew 1", 1, 1, 1, 3, 0.75),
        ("Crew 2", 1, 0, 0, 1, 0.25),
    ]


def test_kpi_trend_treats_missing_day_as_null(history):
    result_df = backlog.kpi_trend(history([{}], [{}] * 3, *[None] * 5, [{}] * 6))
    assert collect_sorted_rows(
        result_df, "open_count", "day_change", "week_change", "open_mean_7d"
    ) == [
        (1, None, None, 1.0),
        (3, 2, None, 2.0),
        (6, None, 5, 4.5),
    ]


def test_spike_requires_a_week_of_history_and_twice_the_median(history):
    result_df = backlog.detect_backlog_spikes(
        history(*([{}] * size for size in [6] * 6 + [30, 11, 12]))
    )
    assert collect_sorted_rows(result_df) == [(1, day(8).date(), "North", 12, 6.0, 8)]


def test_age_buckets_include_lower_bound(history):
    df = history(
        [
            {"deadline": text(hours=-hours_overdue)}
            for hours_overdue in (0, 0.5, 24, 72, 168)
        ]
    )
    assert collect_sorted_rows(backlog.overdue_ageing(df))[0][3:] == (
        4,
        1,
        1,
        1,
        1,
        48.0,
        168.0,
    )


def test_median_age_is_exact_for_large_region_with_distinct_deadlines(history):
    df = history([{"deadline": text(seconds=-90 * n)} for n in range(1, 3_001)])
    actual = collect_sorted_rows(
        backlog.overdue_ageing(df), "breached", "median_hours", "max_hours"
    )
    assert_same_rows(actual, [(3_000, 1_500.5 / 40, 75.0)])


def test_reopening_requires_absence_from_a_snapshot(history):
    df = history(
        make_tickets("AB"),
        None,
        make_tickets("A"),
        make_tickets("AB"),
        make_tickets("A"),
    )
    result_df = lifecycles.build_ticket_lifecycles(df)
    assert collect_sorted_rows(
        result_df, "ticket_id", "sightings", "reopenings", "cleared_at"
    ) == [
        ("A", 4, 0, None),
        ("B", 2, 1, day(4)),
    ]


def test_open_tickets_are_censored_in_the_survival_curve(history):
    df = history(
        *(
            make_tickets(ticket_ids, category="TV")
            for ticket_ids in ("Z", "ABC", "BCD", "CD")
        )
    )
    expected = [("TV", 1, 4, 1, 1, 0.75), ("TV", 2, 2, 1, 1, 0.375)]
    assert_same_rows(
        collect_sorted_rows(lifecycles.compute_ticket_survival_curve(df)), expected
    )


def test_sla_outcome_is_unknown_when_deadline_is_between_last_seen_and_cleared(history):
    deadlines = [text(), text(hours=1), text(days=1), text(days=2), text(days=3), None]
    df = history([{"deadline": deadline} for deadline in deadlines], make_tickets("X"))
    result_df = lifecycles.compute_weekly_sla_compliance(df)
    assert collect_sorted_rows(result_df) == [
        (1, AS_OF.date(), "North", 6, 3, 1, 1, 1, 0.75)
    ]


def test_backlog_flow_reconciles_with_backlog_change(history):
    before = make_tickets("ABC") + make_tickets("D", queue="CSOD")
    result_df = changes.backlog_flow(
        history(before, make_tickets("ADEF") + make_tickets("B", queue="CSOD"))
    )
    assert collect_sorted_rows(result_df) == [(1, day(1), day(0), 3, 2, 1, 1, 1, 4)]


def test_snapshot_diff_ignores_reformatted_deadline(history):
    after = make_tickets("A", deadline="2024-01-01T8:00") + make_tickets(
        "BD", region=None
    )
    result_df = changes.snapshot_changes(history(make_tickets("ABC"), after))
    assert collect_sorted_rows(
        result_df, "ticket_id", "change_kind", "changed_fields"
    ) == [
        ("B", "changed", ["region"]),
        ("C", "removed", []),
        ("D", "added", []),
    ]


def test_return_to_earlier_queue_counts_as_bounce(history):
    df = history(
        *(make_tickets("A", queue=queue) for queue in ("SSOD", None, "CSOD", "SSOD"))
    )
    assert collect_sorted_rows(changes.summarize_queue_handoffs(df)) == [
        (1, "CSOD", "SSOD", 1, 1, 1, 24.0),
        (1, "SSOD", "CSOD", 1, 1, 0, 48.0),
    ]


def test_extending_expired_deadline_is_flagged_as_hiding_breach(history):
    df = history(*(make_tickets("A", deadline=text(days=days)) for days in (1, 5, 6)))
    actual = collect_sorted_rows(
        changes.deadline_changes(df), "change_no", "shift_hours", "hides_breach"
    )
    assert actual == [(1, 96.0, True), (2, 24.0, False)]


def test_suggests_largest_outage_overlapping_fault(history):
    report_hours = {"small": (0, 9), "large": (5, 6, 9)}
    linked = [
        {"group_id": g, "reported_at": text(hours=h)}
        for g in report_hours
        for h in report_hours[g]
    ]
    times = {"A": text(), "B": text(hours=9), "C": text(hours=9, seconds=1)}
    unlinked = [
        {"ticket_id": ticket_id, "reported_at": ts} for ticket_id, ts in times.items()
    ]
    actual = collect_sorted_rows(
        outages.find_outage_link_candidates(history(linked + unlinked))
    )
    assert [row[3:] for row in actual] == [("A", 1, "small", 2), ("B", 2, "large", 3)]


def test_outage_clustering_ignores_placeholder_line_id(history):
    edges = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("c", "2"),
        ("c", "0000000"),
        ("d", "0000000"),
    ]
    result_df = outages.cluster_outages(
        history([{"group_id": g, "line_id": n} for g, n in edges])
    )
    assert collect_sorted_rows(result_df) == [
        *((1, group, "a", 3, 2) for group in "abc"),
        (1, "d", "d", 1, 0),
    ]
