"""Test the report for a small export against hand-calculated expected values."""

import json
import re
import zipfile
from datetime import timedelta

import pytest

from dueboard import ReportRules
from dueboard.layout import COUNT_TABLES, SUMMARY_LABELS
from dueboard.operators.snapshots import as_snapshot
from dueboard.plans import reports
from dueboard.report import counts, tickets
from dueboard.report.bundle import build_reports
from dueboard.report.summary import compute_summary_kpis, summary_table
from tests.support.compare import collect_sorted_rows
from tests.support.tables import AS_OF, archive, make_snapshot

DUE_SOON_STATUS = "will be overdue tomorrow at 4"
FIELDS = "queue order_status region technician group_id group_class classification deadline".split()
TICKETS = [
    (
        "SSOD",
        "OPEN",
        "Битола",
        "T1",
        None,
        None,
        None,
        "14.01.2024 09:00:00",
        "overdue",
    ),
    (
        "SSOD",
        "OPEN",
        "Битола",
        "T1",
        None,
        None,
        None,
        "15.01.2024 10:00:00",
        "overdue",
    ),
    (
        "SSOD",
        "OPEN",
        "Битола",
        "T2",
        None,
        None,
        None,
        "15.01.2024 18:00:00",
        "not overdue",
    ),
    (
        "SSOD",
        None,
        "Битола",
        "T2",
        None,
        None,
        None,
        "16.01.2024 16:00:00",
        DUE_SOON_STATUS,
    ),
    (
        "SSOD",
        "OPEN",
        "Битола",
        "T2",
        None,
        None,
        None,
        "16.01.2024 16:00:01",
        "not overdue",
    ),
    (
        "SSOD",
        "OPEN",
        "Охрид",
        "T3",
        None,
        None,
        None,
        "01.02.2024 08:00:00",
        "not overdue",
    ),
    (
        "SSOD",
        "OPEN",
        "Охрид",
        None,
        None,
        None,
        None,
        "16.01.2024 09:00:00",
        DUE_SOON_STATUS,
    ),
    ("SSOD", "OPEN", "Охрид", "T3", None, None, None, "31.02.2024 09:00:00", "unknown"),
    (
        "SSOD",
        "ОТКАЖАН",
        "Охрид",
        "T3",
        None,
        None,
        None,
        "14.01.2024 09:00:00",
        "overdue",
    ),
    (
        "SSOD",
        "OPEN",
        "Охрид",
        "T3",
        "G1",
        "CABLE",
        None,
        "14.01.2024 12:00:00",
        "overdue",
    ),
    (
        "OTHER",
        "ОТКАЖАН",
        "Охрид",
        None,
        "G1",
        "CABLE",
        None,
        "16.01.2024 16:00:00",
        DUE_SOON_STATUS,
    ),
    (
        "CSOD",
        "OPEN",
        "Битола",
        None,
        "G2",
        "POWER",
        "FIBER",
        "16.01.2024 08:00:00",
        DUE_SOON_STATUS,
    ),
    (
        "SSOD",
        "OPEN",
        "Битола",
        "T1",
        "G2",
        "POWER",
        None,
        "20.01.2024 08:00:00",
        "not overdue",
    ),
    ("CSOD", "OPEN", "Битола", None, None, None, "FIBER", None, "unknown"),
    (
        "CSOD",
        None,
        "Охрид",
        None,
        None,
        None,
        "FIBER",
        "20.01.2024 08:00:00",
        "not overdue",
    ),
    (
        "CSOD",
        "OPEN",
        "Охрид",
        None,
        None,
        None,
        "COPPER",
        "14.01.2024 08:00:00",
        "overdue",
    ),
    ("CSOD", "OPEN", "Охрид", None, None, None, None, "14.01.2024 08:00:00", "overdue"),
    (
        "CSOD",
        "ОТКАЖАН",
        "Охрид",
        None,
        None,
        None,
        "COPPER",
        "14.01.2024 08:00:00",
        "overdue",
    ),
]
EXPECTED = {
    "backlog_matrix": [
        ("Битола", "T2", 0, 2, 1, 3),
        ("Битола", "T1", 1, 0, 0, 1),
        ("Битола - Вкупно", "", 1, 2, 1, 4),
        ("Охрид", "T3", 0, 0, 1, 1),
        ("Охрид - Вкупно", "", 0, 0, 1, 1),
        ("ВКУПНО", "", 1, 2, 2, 5),
    ],
    "overdue_today": [
        ("Битола", "T1", 2),
        ("Битола", "T2", 1),
        ("Битола - Вкупно", "", 3),
        ("Охрид", "T3", 1),
        ("Охрид - Вкупно", "", 1),
        ("ВКУПНО", "", 4),
    ],
    "group_outages": [
        ("Битола", "POWER", 1),
        ("Битола - Вкупно", "", 1),
        ("Охрид", "CABLE", 2),
        ("Охрид - Вкупно", "", 2),
        ("ВКУПНО", "", 3),
    ],
    "queue_breakdown": [("FIBER", 2), ("COPPER", 1), ("ВКУПНО", 3)],
}


@pytest.fixture(scope="module")
def export(spark):
    return archive(
        spark, make_snapshot(*(dict(zip(FIELDS, ticket)) for ticket in TICKETS))
    )


def test_ticket_tables(export):
    statuses = collect_sorted_rows(tickets.all_tickets(export), "row_no", "sla_status")
    assert [status for _, status in statuses] == [ticket[-1] for ticket in TICKETS]
    active_rows = collect_sorted_rows(tickets.active_tickets(export), "row_no")
    assert [row_no for (row_no,) in active_rows] == [1, 2, 3, 4, 5, 6, 7, 8, 10, 13]


@pytest.mark.parametrize("table", COUNT_TABLES, ids=lambda table: table.name)
def test_standalone_and_bundled_count_tables_match_expected(export, table):
    expected = [
        (report_row, *row) for report_row, row in enumerate(EXPECTED[table.name], 1)
    ]
    standalone_df = getattr(counts, table.name)(export.repartition(5), by=())
    assert collect_sorted_rows(standalone_df, "report_row", *table.columns) == expected
    assert (
        collect_sorted_rows(
            build_reports(export).table(table), "report_row", *table.columns
        )
        == expected
    )


def test_summary(export):
    expected = zip(range(1, 6), SUMMARY_LABELS.values(), ["10", "4", "2", "3", "40.0%"])
    assert collect_sorted_rows(
        summary_table(compute_summary_kpis(export, by=()), by=())
    ) == list(expected)


def test_summary_kpis_use_custom_rules_and_snapshot_time(export):
    rules = ReportRules(level3_queue="CSOD", cancelled_status="OPEN")
    later_snapshot_df = as_snapshot(export, AS_OF + timedelta(days=30))
    assert collect_sorted_rows(
        compute_summary_kpis(later_snapshot_df, rules=rules),
        "open_count",
        "due_today_count",
    ) == [(2, 2)]


def test_large_worklist_is_ranked_across_deadline_hours(spark):
    sort_keys = [(AS_OF + timedelta(seconds=37 * n), -n) for n in range(3_000)]
    sort_keys += [(AS_OF, 40_000 * n) for n in range(1, 20)]
    archive_df = archive(
        spark,
        make_snapshot(
            *({"deadline": str(deadline), "row_no": n} for deadline, n in sort_keys)
        ),
    )
    ranked = collect_sorted_rows(
        tickets.build_technician_worklists(archive_df),
        "list_rank",
        "deadline",
        "row_no",
    )
    assert ranked == [
        (rank, *ticket) for rank, ticket in enumerate(sorted(sort_keys), start=1)
    ]
