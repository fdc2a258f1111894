"""Tests for the physical plan properties that determine how queries scale."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from dueboard.analytics import backlog, changes
from dueboard.functions.times import is_in_dates
from dueboard.operators.snapshots import (
    snapshot_calendar,
    filter_snapshot_days,
    ticket_transitions,
)
from dueboard.plans import (
    drilldowns,
    histories,
    mail,
    predictions,
    quality,
    reports,
    trends,
)
from dueboard.plans.catalog import all_queries
from dueboard.session import ROWS_PER_TASK_SETTING, materialize
from dueboard.sources.tables import read_archive
from tests.support.compare import collect_sorted_rows
from tests.support.tables import AS_OF, archive, make_snapshot

QUERY_MODULES = {
    module.__name__
    for module in (reports, drilldowns, mail, quality, trends, histories)
}
QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in QUERY_MODULES
}


@pytest.fixture
def plan_of(spark, awkward_dir, configure, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(name):
        QUERIES[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_no_forced_broadcast_cross_join_single_partition_or_python_udf(plan_of, name):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("all_tickets", 0),
        ("summary_table", 1),
        ("first_spreadsheet", 1),
        ("approx_chronic_lines", 1),
        ("backlog_matrix", 2),
        ("queue_breakdown", 2),
        ("stacked_report_rows", 2),
        ("region_label_runs", 2),
        ("html_tables", 2),
        ("report_digest", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_join(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "Join" not in plan


@pytest.mark.parametrize("name", ["backlog_matrix", "report_digest", "due_by_today"])
def test_each_deadline_is_parsed_once(plan_of, name):
    assert plan_of(name).count("regexp_replace(deadline") == 1


def test_overdue_ageing_parses_each_deadline_once_for_materialized_counts(
    plan_of, monkeypatch
):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(backlog, "materialize", explain_and_materialize)
    assert plan_of("overdue_ageing").count("regexp_replace(deadline") == 1


def test_report_digest_prunes_remark_column(plan_of):
    assert "last_remark" not in plan_of("report_digest")


def test_queue_filter_is_pushed_down(plan_of):
    assert re.search(r"PushedFilters: \[.*\(queue,SSOD\)", plan_of("active_tickets"))


@pytest.mark.parametrize(
    "name", ["deadline_changes", "read_messages", "read_attachments"]
)
def test_partial_deduplication_runs_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


def test_page_json_is_parsed_once(plan_of):
    assert plan_of("read_messages").count("from_json") == 1


def test_date_filters_are_pushed_down_as_ranges(spark, awkward_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)
    archive_df = read_archive(spark, awkward_dir)
    days = [date(2024, 3, 25), date(2024, 3, 27)]
    filter_snapshot_days(archive_df, days).filter(
        is_in_dates("landed_at", days)
    ).explain()
    pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
    for column in ("as_of", "landed_at"):
        assert f"GreaterThanOrEqual({column},2024-03-25" in pushed_filters
        assert f"LessThanOrEqual({column},2024-03-27" in pushed_filters


def test_backlog_cube_partition_count_scales_with_row_count(
    spark, awkward_dir, plan_of, configure
):
    configure(ROWS_PER_TASK_SETTING, 1)
    row_count = read_archive(spark, awkward_dir).count()
    assert f", {row_count}), REPARTITION_BY_NUM" in plan_of("backlog_cube")


def test_markov_chain_partition_count_scales_with_row_count(
    spark, awkward_dir, configure, capsys
):
    configure(ROWS_PER_TASK_SETTING, 1)
    row_count = read_archive(spark, awkward_dir).count()
    predictions.expected_days_to_clear(spark, awkward_dir).explain()
    assert capsys.readouterr().out.count(f", {row_count}), REPARTITION_BY_NUM") == 2


def test_status_transitions_repartition_duplicates_and_keep_first_row(
    spark, configure, capsys
):
    def count_transitions(*tickets):
        snapshots = (
            make_snapshot(*tickets, as_of=AS_OF + timedelta(days=n)) for n in (0, 1)
        )
        return changes.status_transitions(archive(spark, *snapshots))

    configure(ROWS_PER_TASK_SETTING, 1)
    first_row = {"ticket_id": "a", "row_no": 2}
    duplicates = (
        {"ticket_id": "a", "row_no": n * 10**6, "deadline": None} for n in range(1, 5)
    )
    transitions_df = count_transitions(*duplicates, first_row)
    transitions_df.explain()
    assert capsys.readouterr().out.count(", 10), REPARTITION_BY_NUM") == 2
    assert collect_sorted_rows(transitions_df) == collect_sorted_rows(
        count_transitions(first_row)
    )


@pytest.mark.parametrize(
    "name", ["status_transitions", "snapshot_changes", "backlog_flow"]
)
def test_large_calendar_join_has_bounded_partition_sizes(
    spark, awkward_dir, configure, capsys, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(ROWS_PER_TASK_SETTING, 1)
    row_count = read_archive(spark, awkward_dir).count()
    QUERIES[name](spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    shuffles = re.findall(r"Exchange\nInput .*ticket_id.*\nArguments: (.*)", plan)
    for shuffle in shuffles:
        assert f", {row_count}), REPARTITION_BY_NUM" in shuffle
        assert re.search("_block|ticket_id", shuffle)
    assert len(shuffles) == 2


def test_ticket_transitions_match_tickets_across_row_blocks(spark, configure):
    def make_daily_snapshot(day, *tickets):
        rows = (
            dict(zip(("ticket_id", "row_no", "queue"), ticket)) for ticket in tickets
        )
        return make_snapshot(*rows, as_of=AS_OF + timedelta(days=day))

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(ROWS_PER_TASK_SETTING, 1)
    archive_df = archive(
        spark,
        make_daily_snapshot(
            0,
            ("a", 10**6, "copy"),
            ("a", 3, "copy"),
            ("a", 2, "old"),
            ("b", 10**7, "left"),
        ),
        make_daily_snapshot(
            1,
            ("a", 10**12, "copy"),
            ("a", 10**9, "new"),
            ("c", -1, "came"),
            ("d", None, "x"),
        ),
    )
    transitions_df = ticket_transitions(
        archive_df, snapshot_calendar(archive_df), col("queue")
    )
    assert sorted(
        map(tuple, transitions_df.select("ticket_id", "before", "after").collect())
    ) == [
        ("a", "old", "new"),
        ("b", "left", None),
        ("c", None, "came"),
        ("d", None, None),
    ]
