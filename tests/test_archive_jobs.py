"""Tests for the archive, derived table and data quality jobs, including reruns and failures."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from dueboard.jobs import findings
from dueboard.jobs.archive import TicketArchive
from dueboard.jobs.assignments import AssignmentHistory
from dueboard.jobs.ticket_state import TicketState
from dueboard.plans import batch_jobs
from dueboard.sources.tables import read_archive
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
    query_sorted_rows,
)
from tests.support.stops import list_data_files, stopping_after
from tests.support.tables import (
    AS_OF,
    archive,
    make_dataframe,
    make_page,
    make_saved_file,
    make_snapshot,
)
from tests.support.times import parse_timestamp_reference
from tests.support.workbooks import build_export_workbook, parse_export_reference


@pytest.fixture(scope="module")
def usable_files(awkward_dir):
    files = query_sorted_rows(
        awkward_dir, "SELECT file_id, mailbox_id, as_of, content FROM workbook_files"
    )
    parsed = (
        (*metadata, parse_export_reference(content)) for *metadata, content in files
    )
    return [
        (*metadata, export.tickets)
        for *metadata, export in parsed
        if export and export.is_usable
    ]


def test_merge_matches_reference_implementation(spark, awkward_dir, usable_files):
    sql = """SELECT mailbox_id, as_of, count(*), count(DISTINCT ticket_id), count(deadline)
             FROM ${shared/rows} GROUP BY ALL"""
    counts_before = {row[:2]: row[2:] for row in query_sorted_rows(awkward_dir, sql)}
    expected = {
        key: ("kept", None, counts[0], *counts) for key, counts in counts_before.items()
    }
    for file_id, mailbox_id, as_of, tickets in usable_files:
        expected[mailbox_id, as_of] = (
            "replaced" if (mailbox_id, as_of) in counts_before else "inserted",
            file_id,
            counts_before.get((mailbox_id, as_of), [0])[0],
            len(tickets),
            len({ticket["ticket_id"] for ticket in tickets} - {None}),
            sum(
                bool(parse_timestamp_reference(ticket["deadline"] or ""))
                for ticket in tickets
            ),
        )
    result_df = batch_jobs.merge_exports_into_archive(spark, awkward_dir)
    assert_same_rows(
        collect_sorted_rows(result_df), (key + value for key, value in expected.items())
    )


def test_interrupted_or_repeated_merge_does_not_lose_or_duplicate_rows(spark, tmp_path):
    def make_files_df(file_id, *tickets):
        return make_dataframe(
            spark,
            "workbook_files",
            [make_saved_file(file_id, build_export_workbook(*tickets))],
        )

    seed_df = archive(spark, make_snapshot({}, {}), make_snapshot({}, mailbox_id=2))
    ticket_archive = TicketArchive(spark, str(tmp_path))
    ticket_archive.seed(seed_df)
    with stopping_after("archive"):
        ticket_archive.merge(make_files_df(5, {"ticket_id": "corrected"}))
    ticket_archive.seed(seed_df)
    ticket_archive.merge(make_files_df(5, {"ticket_id": "corrected"}))
    assert collect_sorted_rows(
        ticket_archive.rows.read(), "mailbox_id", "ticket_id"
    ) == [(1, "corrected"), (2, "T1")]

    files_before = list_data_files(tmp_path)
    ticket_archive.merge(
        make_files_df(5, {"ticket_id": "corrected"}).union(
            make_files_df(4, {"ticket_id": "older"})
        )
    )
    assert list_data_files(tmp_path) == files_before

    ticket_archive.merge(make_files_df(6))
    assert collect_sorted_rows(
        ticket_archive.rows.read(), "mailbox_id", "ticket_id"
    ) == [(2, "T1")]


def test_ticket_state_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    df = read_archive(spark, awkward_dir)
    state = TicketState(spark, str(tmp_path))
    days = [
        day
        for (day,) in collect_sorted_rows(
            df.select(col("landed_at").cast("date")).distinct()
        )
    ]
    with stopping_after("ticket_state", writes=2):
        state.catch_up(df, days_per_batch=6)
    assert state.catch_up(df, days_per_batch=5) == days[6:]
    assert state.catch_up(df) == []
    state.apply(df.filter(col("row_no") > 250))
    assert_matches_reference_sql(state.read(), awkward_dir, "upsert_ticket_state")


def test_assignment_history_handles_incremental_late_and_partial_snapshots(
    spark, awkward_dir, tmp_path
):
    df = read_archive(spark, awkward_dir)
    history = AssignmentHistory(spark, str(tmp_path))
    day = col("as_of").cast("date").cast("string")
    is_missing = (day == "2024-03-25") | ((day == "2024-03-27") & (col("row_no") > 250))
    history.merge(df.filter((day < "2024-03-29") & ~is_missing))
    history.merge(df.filter(day == "2024-03-29"))
    with pytest.raises(ValueError, match="late snapshot"):
        history.merge(df.filter(day == "2024-03-25"))
    with stopping_after("assignments"):
        history.merge(df)
    history.merge(df)
    assert_matches_reference_sql(
        history.read(), awkward_dir, "ticket_assignment_history"
    )

    files_before = list_data_files(tmp_path)
    history.merge(df)
    assert list_data_files(tmp_path) == files_before


def test_merging_later_week_does_not_rewrite_closed_history_partition(spark, tmp_path):
    days = [AS_OF + timedelta(days=day) for day in (0, 1, 14)]
    earlier_df = archive(
        spark,
        make_snapshot({}, {}),
        make_snapshot({"technician": "Crew 2"}, as_of=days[1]),
    )
    later_df = archive(spark, make_snapshot({"ticket_id": "T2"}, as_of=days[2]))
    history = AssignmentHistory(spark, str(tmp_path))
    history.merge(earlier_df)
    files_before = list_data_files(tmp_path, f"week={AS_OF.date()}")
    history.merge(later_df)

    assert list_data_files(tmp_path, f"week={AS_OF.date()}") == files_before
    assert collect_sorted_rows(
        history.read(), "ticket_id", "version_no", "valid_from", "valid_to"
    ) == [
        ("T1", 1, days[0], days[1]),
        ("T1", 2, days[1], days[2]),
        ("T2", 1, days[0], days[1]),
        ("T2", 2, days[2], None),
    ]


def test_row_findings_keep_raw_values_and_are_cleared_when_day_is_corrected(
    spark, tmp_path
):
    invalid = make_snapshot({"deadline": "soon"})
    next_day = make_snapshot({"region": None}, as_of=AS_OF + timedelta(days=1))
    findings.record_invalid_rows(archive(spark, invalid, next_day), str(tmp_path))
    corrected = make_snapshot({}, as_of=AS_OF + timedelta(days=1))
    findings_df = findings.record_invalid_rows(archive(spark, corrected), str(tmp_path))
    assert collect_sorted_rows(findings_df, "deadline", "reasons") == [
        ("soon", ["bad_deadline"])
    ]


def test_quarantined_pages_keep_raw_body(spark, tmp_path):
    message_pages_df = make_dataframe(
        spark, "message_pages", [make_page(1, "<html>"), make_page(2, [])]
    )
    attachment_pages_df = make_dataframe(
        spark, "attachment_pages", [make_page(1, "{}", message_id="m")] * 2
    )
    quarantined_df = findings.quarantine_mail_pages(
        message_pages_df, attachment_pages_df, str(tmp_path)
    )
    assert collect_sorted_rows(quarantined_df, "body", "reason", "copies") == [
        ("<html>", "malformed", 1),
        ("{}", "no_list", 2),
    ]
