"""Test streaming jobs with out-of-order batches and restarts after a failure between write and commit."""

from datetime import timedelta
from random import Random

import pytest
from dueboard.sources.tables import read_table, stream_table
from dueboard.streaming.arrivals import ExportArrivals
from dueboard.streaming.boards import BacklogBoard, BreachAlerts, FaultArrivals
from dueboard.streaming.workbooks import WorkbookIngest
from tests.support.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.support.stops import list_data_files, stopping_after
from tests.support.tables import AS_OF, append_to_table, make_snapshot
from tests.support.times import parse_timestamp_reference
from tests.support.workbooks import parse_export_reference


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def pieces(spark, awkward_dir):
    def split_into_batches(table_name, num_batches):
        rows = read_table(spark, awkward_dir, table_name).toArrow().to_pylist()
        Random(0).shuffle(rows)
        return [rows[start::num_batches] for start in range(num_batches)]

    return split_into_batches


@pytest.fixture
def stream(spark, landing):
    return lambda table_name: stream_table(
        spark, str(landing), table_name, files_per_batch=1
    )


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (BreachAlerts, "alerts", "stream_breach_alerts"),
        (BacklogBoard, "board", "stream_current_backlog"),
        (FaultArrivals, "faults", "stream_fault_arrivals"),
    ],
)
def test_boards_match_sql_after_restart(
    spark, awkward_dir, landing, out, pieces, stream, job_type, table, statement
):
    for batch in pieces("ticket_rows", 3):
        append_to_table(landing, "ticket_rows", batch)
    job = job_type(spark, out)
    with stopping_after(table, writes=2):
        job.start(stream("ticket_rows")).awaitTermination()
    job.start(stream("ticket_rows")).awaitTermination()
    assert_matches_reference_sql(job.read(), awkward_dir, statement)


def test_alert_is_not_rewritten_while_ticket_stays_overdue(spark, landing, out, stream):
    alerts = BreachAlerts(spark, out)
    files_per_run = []
    for day in range(2):
        append_to_table(
            landing, "ticket_rows", make_snapshot({}, as_of=AS_OF + timedelta(days=day))
        )
        alerts.start(stream("ticket_rows")).awaitTermination()
        files_per_run.append(list_data_files(out))
    assert files_per_run[0] == files_per_run[1]
    assert collect_sorted_rows(alerts.read(), "first_as_of") == [(AS_OF,)]


def test_newer_snapshot_without_eligible_tickets_clears_mailbox_backlog(
    spark, landing, out, stream
):
    append_to_table(
        landing, "ticket_rows", make_snapshot({}) + make_snapshot({}, mailbox_id=2)
    )
    board = BacklogBoard(spark, out)
    board.start(stream("ticket_rows")).awaitTermination()
    append_to_table(
        landing,
        "ticket_rows",
        make_snapshot({"queue": "FIELD"}, as_of=AS_OF + timedelta(days=2)),
    )
    board.start(stream("ticket_rows")).awaitTermination()
    append_to_table(
        landing, "ticket_rows", make_snapshot({}, as_of=AS_OF + timedelta(days=1))
    )
    board.start(stream("ticket_rows")).awaitTermination()
    assert collect_sorted_rows(board.read()) == [(2, "North", AS_OF, 1, 0, 0)]


def test_each_workbook_is_ingested_exactly_once(spark, landing, out, pieces, stream):
    def get_expected_summary(file):
        export = parse_export_reference(file["content"])
        if not export or not export.is_usable:
            return ("too_narrow" if export else "unreadable", 0, 0, 0)
        deadlines = [
            parse_timestamp_reference(ticket["deadline"] or "")
            for ticket in export.tickets
            if ticket["queue"] == "SSOD" and ticket["order_status"] != "ОТКАЖАН"
        ]
        overdue = [
            deadline for deadline in deadlines if deadline and deadline <= file["as_of"]
        ]
        return ("loaded", len(export.rows), len(deadlines), len(overdue))

    expected = []
    for batch in pieces("workbook_files", 2):
        append_to_table(landing, "workbook_files", batch)
        expected += [
            (f["file_id"], f["mailbox_id"], f["as_of"], *get_expected_summary(f))
            for f in batch
        ]
    ingest = WorkbookIngest(spark, out)
    with stopping_after("ingested_files", writes=2):
        ingest.start(stream("workbook_files")).awaitTermination()
    ingest.start(stream("workbook_files")).awaitTermination()

    assert collect_sorted_rows(ingest.summary()) == sorted(expected)
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{out}/file_quarantine"), "file_id", "status"
    )
    assert quarantined == [
        (row[0], row[3]) for row in sorted(expected) if row[3] != "loaded"
    ]


def test_stream_stream_join_matches_in_any_arrival_order(
    spark, awkward_dir, landing, out, pieces, stream
):
    arrivals = ExportArrivals(spark, out)
    table_names = ("message_pages", "attachment_pages")
    mailboxes_df = read_table(spark, awkward_dir, "mailboxes")
    for batches in zip(*(pieces(table_name, 2) for table_name in table_names)):
        for table_name, batch in zip(table_names, batches):
            append_to_table(landing, table_name, batch)
        arrivals.start(*map(stream, table_names), mailboxes_df).awaitTermination()
    assert_matches_reference_sql(arrivals.read(), awkward_dir, "stream_export_arrivals")
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
