import os
from datetime import timedelta

import pytest

from dueboard.cli import main
from dueboard.plans.catalog import all_queries
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    AS_OF,
    make_attachment,
    make_mailbox,
    make_message,
    make_page,
    run,
    make_saved_file,
    make_snapshot,
    write_tables,
)
from tests.support.workbooks import build_export_workbook

EXPORT_WORKBOOK = build_export_workbook({"ticket_id": "T9", "queue": "SSOD"})


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a minimal synthetic dataset for a single mailbox."""
    return write_tables(
        tmp_path_factory.mktemp("data"),
        ticket_rows=make_snapshot(
            {"reported_at": "01.01.2024"}, {"queue": "FIELD", "region": None}
        ),
        workbook_files=[
            make_saved_file(1, EXPORT_WORKBOOK, as_of=AS_OF + timedelta(days=1))
        ],
        mailboxes=[make_mailbox(1)],
        subscriptions=[{"mailbox_id": 1, "list_pos": 0, "alias": "lead"}],
        report_runs=[run(1)],
        message_pages=[make_page(1, [make_message("m", AS_OF)])],
        attachment_pages=[
            make_page(
                1, [make_attachment("export.xlsx", EXPORT_WORKBOOK)], message_id="m"
            )
        ],
    )


@pytest.fixture
def command(spark, data_dir, tmp_path):
    def run_cli(command_line):
        main(
            [*command_line.split(), "--data", data_dir, "--out", str(tmp_path / "out")]
        )
        return tmp_path / "out"

    return run_cli


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())


@pytest.mark.parametrize(
    ("line", "table", "row_count"),
    [
        ("query summary_table", "", 5),
        ("cycle --message-limit 0", "run_reports/outbox", 1),
        ("fetch --spreadsheet-suffixes .XLSX", "daily_exports", 1),
        ("correct", "daily_reports/all_tickets", 3),
        ("track", "assignments", 2),
        ("stream faults", "faults", 4),
    ],
)
def test_commands_write_output_tables(spark, command, line, table, row_count):
    assert spark.read.parquet(str(command(line) / table)).count() == row_count


def test_backfill_with_custom_rules_then_publish_and_export(spark, command):
    command("backfill --first 2024-01-15 --level3-queue FIELD")
    command("publish --day 2024-01-15")
    command("deliveries --purge")
    out_dir = command("export")
    active_df = spark.read.parquet(str(out_dir / "daily_reports/active_tickets"))
    assert collect_sorted_rows(active_df, "queue") == [("FIELD",)]
    assert spark.read.parquet(str(out_dir / "daily_reports/outbox")).count() == 1
    assert len(list(out_dir.rglob("*.xlsx"))) == 1


def test_bundle_reads_workbooks_from_directory(spark, command, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "today.xlsx").write_bytes(EXPORT_WORKBOOK)
    out_dir = command(f"bundle --xlsx --files {tmp_path / 'saved'}")
    tickets_df = spark.read.parquet(str(out_dir / "file_reports/all_tickets"))
    assert collect_sorted_rows(tickets_df, "ticket_id") == [("T9",)]
    assert (
        len(list(out_dir.glob("file_workbooks/file_id=*/mailbox_id=0/Lista*.xlsx")))
        == 1
    )


def test_stream_ingests_workbooks_from_directory(spark, command, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "_under.xlsx").write_bytes(EXPORT_WORKBOOK)
    for name in ("monday.xlsx", "years old.xlsx"):
        (tmp_path / "saved" / name).write_bytes(EXPORT_WORKBOOK)
        if name == "years old.xlsx":
            os.utime(tmp_path / "saved" / name, (1e9, 1e9))
        out_dir = command(f"stream workbooks --files {tmp_path / 'saved'}")
    assert spark.read.parquet(str(out_dir / "ingested_tickets")).count() == 3


def test_jobs_can_read_the_merged_archive(spark, command):
    out_dir = command("merge")
    command(f"validate --archive {out_dir}")
    command(f"backfill --archive {out_dir} --first 2024-01-16")
    invalid_df = spark.read.parquet(str(out_dir / "row_findings"))
    assert collect_sorted_rows(invalid_df, "ticket_id") == [("T2",), ("T9",)]
    report_df = spark.read.parquet(str(out_dir / "daily_reports/all_tickets"))
    assert collect_sorted_rows(report_df, "ticket_id") == [("T9",)]
