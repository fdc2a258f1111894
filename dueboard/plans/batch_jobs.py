"""Queries that run each batch job from scratch and summarise its stored output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dueboard.functions.times import to_calendar_date
from dueboard.intake.exports import StoredMail
from dueboard.jobs import handouts
from dueboard.jobs.archive import TicketArchive
from dueboard.jobs.assignments import AssignmentHistory
from dueboard.jobs.backfill import backfill_reports, rebuild_days
from dueboard.jobs.bundles import build_report_bundles
from dueboard.jobs.corrections import CorrectedHistory
from dueboard.jobs.cycle import DailyCycle
from dueboard.jobs.delivery import delivery_status, record_undelivered
from dueboard.jobs.fetch import fetch_daily_exports
from dueboard.jobs.publish import Outbox
from dueboard.jobs.purge import purge_delivered, get_file_retention_status
from dueboard.jobs.ticket_state import TicketState
from dueboard.layout import (
    GROUP_OUTAGES,
    QUEUE_BREAKDOWN,
    REPORT_TABLES,
    SNAPSHOT_KEY,
    SUMMARY,
    ReportTable,
    get_report_table,
)
from dueboard.operators.shaping import union_by_name
from dueboard.report import digest
from dueboard.report.bundle import build_reports
from dueboard.report.recipients import mailing_lists
from dueboard.session import materialize, new_scratch_path
from dueboard.sinks.report_store import ReportStore
from dueboard.sources.tables import read_archive, read_table, read_tables

CHECKED_UTC = datetime(2024, 4, 15)


def daily_report_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, build and publish the report for every scheduled run and return each outcome."""
    return _run_daily_cycle(spark, data_dir).log.read().drop("report_date", "reason")


def fetch_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one export per desk and day and return each run's fetch result."""
    runs_df = read_table(spark, data_dir, "report_runs")
    mail = StoredMail.read(spark, data_dir)
    return fetch_daily_exports(runs_df, mail, new_scratch_path(spark, "fetch"))


def build_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for every saved workbook and return the manifest."""
    files_df = read_table(spark, data_dir, "workbook_files")
    store = build_report_bundles(files_df, new_scratch_path(spark, "bundles"))
    return store.manifest().drop(*SNAPSHOT_KEY, "report_date")


def backfill_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily reports for the whole archive and return their sizes and totals."""
    store = ReportStore(spark, new_scratch_path(spark, "reports"))
    backfill_reports(read_archive(spark, data_dir), store)
    return store.overview()


def read_report_table(
    spark: SparkSession, data_dir: str, name: str = "overdue_today"
) -> DataFrame:
    """Write one report table for all dates and read back the latest date."""
    table = get_report_table(name)
    store = _store_reports(spark, data_dir, (table,))
    latest_df = store.read_table(name, store.days()[-1:])
    order_col, *other_cols = table.stored_columns
    return latest_df.select(
        "mailbox_id", "report_date", order_col, "as_of", *other_cols
    )


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three report tables per snapshot and look up the email's headline metrics by label."""
    tables = (SUMMARY, GROUP_OUTAGES, QUEUE_BREAKDOWN)
    store = ReportStore(spark, new_scratch_path(spark, "reports"), tables=tables)
    store.replace_reports(build_reports(read_archive(spark, data_dir)))
    stored_reports = store.read()
    return digest.headline_metrics(stored_reports.summary, stored_reports.counts)


def publish_report_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily reports, enqueue their emails and return each envelope's status."""
    return _publish_outbox(spark, data_dir).status().drop("as_of")


def outbox_delivery_status(
    spark: SparkSession, data_dir: str, checked_utc: datetime = CHECKED_UTC
) -> DataFrame:
    """Enqueue daily report and run emails and return which were accepted or are due for retry."""
    outboxes = (
        _publish_outbox(spark, data_dir),
        _run_daily_cycle(spark, data_dir).outbox,
    )
    statuses_df = _compute_delivery_status(spark, data_dir, checked_utc, *outboxes)
    record_undelivered(statuses_df, new_scratch_path(spark, "deliveries"))
    return statuses_df.drop("last_answer")


def purge_delivered_files(
    spark: SparkSession, data_dir: str, checked_utc: datetime = CHECKED_UTC
) -> DataFrame:
    """Run the daily job, purge the files of delivered runs and return each run's retention status."""
    cycle = _run_daily_cycle(spark, data_dir)
    statuses_df = _compute_delivery_status(spark, data_dir, checked_utc, cycle.outbox)
    purge_delivered(cycle, statuses_df)
    return get_file_retention_status(cycle, statuses_df)


def export_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one workbook per desk and day and list the sheets in the written files."""
    path = new_scratch_path(spark, "handouts")
    handouts.export_workbooks(read_archive(spark, data_dir), path)
    return handouts.exported_sheets(spark, path)


def report_text_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily data sheets as CSV and JSON and return the rows read back from both."""
    path = new_scratch_path(spark, "handouts")
    handouts.export_data_sheets(read_archive(spark, data_dir), path)
    return union_by_name(
        handouts.data_sheet_folder(spark, path, file_format)
        .read()
        .select(lit(file_format).alias("file_format"), "*")
        for file_format in handouts.TEXT_FORMATS
    )


def merge_exports_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saved workbooks into a copy of the archive and return the changes per snapshot."""
    tickets_df, files_df = read_tables(spark, data_dir, "ticket_rows", "workbook_files")
    archive = TicketArchive(spark, new_scratch_path(spark, "archive"))
    archive.seed(tickets_df)
    archive.merge(files_df)
    return archive.changes_since(tickets_df)


def apply_export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports and ticket records, apply the saved workbooks and return restatements by date."""
    tickets_df, files_df = read_tables(spark, data_dir, "ticket_rows", "workbook_files")
    history = CorrectedHistory(spark, new_scratch_path(spark, "history"))
    history.archive.seed(tickets_df)
    history.update()
    baseline_df = materialize(
        history.reports.overview(with_kpis=True), "reports-before"
    )
    history.apply(files_df)
    return history.restatements(baseline_df)


def upsert_ticket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive in ingestion order and return the current record for each ticket."""
    state = TicketState(spark, new_scratch_path(spark, "state"))
    state.catch_up(read_archive(spark, data_dir))
    return state.read()


def ticket_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load assignment history, merging the last day incrementally, and return all versions."""
    tickets_df = read_archive(spark, data_dir)
    (last_day,) = tickets_df.agg(F.max(to_calendar_date("as_of"))).first()
    history = AssignmentHistory(spark, new_scratch_path(spark, "assignments"))
    history.merge(tickets_df.filter(to_calendar_date("as_of") < last_day))
    history.merge(tickets_df.filter(to_calendar_date("as_of") == last_day))
    return history.read()


def _run_daily_cycle(spark: SparkSession, data_dir: str) -> DailyCycle:
    runs_df, subscriptions_df = read_tables(
        spark, data_dir, "report_runs", "subscriptions"
    )
    cycle = DailyCycle(spark, new_scratch_path(spark, "cycle"))
    cycle.run(runs_df, StoredMail.read(spark, data_dir), subscriptions_df)
    return cycle


def _publish_outbox(spark: SparkSession, data_dir: str) -> Outbox:
    outbox = Outbox(_store_reports(spark, data_dir))
    outbox.publish_days(
        mailing_lists(*read_tables(spark, data_dir, "subscriptions", "mailboxes"))
    )
    return outbox


def _compute_delivery_status(
    spark: SparkSession, data_dir: str, checked_utc: datetime, *outboxes: Outbox
) -> DataFrame:
    envelopes_df = union_by_name(outbox.envelopes.read() for outbox in outboxes)
    receipts_df = read_table(spark, data_dir, "delivery_receipts")
    return materialize(
        delivery_status(envelopes_df, receipts_df, checked_utc), "statuses"
    )


def _store_reports(
    spark: SparkSession, data_dir: str, tables: tuple[ReportTable, ...] = REPORT_TABLES
) -> ReportStore:
    store = ReportStore(spark, new_scratch_path(spark, "reports"), tables=tables)
    rebuild_days(read_archive(spark, data_dir), store)
    return store
