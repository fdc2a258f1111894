"""Queries that run a streaming job from scratch over all available input and read its output."""

from pyspark.sql import DataFrame, SparkSession

from dueboard.session import new_scratch_path
from dueboard.sinks.report_store import ReportStore
from dueboard.sources.tables import read_table, stream_table
from dueboard.streaming.arrivals import ExportArrivals
from dueboard.streaming.boards import BacklogBoard, BreachAlerts, FaultArrivals
from dueboard.streaming.reports import start_incremental_reports
from dueboard.streaming.workbooks import WorkbookIngest


def stream_incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily reports incrementally as rows arrive and return their metrics."""
    store = ReportStore(spark, new_scratch_path(spark, "reports"))
    start_incremental_reports(
        stream_table(spark, data_dir, "ticket_rows"), store
    ).awaitTermination()
    return store.overview(with_kpis=True).select(
        "mailbox_id",
        "report_date",
        "as_of",
        "all_rows",
        "open_count",
        "due_today_count",
        "due_soon_count",
        "group_due_count",
        "backlog_total",
        "csod_total",
    )


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming workbooks and return a load summary for each."""
    ingest = WorkbookIngest(spark, new_scratch_path(spark, "ingest"))
    ingest.start(stream_table(spark, data_dir, "workbook_files")).awaitTermination()
    return ingest.summary()


def stream_export_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join export messages to the listings of their spreadsheet attachments."""
    arrivals = ExportArrivals(spark, new_scratch_path(spark, "arrivals"))
    arrivals.start(
        stream_table(spark, data_dir, "message_pages"),
        stream_table(spark, data_dir, "attachment_pages"),
        read_table(spark, data_dir, "mailboxes"),
    ).awaitTermination()
    return arrivals.read()


def stream_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each deadline missed by a Level 3 ticket."""
    alerts = BreachAlerts(spark, new_scratch_path(spark, "alerts"))
    alerts.start(stream_table(spark, data_dir, "ticket_rows")).awaitTermination()
    return alerts.read()


def stream_current_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mailbox's latest backlog by region from the live dashboard."""
    board = BacklogBoard(spark, new_scratch_path(spark, "board"))
    board.start(stream_table(spark, data_dir, "ticket_rows")).awaitTermination()
    return board.read()


def stream_fault_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new faults per mailbox in one-day windows that slide every six hours."""
    faults = FaultArrivals(spark, new_scratch_path(spark, "faults"))
    faults.start(stream_table(spark, data_dir, "ticket_rows")).awaitTermination()
    return faults.read()
