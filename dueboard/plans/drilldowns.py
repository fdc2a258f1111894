"""Row-level drill-down queries for manually auditing report metrics and message selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from dueboard.intake import attachments, selection
from dueboard.layout import MESSAGE_KEY, SNAPSHOT_KEY
from dueboard.operators import filters
from dueboard.plans.mail import latest_match, read_attachments, read_messages
from dueboard.report.tickets import active_tickets, all_tickets
from dueboard.rules import REPORT_RULES
from dueboard.sources.tables import read_archive, read_table


def due_by_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets counted as due today, including unassigned ones."""
    return filters.due_by_today(active_tickets(read_archive(spark, data_dir)))


def group_linked_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage table's source tickets, including those with no region or classification."""
    return filters.filter_group_linked_due(all_tickets(read_archive(spark, data_dir)))


def standalone_in_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue breakdown's source tickets, including the unclassified ones it drops."""
    tickets_df = filters.filter_standalone_in_queue(
        read_archive(spark, data_dir), REPORT_RULES.breakdown_queue
    )
    detail_cols = [
        "ticket_id",
        "line_id",
        "category",
        "classification",
        "region",
        "last_remark",
    ]
    return tickets_df.select(*SNAPSHOT_KEY, "row_no", *detail_cols)


def recent_with_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate messages before the per-run limit, with the number of runs each matches."""
    runs_df = read_table(spark, data_dir, "report_runs")
    return selection.recent_with_attachments(runs_df, read_messages(spark, data_dir))


def match_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose subject and sender match the export criteria."""
    mailboxes_df = read_table(spark, data_dir, "mailboxes")
    return selection.match_messages(read_messages(spark, data_dir), mailboxes_df)


def attachments_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attachments of each run's selected message, to diagnose a missing spreadsheet."""
    selected_df = latest_match(spark, data_dir)
    is_spreadsheet = attachments.is_spreadsheet(struct("attachment_type", "name"))
    return attachments.attachments_of(
        selected_df, read_attachments(spark, data_dir)
    ).select(
        "run_id",
        *MESSAGE_KEY,
        "list_pos",
        "attachment_type",
        "name",
        is_spreadsheet.alias("is_spreadsheet"),
    )
