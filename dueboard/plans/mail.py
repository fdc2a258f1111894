"""Queries over stored mail: messages, attachments and export selection for scheduled runs."""

from pyspark.sql import DataFrame, SparkSession

from dueboard.intake import attachments, exports, selection
from dueboard.jobs import findings
from dueboard.report import recipients
from dueboard.session import new_scratch_path
from dueboard.sources import mail
from dueboard.sources.tables import read_table, read_tables


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently listed version of each message."""
    return mail.read_messages(read_table(spark, data_dir, "message_pages"))


def read_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's attachments in listing order."""
    return mail.read_attachments(read_table(spark, data_dir, "attachment_pages"))


def quarantine_mail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable mail API responses and return them with the failure reason."""
    page_dfs = read_tables(spark, data_dir, "message_pages", "attachment_pages")
    quarantined_df = findings.quarantine_mail_pages(
        *page_dfs, new_scratch_path(spark, "pages")
    )
    return quarantined_df.drop("body", "fetched_date")


def newest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent messages examined by each run."""
    runs_df = read_table(spark, data_dir, "report_runs")
    return selection.newest_messages(runs_df, read_messages(spark, data_dir)).select(
        "run_id", "recency_rank", "message_id", "received_utc", "subject", "sender"
    )


def latest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matching export message for each run."""
    runs_df, mailboxes_df = read_tables(spark, data_dir, "report_runs", "mailboxes")
    return selection.latest_match(runs_df, mailboxes_df, read_messages(spark, data_dir))


def export_mail_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each export message as chosen, superseded, hidden or never seen."""
    runs_df, mailboxes_df = read_tables(spark, data_dir, "report_runs", "mailboxes")
    return selection.export_mail_audit(
        runs_df, mailboxes_df, read_messages(spark, data_dir)
    )


def first_spreadsheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first spreadsheet attachment of each message."""
    return attachments.first_spreadsheet(read_attachments(spark, data_dir))


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attachment's size and hash from its inline payload or stored download."""
    pages_df, downloads_df = read_tables(
        spark, data_dir, "attachment_pages", "stored_downloads"
    )
    return attachments.decode_payloads(pages_df, downloads_df)


def intake_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage that each run's export lookup reached."""
    table_names = ("report_runs", "mailboxes", "message_pages", "attachment_pages")
    return exports.intake_status(*read_tables(spark, data_dir, *table_names))


def stale_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that received a duplicate of an earlier day's export."""
    runs_df = read_table(spark, data_dir, "report_runs")
    return exports.stale_exports(runs_df, exports.StoredMail.read(spark, data_dir))


def resolve_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subscribed alias to an email address and record failures as errors."""
    subscriptions_df, mailboxes_df = read_tables(
        spark, data_dir, "subscriptions", "mailboxes"
    )
    resolved_df = recipients.resolve_recipients(subscriptions_df, mailboxes_df)
    findings.record_recipient_errors(resolved_df, new_scratch_path(spark, "recipients"))
    return resolved_df
