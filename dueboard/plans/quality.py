"""Data quality checks on the snapshot archive."""

from pyspark.sql import DataFrame, SparkSession

from dueboard.analytics import quality
from dueboard.jobs.findings import record_invalid_rows
from dueboard.layout import SNAPSHOT_KEY
from dueboard.session import new_scratch_path
from dueboard.sources.tables import read_archive, read_table


def parse_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how each deadline format is parsed and how often it occurs."""
    return quality.profile_deadline_formats(read_archive(spark, data_dir))


def validate_ticket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows that reports would drop or misclassify to a findings table and read them back."""
    invalid_df = record_invalid_rows(
        read_archive(spark, data_dir), new_scratch_path(spark, "rows")
    )
    return invalid_df.select(*SNAPSHOT_KEY, "row_no", "ticket_id", "reasons")


def repeated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickets within an export and how much they inflate the open count."""
    return quality.find_duplicate_tickets(read_archive(spark, data_dir))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels with multiple spellings, along with the most common spelling."""
    return quality.find_label_variants(read_archive(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the email's first headline count with the lower backlog matrix total."""
    return quality.reconcile_report_counts(read_archive(spark, data_dir))


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each mailbox's export history."""
    mailboxes_df = read_table(spark, data_dir, "mailboxes")
    return quality.find_missing_report_days(read_archive(spark, data_dir), mailboxes_df)


def cut_off_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated exports, which lack many tickets present in both adjacent exports."""
    return quality.detect_truncated_exports(read_archive(spark, data_dir))


def late_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each snapshot's ingestion delay and how far out of order it arrived."""
    return quality.audit_late_arrivals(read_archive(spark, data_dir))
