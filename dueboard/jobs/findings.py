"""Data quality findings for manual review. Invalid input is quarantined and never fails a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dueboard.analytics.quality import find_invalid_rows
from dueboard.functions.times import to_calendar_date
from dueboard.operators.shaping import union_by_name
from dueboard.report.recipients import recipient_errors
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.sinks.tables import StoredTable, desk_bucket
from dueboard.sources.mail import find_unreadable_pages
from dueboard.sources.workbooks import DRIFTED, UNUSABLE


def record_invalid_rows(
    archive_df: DataFrame, path: str, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Write invalid archive rows, with their raw cells and failure reasons, to ``row_findings``."""
    snapshot_date = to_calendar_date("as_of").alias("snapshot_date")
    invalid_df = find_invalid_rows(archive_df.drop("snapshot_date"), rules)
    return _overwrite_findings(
        invalid_df, archive_df, snapshot_date, f"{path}/row_findings"
    )


def quarantine_mail_pages(
    message_pages: DataFrame, attachment_pages: DataFrame, path: str
) -> DataFrame:
    """Write unreadable pages from both tables, with their raw bodies, to ``page_quarantine``."""
    sources = {"message_pages": message_pages, "attachment_pages": attachment_pages}
    unreadable_df = union_by_name(
        find_unreadable_pages(pages, name) for name, pages in sources.items()
    )
    fetched_date = to_calendar_date("fetched_utc").alias("fetched_date")
    return _overwrite_findings(
        unreadable_df,
        union_by_name(sources.values()),
        fetched_date,
        f"{path}/page_quarantine",
    )


def record_recipient_errors(resolved_df: DataFrame, path: str) -> DataFrame:
    """Write each unresolved alias to ``recipient_errors`` as an error for its desk."""
    return _overwrite_findings(
        recipient_errors(resolved_df),
        resolved_df,
        desk_bucket(),
        f"{path}/recipient_errors",
    )


def quarantine_files(validation_df: DataFrame, path: str) -> DataFrame:
    """Write the files that ``validate_workbooks`` marked as unusable to ``file_quarantine``."""
    return _overwrite_file_findings(validation_df, UNUSABLE, f"{path}/file_quarantine")


def record_layout_findings(validation_df: DataFrame, path: str) -> DataFrame:
    """Write unusable files and files with schema drift to ``layout_findings``."""
    return _overwrite_file_findings(
        validation_df, (*UNUSABLE, DRIFTED), f"{path}/layout_findings"
    )


def _overwrite_findings(
    findings_df: DataFrame, checked_df: DataFrame, partition_col: Column, path: str
) -> DataFrame:
    """Overwrite every checked partition, clearing those that no longer have findings."""
    findings_df = findings_df.select("*", partition_col)
    table = StoredTable.like(findings_df, path, findings_df.columns[-1])
    checked_partitions = (
        table.partitions_of(checked_df.select(partition_col)) if table.exists() else ()
    )
    table.overwrite(findings_df, checked_partitions)
    return table.read()


def _overwrite_file_findings(
    validation_df: DataFrame, statuses: tuple[str, ...], path: str
) -> DataFrame:
    """Replace the findings for every checked file, leaving those for other files unchanged."""
    snapshot_date = to_calendar_date("as_of").alias("snapshot_date")
    checked_df = validation_df.select(
        "file_id", "mailbox_id", "file_name", "status", "reason", snapshot_date
    )
    table = StoredTable.like(checked_df, path, "snapshot_date")
    table.upsert(
        checked_df.filter(col("status").isin(*statuses)), ["file_id"], checked_df
    )
    return table.read()
