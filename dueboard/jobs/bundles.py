"""Build and store one report per saved export workbook."""

from pyspark.sql import DataFrame, SparkSession

from dueboard.jobs.findings import quarantine_files
from dueboard.layout import SNAPSHOT_KEY
from dueboard.report.bundle import build_reports
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.session import materialized
from dueboard.sinks.report_store import ReportStore
from dueboard.sources.workbooks import decode_sheets, export_rows, validate_workbooks


def get_file_report_store(spark: SparkSession, path: str) -> ReportStore:
    """Return the store that ``build_report_bundles`` writes to."""
    return ReportStore(spark, f"{path}/file_reports", by=("file_id", *SNAPSHOT_KEY))


def build_report_bundles(
    files_df: DataFrame, path: str, rules: ReportRules = REPORT_RULES
) -> ReportStore:
    """Store seven tables and a manifest for each usable file, and quarantine the others.

    Each file is decoded once. A rerun fully replaces the reports for its input files and leaves
    other reports unchanged.
    """
    store = get_file_report_store(files_df.sparkSession, path)
    with materialized(decode_sheets(files_df)) as decoded_df:
        quarantine_files(validate_workbooks(decoded_df), path)
        rows_df = export_rows(decoded_df, store.by, announce=True)
        store.replace_reports(build_reports(rows_df, store.by, rules))
    return store
