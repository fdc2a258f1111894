"""Queries over stored export workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dueboard.functions.payloads import encode_payload
from dueboard.jobs.findings import quarantine_files, record_layout_findings
from dueboard.session import materialize, new_scratch_path
from dueboard.sources import workbooks
from dueboard.sources.tables import read_table


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tickets from usable files, mapping columns by position, and quarantine other files."""
    decoded_df = materialize(workbooks.decode_sheets(_files(spark, data_dir)), "sheets")
    quarantine_files(
        workbooks.validate_workbooks(decoded_df), new_scratch_path(spark, "workbooks")
    )
    return workbooks.read_workbooks(decoded_df)


def read_named_sheet(
    spark: SparkSession, data_dir: str, sheet: str = "Инфо", header_row: int = 1
) -> DataFrame:
    """Read the cells of the named sheet in every file, by default the export's info sheet."""
    decoded_df = workbooks.decode_sheets(_files(spark, data_dir), sheet, header_row)
    return workbooks.sheet_cells(materialize(decoded_df, "sheets"))


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the expected layout and record any deviations."""
    decoded_df = workbooks.decode_sheets(_files(spark, data_dir))
    validation_df = materialize(workbooks.validate_workbooks(decoded_df), "verdicts")
    record_layout_findings(validation_df, new_scratch_path(spark, "workbooks"))
    return validation_df.select(
        "file_id",
        "status",
        "header_width",
        "data_rows",
        "wrong_headers",
        "classification_column",
    )


def conform_workbooks_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rows from all readable files, mapping columns by header to tolerate reordering."""
    return workbooks.conform_by_header(workbooks.decode_sheets(_files(spark, data_dir)))


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each file as a base64 email attachment payload."""
    return _files(spark, data_dir).select(
        "file_id",
        "file_name",
        length("content").cast("long").alias("size_bytes"),
        encode_payload("content").alias("content_base64"),
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")
