"""Input table schemas and readers. Each table is stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dueboard.layout import EXPORT_COLUMNS

SCHEMAS = {
    "ticket_rows": (
        "mailbox_id bigint, as_of timestamp_ntz, row_no bigint, landed_at timestamp_ntz, "
        + ", ".join(f"{name} string" for name in EXPORT_COLUMNS)
    ),
    "workbook_files": (
        "file_id bigint, mailbox_id bigint, as_of timestamp_ntz, file_name string, content binary"
    ),
    "mailboxes": "mailbox_id bigint, address string, expected_sender string, address_book string",
    "subscriptions": "mailbox_id bigint, list_pos bigint, alias string",
    "report_runs": (
        "run_id bigint, mailbox_id bigint, started_utc timestamp_ntz, as_of timestamp_ntz"
    ),
    "message_pages": "page_id bigint, mailbox_id bigint, fetched_utc timestamp_ntz, body string",
    "attachment_pages": (
        "page_id bigint, mailbox_id bigint, fetched_utc timestamp_ntz, message_id string, "
        "body string"
    ),
    "stored_downloads": "url string, content binary",
    "delivery_receipts": (
        "receipt_id bigint, mailbox_id bigint, stored_utc timestamp_ntz, "
        "attempted_utc timestamp_ntz, report_date date, run_id bigint, http_status int, "
        "retry_after_seconds int, body string"
    ),
}

# With the default maxFileAge, a stream skips files written over a week before being moved in.
UNLIMITED_FILE_AGE = "100000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export archive: one row per sheet row, with ticket timestamps still as strings."""
    return read_table(spark, data_dir, "ticket_rows")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream.

    Each micro-batch reads up to ``files_per_batch`` files, or up to 64 GB by default.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", 64 * 2**30)
    # A file stream requires a directory or a glob. A glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
