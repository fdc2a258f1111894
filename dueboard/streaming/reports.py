"""Incrementally update the stored daily reports as export rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from dueboard.functions.times import to_calendar_date
from dueboard.jobs.backfill import rebuild_days
from dueboard.layout import EXPORT_HEADERS, SNAPSHOT_KEY
from dueboard.rules import REPORT_RULES, ReportRules
from dueboard.sinks.report_store import ReportStore
from dueboard.sinks.tables import StoredTable
from dueboard.streaming.runner import for_each_batch


def start_incremental_reports(
    df: DataFrame,
    store: ReportStore,
    rules: ReportRules = REPORT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that rebuilds the reports for only the dates affected by each micro-batch.

    A snapshot is a full state that may span several batches, so counts cannot be summed per batch.
    Rows are first stored, partitioned by date and batch, and each affected date is then rebuilt
    from all its rows. The result matches ``backfill_reports`` regardless of arrival order.
    """
    snapshot_date = to_calendar_date("as_of").alias("snapshot_date")
    projected_df = df.select(*SNAPSHOT_KEY, "row_no", *EXPORT_HEADERS, snapshot_date)
    received_table = StoredTable.like(
        projected_df.withColumn("batch_no", lit(0).cast("long")),
        f"{store.path}/received_rows",
        "snapshot_date",
        subpartition="batch_no",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_table.overwrite(batch_df.withColumn("batch_no", lit(batch_id)))
        if days := received_table.partitions(holding=batch_id):
            rebuild_days(received_table.read(days), store, days, rules)

    return for_each_batch(
        projected_df, process_batch, f"{store.path}/checkpoint", trigger_interval
    )
