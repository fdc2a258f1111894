"""Purge a run's export and workbook once the mail service has accepted its email."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from dueboard.jobs.cycle import DailyCycle
from dueboard.jobs.delivery import ACCEPTED
from dueboard.report.outbox import has_workbook, without_workbook
from dueboard.session import materialized


def purge_delivered(cycle: DailyCycle, status_df: DataFrame) -> None:
    """Delete file contents from the cycle's tables for runs whose ``delivery_status`` is accepted.

    Reports, envelopes and log rows are retained so that a later cycle does not reprocess the runs.
    The export is deleted last because a restart relies on it to detect an unfinished purge.
    """
    landing, outbox = cycle.landing, cycle.outbox
    for table in (landing, outbox.envelopes):
        table.finish_interrupted()
    accepted_df = status_df.filter(col("status") == ACCEPTED)
    pending_df = (
        landing.read()
        .filter(col("content").isNotNull())
        .join(accepted_df, "run_id", "left_semi")
    )
    with materialized(pending_df.drop("content", "sha256")) as purged_df:
        if purged_df.isEmpty():
            return
        sent_df = outbox.envelopes.read(landing.partitions_of(purged_df))
        sent_df = sent_df.join(purged_df, "run_id", "left_semi")
        stripped_df = sent_df.withColumn("envelope", without_workbook(col("envelope")))
        outbox.continuations.upsert(purged_df.limit(0), ["run_id"], purged_df)
        outbox.envelopes.upsert(stripped_df, ["run_id"], purged_df)
        landing.upsert(purged_df, ["run_id"])


def get_file_retention_status(cycle: DailyCycle, status_df: DataFrame) -> DataFrame:
    """Return the action ('purged' or 'kept'), reason and remaining files per run with an export."""
    reason = coalesce("delivery", "outcome")
    workbooks_df = cycle.outbox.envelopes.read().filter(has_workbook(col("envelope")))
    return (
        cycle.landing.read()
        .join(
            cycle.log.read().select("run_id", col("status").alias("outcome")), "run_id"
        )
        .join(
            status_df.select("run_id", col("status").alias("delivery")),
            "run_id",
            "left",
        )
        .join(
            workbooks_df.select("run_id", lit(True).alias("has_workbook")),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            "mailbox_id",
            when(col("sha256").isNull(), "purged").otherwise("kept").alias("action"),
            reason.alias("reason"),
            "size_bytes",
            "sha256",
            coalesce("has_workbook", lit(False)).alias("has_workbook"),
        )
    )
