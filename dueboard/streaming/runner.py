"""Helpers for starting streaming queries with shared settings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dueboard.session import settings_applied, default_partition_count

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or by default stops once caught up.

    Without watermarks state never expires, so it is kept on disk in RocksDB instead of on the
    heap, unless the session configuration overrides this.
    """
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(default_partition_count(spark))
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with settings_applied(spark, settings):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch of new or updated rows and its batch ID.

    A batch is replayed if the query stops before committing it, so ``handler`` must be idempotent.
    Every action on a batch re-executes the stream's operators, so a handler that uses it more than
    once should take a ``materialized`` copy.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(handler)
    return start_stream(
        stream_df.sparkSession, writer, checkpoint_dir, trigger_interval
    )
