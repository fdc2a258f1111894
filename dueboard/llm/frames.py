"""DataFrame helpers shared by the corpus operators, designed to avoid shuffling document text."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64

from dueboard.session import materialized, settings_applied

MaterializeFn = Callable[[DataFrame], DataFrame]

BROADCAST_ROWS_SETTING = "spark.dueboard.broadcastRows"

_DEFAULT_BROADCAST_ROWS = 2_000_000


@contextmanager
def scratch_tables() -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames to shared storage until the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to a few megabytes for jobs run in the ``with`` block.

    By default a batch of texts is tens of megabytes, and both the JVM and the Python worker hold
    several copies of it.
    """
    return settings_applied(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def row_key() -> Column:
    """Return a non-null row key that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(col("doc_id").cast("bigint"), col("text").cast("string"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``row_key`` and ``text``."""
    return docs.select(
        col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
        col("text").cast("string"),
    )


def fits_broadcast(df: DataFrame, size_expr: Column | None = None) -> bool:
    """Return whether a materialized table of narrow rows is within ``spark.dueboard.broadcastRows``.

    For rows that contain arrays, the aggregate ``size_expr`` gives the equivalent narrow row count.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    return (
        df.agg(count("*") if size_expr is None else size_expr).first()[0] or 0
    ) <= limit


def broadcast_if_small(df: DataFrame, size_expr: Column | None = None) -> DataFrame:
    """Add a broadcast hint if ``fits_broadcast``; otherwise joins with ``df`` use a shuffle."""
    return broadcast(df) if fits_broadcast(df, size_expr) else df


def semi_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the materialized single-column ``keys_df``."""
    return _filter_by_keys(df, key, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or not in the materialized single-column ``keys_df``."""
    return _filter_by_keys(df, key, keys_df, "left_anti")


def left_join_sparse(df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized table of wide rows that matches only some rows of ``df``.

    If its join keys are small enough to broadcast, unmatched rows bypass the shuffle.
    """
    if not fits_broadcast(right_df):
        return df.join(right_df, key, "left")
    keys_df = broadcast(right_df.select(key))
    matched_df = df.join(keys_df, key, "left_semi").join(right_df, key)
    return matched_df.unionByName(
        df.join(keys_df, key, "left_anti"), allowMissingColumns=True
    )


def _filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    keyed_df = df.select(key.alias("key"), struct("*").alias("row"))
    return keyed_df.join(broadcast_if_small(keys_df.toDF("key")), "key", how).select(
        "row.*"
    )
