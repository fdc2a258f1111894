"""Join helpers that let Spark split skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary_df`` that was aggregated by the same ``join_keys``.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a
    shuffle. An aggregate is already partitioned by its keys, so Spark would reuse that
    partitioning and send all rows of a key to one task. The rebalance hint avoids this at the
    cost of shuffling only the smaller side.
    """
    return df.join(summary_df.hint("rebalance"), list(join_keys), how)
