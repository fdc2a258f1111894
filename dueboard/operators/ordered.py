"""Ranking and running sums that scale to large, skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked by ``order_by``.

    Spark pushes the limit below the shuffle, so each task emits at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def sum_in_range(value_col: str, window: WindowSpec, start: int, end: int) -> Column:
    """Sum ``value_col`` over the range frame from offset ``start`` to ``end``, inclusive.

    Spark would recompute a sliding frame for every row. Subtracting two running sums makes the
    cost independent of the frame size.
    """

    def running_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(value_col).over(frame), lit(0))

    return running_sum(end) - running_sum(start - 1)


def running_sum_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: Column,
) -> DataFrame:
    """Add the per-group running sum (``so_far``) and total (``in_all``) of ``value``.

    To avoid processing a whole group in one task, ``block`` splits it into coarse blocks, such as
    hours. Rows are ordered by block, then by ``order_by``. Each block is summed independently and
    offset by the total of the preceding blocks. Keys and blocks must not be null.
    """
    blocked_df = df.withColumns({"_block": block, "_value": value})
    block_keys = [*keys, "_block"]
    offset_window = Window.partitionBy(*keys).orderBy("_block")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum("_value").alias("_size"))
        .select(
            *block_keys,
            (F.sum("_size").over(offset_window) - col("_size")).alias("_offset"),
            F.sum("_size").over(total_window).alias("in_all"),
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Sort-merge join: small groups have nearly one block per row, and rows are already sorted by block.
    return (
        blocked_df.withColumn("_within", F.sum("_value").over(block_window))
        .join(offsets_df.hint("merge"), block_keys)
        .select(
            *df.columns, (col("_offset") + col("_within")).alias("so_far"), "in_all"
        )
    )


def rank_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, computed with ``running_sum_in_blocks``."""
    ranked_df = running_sum_in_blocks(df, keys, order_by, block, lit(1))
    return ranked_df.select(*df.columns, col("so_far").alias(output_col))
