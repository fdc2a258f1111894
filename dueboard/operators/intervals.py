"""Point-in-interval aggregation without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    when,
)

from dueboard.operators.ordered import running_sum_in_blocks
from dueboard.operators.shaping import union_by_name
from dueboard.session import materialize


def match_covering_intervals(
    points_df: DataFrame, intervals_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Count the intervals that contain each point and return their minimum ``preference``.

    A range join would produce a row for every matching point and interval. Instead, the distinct
    points of each group are indexed (coordinate compression), each interval is split into dyadic
    blocks of 1, 2, 4, ... points, and intervals are aggregated per block, as in a segment tree.
    Each point then joins to one block per level, so the cost is ``O(n log n)`` regardless of how
    much the intervals overlap.

    Args:
        points_df: Points with non-null ``keys`` and ``at`` columns.
        intervals_df: Intervals with ``keys``, inclusive ``start`` and ``end``, and a
            ``preference`` that is unique within a group.
        keys: Grouping columns.
        bucket: A coarse bucket of ``at``, such as its hour. Buckets are indexed in parallel.

    Returns:
        ``keys``, ``at``, ``intervals`` and ``preference`` for each distinct point covered by at
        least one interval.
    """
    coords_df = materialize(
        _index_coordinates(points_df, intervals_df, keys, bucket), "places"
    )
    points_before = col("passed") - col("is_point")
    starts_df = coords_df.select(
        *keys, col("at").alias("start"), points_before.alias("first")
    )
    ends_df = coords_df.select(
        *keys, col("at").alias("end"), col("passed").alias("stop")
    )
    ranges_df = (
        intervals_df.join(starts_df, [*keys, "start"])
        .join(ends_df, [*keys, "end"])
        .filter(col("first") < col("stop"))
    )
    blocks_df = (
        _split_into_dyadic_blocks(ranges_df)
        .groupBy(*keys, "level", "block")
        .agg(count("*").alias("intervals"), F.min("preference").alias("preference"))
    )
    point_blocks_df = (
        coords_df.filter(col("is_point") == 1)
        .select(*keys, "at", "passed", _explode_levels(col("points")).alias("level"))
        .withColumn("block", expr("shiftright(passed - 1, level)"))
    )
    return (
        point_blocks_df.join(blocks_df, [*keys, "level", "block"])
        .groupBy(*keys, "at")
        .agg(
            F.sum("intervals").alias("intervals"),
            F.min("preference").alias("preference"),
        )
    )


def _index_coordinates(
    points_df: DataFrame, intervals_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Index the distinct points and interval endpoints of each group.

    ``passed`` is the cumulative point count at each coordinate; ``points`` is the group total.
    """
    endpoints_df = intervals_df.select(
        *keys, explode(array("start", "end")).alias("at")
    )
    coords_df = (
        union_by_name(
            [endpoints_df, points_df.select(*keys, "at", lit(1).alias("is_point"))]
        )
        .groupBy(*keys, "at")
        .agg(coalesce(F.max("is_point"), lit(0)).alias("is_point"))
    )
    indexed_df = running_sum_in_blocks(coords_df, keys, ["at"], bucket, col("is_point"))
    return indexed_df.withColumnsRenamed({"so_far": "passed", "in_all": "points"})


def _split_into_dyadic_blocks(ranges_df: DataFrame) -> DataFrame:
    """Decompose each index range ``[first, stop)`` into at most two dyadic blocks per level.

    Of the blocks that fit in a range at one level, only an unpaired block at either boundary is
    not already covered by a parent block at the next level.
    """
    low = expr("shiftright(first - 1, level) + 1")
    high = expr("shiftright(stop, level)")
    boundary_blocks = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    return (
        ranges_df.withColumn("level", _explode_levels(col("stop") - col("first")))
        .filter(low < high)
        .withColumn("block", explode(boundary_blocks))
        .filter(col("block").isNotNull())
    )


def _explode_levels(size: Column) -> Column:
    """Generate one row per ``level`` whose block size, ``2 ** level``, is at most ``size``."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))
