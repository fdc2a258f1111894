"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a path of n nodes converges in about log n iterations.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from dueboard.operators.joins import join_summary
from dueboard.session import materialize, materialized


def connected_components(
    edges_df: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Label nodes with the minimum node ID in their connected component.

    Args:
        edges_df: Undirected edges between ``node`` and ``other``.
        graph_keys: Non-null columns that partition the edges into independent graphs.

    Returns:
        ``graph_keys``, ``node`` and ``component`` for every node except each component's minimum.
    """
    oriented_df = edges_df.filter(col("node") != col("other")).select(
        *graph_keys,
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other")
    )
    with ExitStack() as stack:
        current_df = stack.enter_context(materialized(oriented_df.distinct()))
        while not _is_star_forest(current_df, graph_keys):
            next_df = _small_star(_large_star(current_df, graph_keys), graph_keys)
            current_df = stack.enter_context(materialized(next_df))
        return materialize(
            current_df.withColumnRenamed("other", "component"), "components"
        )


def _symmetrise_edges(edges_df: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(
        *graph_keys, inline(array(struct("node", "other"), reverse_edge))
    )


def _min_neighbours(edges_df: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each node's minimum neighbour.

    Callers join this aggregate back because a window would send all edges of a high-degree node
    to one task.
    """
    return edges_df.groupBy(*graph_keys, "node").agg(F.min("other").alias("least"))


def _large_star(edges_df: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum smaller neighbour, if any."""
    min_neighbours_df = _min_neighbours(edges_df, graph_keys).withColumnRenamed(
        "node", "other"
    )
    return join_summary(
        edges_df, min_neighbours_df, [*graph_keys, "other"], "left"
    ).select(*graph_keys, "node", coalesce("least", "other").alias("other"))


def _small_star(edges_df: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_summary(
        edges_df, _min_neighbours(edges_df, graph_keys), [*graph_keys, "node"]
    )
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return joined_df.select(
        *graph_keys, source.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges_df: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    return (
        _symmetrise_edges(edges_df, graph_keys)
        .groupBy(*graph_keys, "node")
        .agg(
            count("*").alias("all"), count_if(col("other") < col("node")).alias("lower")
        )
        .filter((col("lower") > 0) & (col("all") > 1))
        .isEmpty()
    )
