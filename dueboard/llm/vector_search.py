"""Exact top-k maximum inner product search, using one ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each block
searches the shards in waves that grow by a factor of eight. After each wave the top results are
merged, and each query's current kth score becomes its lower bound for the next wave. The bound
prunes the tree from the start, and only candidates that can still enter the top k are returned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from dueboard.llm.ball_tree import NO_SCORE, TopK
from dueboard.llm.batches import concat_ranges
from dueboard.llm.frames import scratch_tables
from dueboard.session import materialize, default_partition_count

_CANDIDATES_SCHEMA = "key bigint, query_id bigint, vec_id bigint, score bigint"
_WAVE_GROWTH_FACTOR = 8


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is non-finite or too large."""
    return transform(
        embedding.cast("array<double>"),
        lambda x: when(F.abs(x * scale) < 2.0**62, floor(x * scale)),
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, task_components: int = 2**19
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, breaking ties by lowest id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id. A row is dropped if its id, its vector or any component is null, or if its
    norm is at least 2**31, since scores could then overflow. Shorter vectors are zero-padded.
    Rows are deduplicated on id and vector, so different vectors with the same id remain separate.
    If either input is empty, the result is empty.

    Args:
        task_components: Approximate maximum number of vector components per shard or query block.

    Returns:
        ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    rank_window = Window.partitionBy("key").orderBy(desc("score"), "vec_id")
    with scratch_tables() as store:
        vectors, shards = _assign_partitions(
            store(_prepare_vectors(vectors)), "shard", task_components
        )
        queries, blocks = _assign_partitions(
            store(_prepare_vectors(queries)), "block", task_components
        )
        top_k = vectors.sparkSession.createDataFrame(
            [], f"{_CANDIDATES_SCHEMA}, rank int"
        ).limit(0)
        for wave in _iter_shard_waves(shards):
            lower_bounds = top_k.filter(col("rank") == k).select(
                "key", col("score").alias("floor")
            )
            bounded_queries = queries.join(lower_bounds, "key", "left")
            candidates = _search_wave(
                vectors, bounded_queries, k, wave, shards, blocks
            ).union(top_k.drop("rank"))
            ranked = candidates.withColumn("rank", row_number().over(rank_window))
            top_k = store(ranked.filter(col("rank") <= k))
        return materialize(
            top_k.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x * x.cast("double")
    )
    return (
        df.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
        .distinct()
        .withColumn("key", xxhash64("vec_id", "vector"))
    )


def _assign_partitions(
    df: DataFrame, partition_col: str, max_components: int
) -> tuple[DataFrame, int]:
    row_count, max_dim = df.agg(F.count("*"), F.max(size("vector"))).first()
    num_partitions = 1 + row_count * (max_dim or 1) // max_components
    return (
        df.withColumn(partition_col, pmod("key", lit(num_partitions)).cast("int")),
        num_partitions,
    )


def _iter_shard_waves(shards: int) -> Iterator[range]:
    start = 0
    while start < shards:
        end = min(max(1, start * _WAVE_GROWTH_FACTOR), shards)
        yield range(start, end)
        start = end


def _search_wave(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    wave: range,
    shards: int,
    blocks: int,
) -> DataFrame:
    """Search the shards in one wave. Each block's starting shard is offset by its block index."""

    def is_in_wave(shard: Column, block: Column) -> Column:
        return pmod(shard - block, lit(shards)).between(wave.start, wave.stop - 1)

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard_block(shard, block, k)

    target_blocks = F.filter(
        _index_sequence(blocks), lambda block: is_in_wave(col("shard"), block)
    )
    target_shards = F.filter(
        _index_sequence(shards), lambda shard: is_in_wave(shard, col("block"))
    )
    num_partitions = min(
        blocks * len(wave), default_partition_count(vectors.sparkSession)
    )
    grouped_vectors, grouped_queries = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in (
            vectors.withColumn("block", explode(target_blocks)),
            queries.withColumn("shard", explode(target_shards)),
        )
    )
    return grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_cogroup, _CANDIDATES_SCHEMA
    )


def _index_sequence(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


def _search_shard_block(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    column_names = ["key", "query_id", "vec_id", "score"]
    if not len(shard) or not len(block):
        return pa.table([np.empty(0, np.int64)] * len(column_names), column_names)
    matrix = _padded(pa.concat_arrays(shard["vector"].chunks + block["vector"].chunks))
    lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()
    top_k = TopK(block["vec_id"].to_numpy(), matrix[len(shard) :], lower_bounds, k)
    top_k.search(shard["vec_id"].to_numpy(), matrix[: len(shard)])
    has_match = top_k.scores > NO_SCORE
    matched_queries = block.select(["key", "vec_id"]).take(np.nonzero(has_match)[0])
    return pa.table(
        [*matched_queries.columns, top_k.ids[has_match], top_k.scores[has_match]],
        column_names,
    )


def _padded(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max()), np.int64)
    matrix[np.repeat(np.arange(len(sizes)), sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
