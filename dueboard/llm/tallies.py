"""Count the 64-bit keys of a corpus, such as n-gram hashes, in shards of bounded size.

There is about one key per word, so a Spark row per key would cost more than the text itself. Each
task pre-aggregates its keys and shuffles them as one array per shard. A task emits a key at most
once per flush, however frequent the key is.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from dueboard.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    run_offsets,
    iter_text_chunks,
)
from dueboard.session import default_partition_count

KeyExtractor = Callable[[pa.Array], np.ndarray]
ShardSummariser = Callable[[np.ndarray, np.ndarray], dict[str, object]]

_BYTES_PER_WORD = 6
_KEYS_PER_SHARD = 1_000_000
_KEYS_PER_FLUSH = 2_000_000


def estimate_shard_count(texts: DataFrame, keys_per_word: float) -> int:
    """Estimate the number of shards needed from the size of ``text`` and ``keys_per_word``."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return 1 + int(total_bytes / _BYTES_PER_WORD * keys_per_word / _KEYS_PER_SHARD)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard index of each key."""
    return (
        (keys.view(np.uint64) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    ).view("i8")


def count_keys_by_shard(
    texts: DataFrame,
    keys_of: KeyExtractor,
    shards: int,
    summarise: ShardSummariser,
    schema: str,
) -> DataFrame:
    """Count the keys of all texts and return one row per non-empty shard.

    Args:
        keys_of: Extracts the signed keys from an array of texts.
        summarise: Converts a shard's keys and counts into the values of its row. Keys are in
            ascending unsigned order, both within and across shards.
        schema: The schema of these values, whose columns follow the ``shard`` column.
    """

    def reduce_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch in batches:
            keys, counts = _sum_counts_by_key(
                np.concatenate([keys, batch["keys"].flatten().to_numpy()]),
                np.concatenate([counts, batch["counts"].flatten().to_numpy()]),
            )
        row = {"shard": assign_shards(keys[:1], shards)[0], **summarise(keys, counts)}
        yield pa.record_batch({name: [value] for name, value in row.items()})

    count_partition = partial(_count_keys_in_partition, keys_of=keys_of, shards=shards)
    return (
        texts.select("text")
        .mapInArrow(
            count_partition, "shard bigint, keys array<bigint>, counts array<int>"
        )
        .repartition(
            min(shards, 4 * default_partition_count(texts.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(reduce_shard, f"shard bigint, {schema}")
    )


def collect_packed_column(
    shard_rows: DataFrame, column: str, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect packed 64-bit values one shard at a time; return them with the shard offsets.

    The caller must check that their total size fits on the driver.
    """
    sizes = np.zeros(shards, np.int64)
    for shard, byte_length in shard_rows.select(
        "shard", octet_length(column)
    ).collect():
        sizes[shard] = byte_length // 8
    offsets = sizes_to_offsets(sizes)
    # Pad with one trailing value so that reading at an empty shard's offset stays in bounds.
    values = np.zeros(offsets[-1] + 1, np.uint64)
    for shard, packed in shard_rows.select("shard", column).toLocalIterator():
        values[offsets[shard] : offsets[shard + 1]] = np.frombuffer(packed, np.uint64)
    return values, offsets


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys.view(np.uint64))
    keys = keys[order]
    run_starts = run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def _count_keys_in_partition(
    batches: Iterator[pa.RecordBatch], keys_of: KeyExtractor, shards: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        sorted_keys = np.concatenate(buffer)
        buffer.clear()
        sorted_keys.view(np.uint64).sort()
        key_offsets = run_offsets(sorted_keys)
        keys = sorted_keys[key_offsets[:-1]]
        counts = np.diff(key_offsets).astype(np.int32)
        shard_ids = assign_shards(keys, shards)
        shard_offsets = run_offsets(shard_ids)
        list_columns = {
            "keys": to_list_array(keys, shard_offsets),
            "counts": to_list_array(counts, shard_offsets),
        }
        return pa.record_batch({"shard": shard_ids[shard_offsets[:-1]], **list_columns})

    for chunk in iter_text_chunks(batches):
        buffer.append(keys_of(chunk["text"]))
        if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
            yield flush()
    if buffer:
        yield flush()
