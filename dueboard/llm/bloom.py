"""A sharded Bloom filter, with each shard built separately and sized for its own entries.

All bits for an entry fall in a single 64-bit word, so a probe needs only one memory read.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from dueboard.llm.tallies import collect_packed_column, assign_shards
from dueboard.llm.words import mix64

_BITS_PER_ENTRY = 10
_NUM_HASHES = 4


class BloomFilter(NamedTuple):
    """Shard ``i`` is ``words[bounds[i]:bounds[i + 1]]``. The false positive rate is about 2%."""

    words: np.ndarray
    bounds: np.ndarray

    def regions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each key's shard."""
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        return self.bounds[shard_ids], np.diff(self.bounds)[shard_ids]

    def probe(
        self, entries: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each entry might be in the shard given by ``starts`` and ``sizes``."""
        index, mask = _bit_positions(entries, sizes.view(np.uint64))
        return (self.words[starts + index] & mask == mask) & (sizes > 0)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key might be in the shard it is assigned to."""
        return self.probe(keys, *self.regions(keys))


def build_filter_shard(entries: np.ndarray) -> bytes:
    """Build a serialized Bloom filter shard containing ``entries``."""
    words = np.zeros(len(entries) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(words, *_bit_positions(entries, np.uint64(len(words))))
    return words.tobytes()


def collect_filter(
    shards_df: DataFrame, shards: int, max_bytes: int
) -> BloomFilter | None:
    """Collect (``shard``, ``bits``) rows into one filter, or return None if over ``max_bytes``."""
    if (
        shards_df.agg(F.sum(octet_length("bits"))).first()[0] or 0
    ) + 8 * shards > max_bytes:
        return None
    return BloomFilter(*collect_packed_column(shards_df, "bits", shards))


def _bit_positions(
    entries: np.ndarray, sizes: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(entries.view(np.uint64))
    index = (hashes >> np.uint64(32)) * sizes >> np.uint64(32)
    mask = np.zeros_like(hashes)
    for _ in range(_NUM_HASHES):
        mask |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return index.view(np.int64), mask
