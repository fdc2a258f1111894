"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dueboard.llm.batches import sizes_to_offsets, concat_ranges

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class HashedTexts(NamedTuple):
    """Ragged array of hashes, where text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, index: int) -> np.ndarray:
        """Return the hashes of the text at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sizes(self) -> np.ndarray:
        """Return the number of hashes per text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_hash_seeds(count: int) -> np.ndarray:
    """Generate deterministic odd seeds, one per function in a hash family."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def hash_words(
    texts: pa.Array, separators: str = string.whitespace, stem_bytes: int | None = None
) -> HashedTexts:
    """Split texts on ASCII ``separators``, lowercase A-Z and hash each word. Nulls have no words.

    If ``stem_bytes`` is set, words are truncated to that many bytes before hashing.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    if stem_bytes:
        lengths = np.minimum(lengths, stem_bytes)
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    return HashedTexts(
        _hash_spans(data, starts, lengths), np.searchsorted(starts, text_starts)
    )


def hash_shingles(words: HashedTexts, width: int) -> HashedTexts:
    """Hash every shingle of ``width`` words. A shorter text with any words yields one shingle."""
    counts = words.sizes()
    padded_starts = words.bounds[:-1] + width * np.arange(len(counts))
    padded = np.zeros(len(words.values) + width * (len(counts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, counts)] = words.values
    sizes = np.maximum(counts - width + 1, counts > 0)
    return HashedTexts(
        hash_sliding_windows(padded, width)[concat_ranges(padded_starts, sizes)],
        sizes_to_offsets(sizes),
    )


def hash_sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. Requires at least one full window."""
    num_windows = len(values) - width + 1
    hashes = values[:num_windows].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + num_windows]
    return mix64(hashes)


def read_padded_uint64(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read a little-endian uint64 at each start offset, zeroing the bytes beyond its size.

    ``data`` must have eight readable bytes at every start offset.
    """
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[sizes.clip(0, 8)]


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in eight-byte blocks."""
    block_counts = (lengths + 7) >> 3
    offsets = concat_ranges(0, block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - offsets
    blocks = read_padded_uint64(
        data, np.repeat(starts, block_counts) + offsets, remaining
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.view(np.uint64)),
        sizes_to_offsets(block_counts)[:-1],
    )
