"""Helpers for processing Arrow batches inside Spark tasks with bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**19


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = _CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most ``chunk_bytes`` of text plus a row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches.

    Yields each batch with its group offsets. For many small groups this is much cheaper than
    having Spark make one call per group.
    """

    def with_offsets(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return batch, run_offsets(*(batch[key].to_numpy() for key in keys))

    buffer: list[pa.RecordBatch] = []
    for batch, offsets in map(with_offsets, filter(len, batches)):
        buffer.append(batch.slice(0, offsets[1]))
        if len(offsets) > 2:
            yield with_offsets(pa.concat_batches(buffer))
            buffer = [batch.slice(offsets[-2])]
        if len(offsets) > 3:
            yield batch.slice(offsets[1], offsets[-2] - offsets[1]), offsets[
                1:-1
            ] - offsets[1]
    if buffer:
        yield with_offsets(pa.concat_batches(buffer))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, then the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
