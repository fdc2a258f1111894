"""NumPy routines for compact windows, interval overlap counting and aligned passage comparison.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (SIGMOD 2023). In the Cartesian tree of a text's token hashes, each node
holds the minimum hash of its span, so all subsequences within that span that contain that token
share a min-hash. Only about 2n / (width + 1) nodes span at least ``width`` tokens, and together
they cover all subsequences of that width.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from dueboard.llm.batches import concat_ranges, run_offsets
from dueboard.llm.words import HashedTexts, mix64, generate_hash_seeds

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B1


class Windows(NamedTuple):
    """Compact windows, stored as parallel arrays.

    In text ``row``, all subsequences with a start position from ``first`` to ``last`` share
    ``signature``, which identifies the hash function and the token at ``centre``.
    """

    row: np.ndarray
    signature: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(tokens: HashedTexts, width: int, num_hashes: int) -> Windows:
    """Build the compact windows of every text for each hash function."""
    # Break ties between equal tokens by hashed position to keep the tree shallow on repetitive text.
    position_hashes = (
        concat_ranges(0, tokens.sizes()).view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        & _LOW_32_BITS_MASK
    )
    levels = [np.empty((len(Windows._fields), 0), np.int64)]
    for seed in generate_hash_seeds(num_hashes):
        priorities = np.append(
            tokens.values * seed & ~_LOW_32_BITS_MASK | position_hashes, np.uint64(0)
        )
        for rows, left, centre, right in _iter_wide_nodes(
            priorities, tokens.bounds, width
        ):
            signatures = mix64(tokens.values[tokens.bounds[rows] + centre] + seed).view(
                np.int64
            )
            first = np.maximum(left, centre - width + 1)
            last = np.minimum(centre, right - width)
            levels.append(np.stack([rows, signatures, centre, first, last]))
    return Windows(*np.concatenate(levels, axis=1))


def _iter_wide_nodes(
    priorities: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Traverse all Cartesian trees level by level, yielding nodes that span at least ``width``."""
    rows = np.arange(len(offsets) - 1)
    spans = np.stack([np.zeros_like(rows), np.diff(offsets)], axis=1)
    inverse_multiplier = np.uint64(pow(_HASH_MULTIPLIER, -1, 2**32))
    while (is_wide := spans[:, 1] - spans[:, 0] >= width).any():
        rows, spans = rows[is_wide], spans[is_wide]
        min_priorities = np.minimum.reduceat(
            priorities, (spans + offsets[rows, None]).ravel()
        )[::2]
        left, right = spans.T
        centre = (min_priorities * inverse_multiplier & _LOW_32_BITS_MASK).view(
            np.int64
        )
        yield rows, left, centre, right
        rows = np.repeat(rows, 2)
        spans = np.stack([left, centre, centre + 1, right], axis=1).reshape(-1, 2)


def find_overlap_ranges(
    group_keys: Sequence[np.ndarray],
    first: np.ndarray,
    last: np.ndarray,
    min_depth: int,
    max_gap: int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ranges covered by at least ``min_depth`` intervals from the same group.

    Ranges separated by at most ``max_gap`` positions are merged.

    Returns:
        For each range, the index of one interval in its group, and its first and last positions.
    """
    interval_idx = np.tile(np.arange(len(first)), 2)
    positions = np.append(first, last + 1)
    deltas = np.repeat([1, -1], len(first))
    order = np.lexsort([deltas, positions, *(key[interval_idx] for key in group_keys)])
    interval_idx, positions = interval_idx[order], positions[order]
    covered_idx = np.flatnonzero(np.cumsum(deltas[order]) >= min_depth)
    starts = positions[covered_idx]
    ends = positions[covered_idx + 1]
    range_ids = np.cumsum(starts > np.roll(ends, 1) + max_gap)
    offsets = run_offsets(
        range_ids, *(key[interval_idx[covered_idx]] for key in group_keys)
    )
    return (
        interval_idx[covered_idx[offsets[:-1]]],
        starts[offsets[:-1]],
        ends[offsets[1:] - 1] - 1,
    )


def rolling_sum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the sum of each sliding window of ``width`` values."""
    prefix_sums = values.cumsum()
    sums = prefix_sums[width - 1 :].copy()
    sums[1:] -= prefix_sums[:-width]
    return sums


def coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the tokens covered by a window of ``width`` whose start is flagged."""
    padding = np.zeros(width - 1, bool)
    return rolling_sum(np.concatenate([padding, start_mask, padding]), width) > 0


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one (start, exclusive end) row per run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)


def find_similar_spans(
    tokens: np.ndarray, other_tokens: np.ndarray, width: int, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield the spans of ``tokens`` that are near-duplicates of the aligned ``other_tokens``.

    Both arrays must hold 32-bit tokens and have the same length. Aligned windows of ``width``
    tokens are compared by exact multiset Jaccard similarity. Similar windows are merged and trimmed
    to start and end on a shared token, and spans shorter than ``width`` are dropped.
    """
    if len(tokens) < width:
        return
    mismatch_idx = (tokens != other_tokens).nonzero()[0]
    if not len(mismatch_idx):
        yield 0, len(tokens)
        return
    sorted_other = np.sort(other_tokens)
    is_shared = (
        sorted_other.take(sorted_other.searchsorted(tokens), mode="clip") == tokens
    )
    if 100 * rolling_sum(is_shared, width).max() < min_percent * width:
        return
    intersection_sizes = _rolling_intersection_sizes(
        tokens, other_tokens, mismatch_idx, width
    )
    is_similar = 100 * intersection_sizes >= min_percent * (
        2 * width - intersection_sizes
    )
    for start, end in find_true_runs(coverage_mask(is_similar, width)).tolist():
        first, last = is_shared[start:end].nonzero()[0][[0, -1]].tolist()
        if last - first + 1 >= width:
            yield start + first, start + last + 1


def _rolling_intersection_sizes(
    tokens: np.ndarray, other_tokens: np.ndarray, mismatch_idx: np.ndarray, width: int
) -> np.ndarray:
    """Return the multiset intersection size for each pair of aligned windows of ``width`` tokens.

    The difference in a token's count between the two sides only changes when a position in
    ``mismatch_idx`` enters or leaves the window.
    """
    event_tokens = np.concatenate(
        [tokens[mismatch_idx], other_tokens[mismatch_idx]] * 2
    ).astype(np.int64)
    event_positions = np.concatenate([mismatch_idx] * 2 + [mismatch_idx + width] * 2)
    order = (event_tokens << 31 | event_positions).argsort()
    deltas = np.array([1, -1, -1, 1]).repeat(len(mismatch_idx))[order]
    count_diffs = deltas.cumsum()
    unmatched_counts = np.bincount(
        event_positions[order],
        abs(count_diffs) - abs(count_diffs - deltas),
        len(tokens),
    ).cumsum()
    return width - unmatched_counts[width - 1 : len(tokens)] / 2
