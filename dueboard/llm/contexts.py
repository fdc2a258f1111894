"""Vectorized comparison of the tokens around a text position with candidate contexts.

A *context* is a sequence of 32-bit tokens around a ``centre``, which is token ``at`` of its text.
Tokens unique to one document cannot match and are set to 0, so contexts that differ only in those
tokens are equal.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dueboard.llm.batches import distinct, concat_ranges
from dueboard.llm.compact_windows import find_similar_spans, find_true_runs, rolling_sum

_SMALL_CONTEXT_COUNT = 16
_ALIGNMENT_BATCH_SIZE = 512
_UNMATCHED = 1


class SimilarityThreshold(NamedTuple):
    """Windows of ``width`` shingles match at a Jaccard similarity of at least ``min_percent``."""

    width: int
    shingle_words: int
    min_percent: int

    @property
    def slack(self) -> int:
        """The maximum number of a window's tokens that can be missing from a similar window."""
        return self.width * (100 - self.min_percent) // (100 + self.min_percent)

    @property
    def reach(self) -> int:
        """The number of tokens compared on each side of a position."""
        return 2 * self.width


class AlignedContexts:
    """The contexts of one key as matrix rows, sorted by document ID and aligned on their centres."""

    def __init__(self, batch: pa.RecordBatch, radius: int) -> None:
        columns = [
            batch[name].to_numpy() for name in ("doc_id", "row_key", "at", "centre")
        ]
        order = np.lexsort(columns[::-1])
        self.ids, self.row_keys, self.places, centres = (
            column[order] for column in columns
        )
        contexts = batch["context"].take(order).to_pylist()
        sizes = np.array([len(context) // 4 for context in contexts])
        self.starts = radius - centres
        self.ends = radius - centres + sizes
        self.tokens = np.zeros((len(order), 2 * radius), np.uint32)
        flat_indices = concat_ranges(
            np.arange(len(order)) * 2 * radius + self.starts, sizes
        )
        self.tokens.ravel()[flat_indices] = np.frombuffer(b"".join(contexts), np.uint32)

    def holding(self, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of the rows that contain any of the given tokens."""
        sorted_tokens, rows = self._index
        starts, ends = (
            sorted_tokens.searchsorted(distinct(tokens), side)
            for side in ("left", "right")
        )
        return np.flatnonzero(np.bincount(rows[concat_ranges(starts, ends - starts)]))

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(self.tokens))[:, None]
        return np.divmod(
            distinct((self.tokens * np.int64(len(rows)) + rows).ravel()), len(rows)
        )


class Probe:
    """A query position whose ``wanted`` tokens may belong to a matching passage.

    The position is shifted by up to ``play`` tokens in either direction during alignment.
    """

    def __init__(self, probe: dict, likeness: SimilarityThreshold) -> None:
        self._likeness = likeness
        self._play = probe["play"]
        self._middle = likeness.reach + self._play
        context = np.frombuffer(probe["context"], np.uint32)
        self._start = self._middle - probe["centre"]
        self._end = self._start + len(context)
        self._tokens = np.maximum(self._padded(context), _UNMATCHED)
        self._wanted = self._padded(np.frombuffer(probe["wanted"], bool))
        self._kept = self._padded(np.frombuffer(probe["kept"], bool))
        self._values = distinct(self._tokens)
        self._codes = self._values.searchsorted(self._tokens)
        self._frequent = (np.bincount(self._codes) > likeness.slack) & (
            self._values != _UNMATCHED
        )
        self._tried: set[tuple] = set()

    def is_settled(self) -> bool:
        """Return whether no ``wanted`` token remains in any window spanning the position."""
        return not self._wanted[self._near].any()

    def search(
        self, candidates: AlignedContexts, num_earlier: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Search the first ``num_earlier`` candidates until the probe is resolved.

        Yields the candidate's row index and three offsets relative to the probe position: the token
        aligned with the candidate's centre, and the start and end word of the passage. With few
        candidates, every match is reported; with many, only those that can add words to a passage.
        """
        initial_rows = np.arange(min(num_earlier, _SMALL_CONTEXT_COUNT))
        yield from self._compare(
            candidates,
            initial_rows,
            _SMALL_CONTEXT_COUNT if num_earlier <= _SMALL_CONTEXT_COUNT else 0,
        )
        rows = np.arange(_SMALL_CONTEXT_COUNT, num_earlier)
        last_wanted_count = None
        batch_size = max(_ALIGNMENT_BATCH_SIZE // (2 * self._play + 1), 1)
        while len(rows) and not self.is_settled():
            if last_wanted_count != (last_wanted_count := self._wanted.sum()):
                rows = self._helpful(candidates, rows)
            yield from self._compare(candidates, rows[:batch_size], 0)
            rows = rows[batch_size:]

    @property
    def _near(self) -> slice:
        return slice(self._likeness.reach - self._likeness.width, -self._likeness.width)

    def _padded(self, values: np.ndarray) -> np.ndarray:
        padded = np.zeros(
            2 * self._middle - self._end + self._start + len(values), values.dtype
        )
        padded[self._start : self._start + len(values)] = values
        return padded

    def _is_open(self) -> np.ndarray:
        return rolling_sum(self._kept, self._likeness.shingle_words) > 0

    def _helpful(self, candidates: AlignedContexts, rows: np.ndarray) -> np.ndarray:
        if (find_bridgeable_gaps(self._is_open(), self._likeness) & self._wanted)[
            self._near
        ].any():
            return rows
        wanted_tokens = self._tokens[self._near][self._wanted[self._near]]
        return np.intersect1d(
            rows, candidates.holding(wanted_tokens), assume_unique=True
        )

    def _compare(
        self, candidates: AlignedContexts, rows: np.ndarray, num_forced: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Compare the first ``num_forced`` viable alignments, then only those that can add words."""
        width, shingle_words, min_percent = self._likeness
        for index, (row, shift, candidate_tokens, reachable) in enumerate(
            self._alignments(candidates, rows)
        ):
            if (
                index >= num_forced
                and not self._wanted[shift : shift + len(candidate_tokens)][
                    reachable
                ].any()
            ):
                continue
            start = max(candidates.starts[row], self._start - shift)
            end = min(candidates.ends[row], self._end - shift)
            alignment_key = shift, start, candidate_tokens[start:end].tobytes()
            if end - start < width or (
                index >= num_forced and alignment_key in self._tried
            ):
                continue
            self._tried.add(alignment_key)
            probe_tokens = self._tokens[shift + start : shift + end]
            for span_start, span_end in find_similar_spans(
                probe_tokens, candidate_tokens[start:end], width, min_percent
            ):
                span_start = shift + start + span_start
                span_end = shift + start + span_end + shingle_words - 1
                self._kept[span_start:span_end] = False
                self._wanted &= self._is_open()
                yield row, shift - self._play, span_start - self._middle, span_end - self._middle

    def _alignments(
        self, candidates: AlignedContexts, rows: np.ndarray
    ) -> Iterator[tuple]:
        """Return the viable alignments, each with a mask of the tokens its passages could cover."""
        width = self._likeness.width
        max_missing = self._likeness.slack
        candidate_tokens = candidates.tokens[rows]
        codes = np.minimum(
            self._values.searchsorted(candidate_tokens), len(self._values) - 1
        )
        hits = self._values[codes] == candidate_tokens
        viable_windows = _rolling_sum_2d(~hits, width) <= max_missing
        viable_rows = np.flatnonzero(viable_windows.any(axis=1))
        if not len(viable_rows):
            return iter(())
        present = np.zeros((len(rows), len(self._values)), bool)
        present[np.nonzero(hits)[0], codes[hits]] = True

        row_indices, shifts = np.divmod(
            np.arange(len(viable_rows) * (2 * self._play + 1)), 2 * self._play + 1
        )
        row_indices = viable_rows[row_indices]
        candidate_tokens = (candidate_tokens * hits)[row_indices]
        probe_codes = self._codes[
            shifts[:, None] + np.arange(candidate_tokens.shape[1])
        ]
        shared = present[row_indices[:, None], probe_codes]
        missing_counts = _rolling_sum_2d(~shared & ~self._frequent[probe_codes], width)
        for code in np.flatnonzero(self._frequent):
            surplus = (probe_codes == code).astype(np.int8) - (
                candidate_tokens == self._values[code]
            )
            missing_counts += np.maximum(_rolling_sum_2d(surplus, width), 0)
        covered = _coverage_mask_2d(
            viable_windows[row_indices] & (missing_counts <= max_missing), width
        )
        trimmed = (
            _forward_fill_marks(shared, covered)
            & _forward_fill_marks(shared[:, ::-1], covered[:, ::-1])[:, ::-1]
        )
        reachable = _coverage_mask_2d(_rolling_sum_2d(trimmed, width) == width, width)
        is_viable = reachable.any(axis=1)
        return zip(
            rows[row_indices[is_viable]],
            shifts[is_viable],
            candidate_tokens[is_viable],
            reachable[is_viable],
        )


def find_bridgeable_gaps(
    is_uncovered: np.ndarray, likeness: SimilarityThreshold
) -> np.ndarray:
    """Return a mask of the uncovered tokens that a passage can span without matching any of them."""
    gaps = np.zeros_like(is_uncovered)
    for start, end in find_true_runs(is_uncovered):
        gaps[start:end] = (
            0 < start and end < len(gaps) and end - start <= 2 * likeness.slack
        )
    return gaps


def _rolling_sum_2d(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.zeros((len(values), values.shape[1] + 1), np.int32)
    values.cumsum(axis=1, dtype=np.int32, out=prefix_sums[:, 1:])
    return prefix_sums[:, width:] - prefix_sums[:, :-width]


def _coverage_mask_2d(starts: np.ndarray, width: int) -> np.ndarray:
    padding = np.zeros((len(starts), width - 1), bool)
    return (
        _rolling_sum_2d(np.concatenate([padding, starts, padding], axis=1), width) > 0
    )


def _forward_fill_marks(marked: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens at or after a marked token within the same covered run."""
    positions = np.arange(1, covered.shape[1] + 1, dtype=np.int32)
    last_marked, last_uncovered = np.maximum.accumulate(
        [marked * positions, ~covered * positions], 2
    )
    return last_marked > last_uncovered
