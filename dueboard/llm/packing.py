"""Bin-pack pieces into fixed-capacity sequences using large-item matching, then best fit.

A sequence holds at most two pieces longer than a third of its capacity, so placing those is a
matching problem that can be solved greedily. Smaller pieces are then placed, longest first, into
the smallest gap that fits them (best-fit decreasing).

Pieces of equal length are interchangeable, so the packing is planned once for the whole corpus from
the length histogram, whose size is bounded by the capacity. Spark then ranks the pieces of each
length and joins them to their slots in the plan. No space is wasted at partition boundaries.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType

from dueboard.llm.frames import broadcast_if_small, limit_arrow_batch_size
from dueboard.operators.ordered import rank_in_blocks
from dueboard.session import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_MIN_SALTS = 1024
_PIECES_PER_SALT = 100_000


class Layout(NamedTuple):
    """A group of ``sequences`` with the same ``runs`` of (length, repeats) and ``gap`` free tokens."""

    gap: int
    sequences: int
    runs: tuple[tuple[int, int], ...] = ()

    def extended(self, num_sequences: int, length: int, repeats: int = 1) -> "Layout":
        """Return a layout for ``num_sequences`` of these sequences, each with more pieces appended."""
        return Layout(
            self.gap - length * repeats, num_sequences, (*self.runs, (length, repeats))
        )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row, by its ``length``, to a position in a sequence of at most ``capacity`` tokens.

    All columns are preserved; ``sequence_id`` (0-based) and ``offset`` (contiguous from 0) are added
    or replaced. Duplicate rows each get their own position. Rows of equal length are ordered by a
    hash of their values, so the result does not depend on partitioning. Rows whose length is null
    or below 1 take no space and get nulls in both columns. Empty input gives an empty result.

    Raises:
        ValueError: A piece is longer than ``capacity``. ``tokenise_into_pieces`` never produces one.
    """
    rows = pieces.select(col("length").cast("bigint"), struct("*").alias("row"))
    with limit_arrow_batch_size(pieces.sparkSession):
        materialized_rows = materialize(rows, "pieces")
    is_non_empty = coalesce(col("length") > 0, lit(False))
    by_length = materialized_rows.filter(is_non_empty).groupBy(
        least("length", lit(capacity + 1))
    )
    histogram = dict(by_length.count().collect())

    hashable_types = (NumericType, StringType, BinaryType)
    hash_columns = [
        col("row")[f.name]
        for f in pieces.schema
        if isinstance(f.dataType, hashable_types)
    ]
    num_salts = max(_MIN_SALTS, max(histogram.values(), default=0) // _PIECES_PER_SALT)
    hashed = materialized_rows.filter(is_non_empty).withColumn(
        "hash", xxhash64(*hash_columns)
    )
    ranked = rank_in_blocks(
        hashed, ["length"], ["hash"], pmod("hash", lit(num_salts)), "rank"
    )

    slots = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _iter_slots(plan_layouts(histogram, capacity))
    ]
    schema = pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(slots, schema))
    assigned = (
        ranked.join(broadcast_if_small(plan), "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .selectExpr(
            "row",
            "first_sequence + nth DIV per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
        .unionByName(
            materialized_rows.filter(~is_non_empty).select("row"),
            allowMissingColumns=True,
        )
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    return assigned.select(row.withField("offset", col("offset")).alias("row")).select(
        "row.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed output of ``tokenise_into_pieces`` into training sequences.

    Returns:
        ``sequence_id``, ``length``, ``token_ids`` and ``segments``. Segments hold the ``offset``,
        ``length``, ``doc_id`` and ``piece`` of each piece and can be used to build an attention mask.
    """
    segment = struct("offset", "length", "doc_id", "piece")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
        sort_array(collect_list(segment)).alias("segments"),
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan the packing from a histogram of piece lengths, using at most three layouts per length."""
    if max(histogram, default=0) > capacity:
        raise ValueError(f"A piece is longer than the capacity of {capacity}")
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    layouts = sorted(_pair_large_pieces(large_counts, capacity))
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        _place_best_fit(layouts, length, histogram[length], capacity)
    return layouts


def _pair_large_pieces(histogram: Mapping[int, int], capacity: int) -> Iterator[Layout]:
    """Greedily pair the longest remaining piece with the longest one that fits in the same sequence."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        num_fitting = bisect_right(lengths, capacity - longest)
        if num_fitting == len(lengths) and remaining[longest] == 1:
            num_fitting -= 1
        selected = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
        num_sequences = min(
            remaining[length] // selected.count(length) for length in selected
        )
        layout = Layout(capacity, num_sequences)
        for length in selected:
            layout = layout.extended(num_sequences, length)
            remaining[length] -= num_sequences
            if not remaining[length]:
                lengths.remove(length)
        yield layout


def _place_best_fit(
    layouts: list[Layout], length: int, count: int, capacity: int
) -> None:
    """Place ``count`` pieces into the smallest gaps that fit, keeping ``layouts`` sorted by gap.

    Once a gap receives a piece, it remains the best fit for as long as another piece fits in it.
    """
    while count:
        index = bisect_left(layouts, length, key=attrgetter("gap"))
        if index < len(layouts):
            best_fit = layouts.pop(index)
        else:
            best_fit = Layout(capacity, -(-count // (capacity // length)))
        repeats = min(best_fit.gap // length, count)
        num_filled = min(best_fit.sequences, count // repeats)
        insort(layouts, best_fit.extended(num_filled, length, repeats))
        if num_filled < best_fit.sequences:
            insort(
                layouts, best_fit._replace(sequences=best_fit.sequences - num_filled)
            )
        count -= num_filled * repeats


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each layout, mapping a range of piece ranks to sequence positions."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            first_rank = next_rank.get(length, 1)
            num_pieces = repeats * layout.sequences
            yield length, first_rank, num_pieces, repeats, first_sequence, offset
            next_rank[length] = first_rank + num_pieces
            offset += length * repeats
        first_sequence += layout.sequences
