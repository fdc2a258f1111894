from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dueboard.llm.packing import assemble_sequences, pack_pieces, plan_layouts
from dueboard.llm.tokens import TOKEN_TYPE, CachingWordEncoder, tokenise_into_pieces
from tests.llm.support import (
    as_text,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def decode_token_ids(data):
    return np.frombuffer(data, TOKEN_TYPE).tolist()


def reference_packing_gaps(lengths, capacity):
    """Run the same bin-packing algorithm one piece at a time and return each bin's unused capacity."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    gaps = []
    while large:
        gap = capacity - large.pop()
        if candidates := [length for length in large if length <= gap]:
            large.remove(candidates[-1])
            gap -= candidates[-1]
        gaps.append(gap)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if max(gaps, default=0) < length:
            gaps.append(capacity)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    return sorted(gaps)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_planned_layouts_match_reference_packing(lengths):
    layouts = plan_layouts(Counter(lengths), 24)
    sequences = [layout for layout in layouts for _ in range(layout.sequences)]
    packed_lengths = [
        length
        for seq in sequences
        for length, repeats in seq.runs
        for _ in range(repeats)
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    assert sorted(seq.gap for seq in sequences) == reference_packing_gaps(lengths, 24)
    assert len(layouts) <= 3 * len(set(lengths))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    encoder = CachingWordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    parts = [*"   \n\t\xa0\x1c\x85\u2028.'é7😀", "the", "'s", "<|endoftext|>"]

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(st.lists(st.sampled_from(parts), max_size=14).map("".join), min_size=1)
    )
    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_same_token_ids()


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    rows = [(n, as_text(prose(n, n % 45))) for n in range(200)]
    rows += [
        (200, None),
        (None, "no id"),
        (201, "a" + " a" * 62),
        (202, as_text(prose(0, 20_000))),
    ]
    pieces = tokenise_into_pieces(
        make_documents(spark, rows), tokenizer_file, capacity=64, end_id=2
    )
    sequences = assemble_sequences(pack_pieces(pieces, 64)).collect()

    pieces_by_doc = {doc_id: {} for doc_id, _ in rows}
    for sequence in sequences:
        ids, segments = decode_token_ids(sequence.token_ids), sequence.segments
        *offsets, total = accumulate(
            (segment.length for segment in segments), initial=0
        )
        assert [segment.offset for segment in segments] == offsets
        assert total == len(ids) == sequence.length <= 64
        for offset, length, doc_id, piece in segments:
            pieces_by_doc[doc_id][piece] = ids[offset : offset + length]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        first_piece, *full_pieces = (
            pieces_by_doc[doc_id][piece] for piece in range(len(pieces_by_doc[doc_id]))
        )
        assert all(len(piece) == 64 for piece in full_pieces)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert [token for piece in (first_piece, *full_pieces) for token in piece] == [
            *expected,
            2,
        ]
    assert len(sequences) <= 1.02 * sum(sequence.length for sequence in sequences) / 64


def test_preserves_columns_of_duplicate_and_null_or_zero_length_rows(spark):
    rows = [(5, "x")] * 3 + [(None, "x"), (0, "x")]
    packed = pack_pieces(
        with_conflicting_columns(table(spark, "length int, offset string", rows)), 10
    )
    assert collect_sorted_rows(packed, "length", "offset", "hash") == [
        (0, None, "own"),
        (5, 0, "own"),
        (5, 0, "own"),
        (5, 5, "own"),
        (None, None, "own"),
    ]


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_pieces(table(spark, "length int", [(11,)]), 10)


def test_handles_empty_input(spark, tokenizer_file):
    assert pack_pieces(
        tokenise_into_pieces(make_documents(spark, []), tokenizer_file, 8, 2), 8
    ).isEmpty()
