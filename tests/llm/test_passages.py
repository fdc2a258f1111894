from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dueboard.llm import near_repeats
from dueboard.llm.batches import sizes_to_offsets
from dueboard.llm.compact_windows import (
    build_compact_windows,
    find_overlap_ranges,
    find_similar_spans,
)
from dueboard.llm.frames import BROADCAST_ROWS_SETTING, scratch_tables
from dueboard.llm.passages import (
    PassageRules,
    find_repeated_passages,
    remove_repeated_passages,
)
from dueboard.llm.words import HashedTexts, mix64
from tests.llm.support import (
    as_text,
    make_documents,
    replace_words,
    reference_shingles,
    plain_words,
    prose,
    table,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def make_document_with_passage(doc_id, passage):
    return doc_id, prose(("before", doc_id), 70) + passage + prose(
        ("after", doc_id), 70
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 9), max_size=30), min_size=1), st.integers(1, 6)
)
def test_windows_cover_every_subsequence_with_one_signature_per_token_set(texts, width):
    values = mix64(np.array([token for text in texts for token in text], np.uint64))
    windows = build_compact_windows(
        HashedTexts(values, sizes_to_offsets(list(map(len, texts)))), width, 1
    )
    starts, signatures_by_set = [], defaultdict(set)
    for row, signature, centre, first, last in zip(*windows):
        for start in range(first, last + 1):
            assert start <= centre < start + width
            starts.append((row, start))
            signatures_by_set[frozenset(texts[row][start : start + width])].add(
                signature
            )
    expected = [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]
    assert sorted(starts) == expected
    assert all(len(signatures) == 1 for signatures in signatures_by_set.values())


@settings(deadline=None)
@given(st.lists(st.tuples(*(st.integers(0, n) for n in (1, 20, 6)))), st.integers(1, 3))
def test_overlap_ranges_match_brute_force(intervals, min_depth):
    groups, starts, sizes = np.array(intervals, int).reshape(-1, 3).T
    ranges = zip(*find_overlap_ranges([groups], starts, starts + sizes, min_depth))
    actual = [
        (groups[i], pos) for i, low, high in ranges for pos in range(low, high + 1)
    ]
    counts = Counter(
        (g, start + n) for g, start, size in intervals for n in range(size + 1)
    )
    assert actual == sorted(key for key, count in counts.items() if count >= min_depth)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), max_size=40),
    st.integers(1, 9),
)
def test_similar_spans_match_brute_force(pairs, width):
    target, source = np.array(pairs, np.uint32).reshape(-1, 2).T
    covered = set()
    for pos in range(len(pairs) - width + 1):
        left, right = (Counter(side[pos : pos + width]) for side in (target, source))
        if 100 * (left & right).total() >= 60 * (left | right).total():
            covered.update(range(pos, pos + width))
    runs = defaultdict(list)
    for rank, pos in enumerate(sorted(covered)):
        if target[pos] in source:
            runs[pos - rank].append(pos)
    expected = [
        (run[0], run[-1] + 1) for run in runs.values() if run[-1] - run[0] + 1 >= width
    ]
    assert list(find_similar_spans(target, source, width, 60)) == expected


def test_finds_exact_and_near_repeats(spark):
    long_passage = prose("long", 160)
    min_length_passage = prose("least", 50)
    short_passage = prose("short", 49)
    rows = [
        make_document_with_passage(1, long_passage),
        make_document_with_passage(
            2, [word.upper().replace("É", "é") for word in long_passage]
        ),
        make_document_with_passage(3, replace_words(long_passage, 40, 100)),
        make_document_with_passage(
            4, long_passage[:45] + ["inserted"] + long_passage[45:90]
        ),
        (5, min_length_passage),
        (6, prose("very long", 60_000) + min_length_passage),
        *(make_document_with_passage(n, short_passage) for n in (7, 8)),
        make_document_with_passage(9, replace_words(long_passage, *range(0, 160, 12))),
        (10, prose("twice", 60) * 2),
    ]
    actual = find_repeated_passages(make_documents(spark, rows))
    assert collect_sorted_rows(actual.drop("source_start").distinct()) == [
        (2, 70, 230, 1),
        (3, 70, 230, 1),
        (4, 70, 161, 1),
        (6, 60_000, 60_050, 5),
    ]


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "shuffled"])
def test_keeps_first_occurrences_and_removes_all_exact_repeats(spark, configure, limit):
    configure(BROADCAST_ROWS_SETTING, limit)
    hot_passage = prose("hot", 55)
    phrases = [prose(("phrase", n), 40) for n in range(4)]
    # Every shingle of the composite appears in an earlier document, but none shares a full passage with it.
    composite = [word for phrase in phrases for word in phrase]
    partial_matches = [
        make_document_with_passage(-1 - n, composite[20 * n : 20 * n + 30])
        for n in range(8)
    ]
    repetitive = ["the"] * 300
    unaffected = [
        *partial_matches,
        (1, None),
        (2, ""),
        (None, hot_passage),
        (3, prose(3, 80)),
        (3, prose(3, 80) + ["x"]),
    ]
    originals = [
        make_document_with_passage(10, hot_passage),
        make_document_with_passage(11, composite),
        (12, repetitive),
    ]
    repeats = [
        make_document_with_passage(n, hot_passage) for n in [*range(100, 400), 100]
    ] + [make_document_with_passage(20, composite)]
    repeats.append(make_document_with_passage(21, repetitive[:200]))
    docs = make_documents(spark, unaffected + originals + repeats)
    cleaned = remove_repeated_passages(docs, PassageRules(filter_bytes=limit))
    actual = collect_sorted_rows(cleaned.drop("removed"))

    expected = [(doc_id, as_text(words), 0) for doc_id, words in unaffected + originals]
    expected += [
        (n, as_text(make_document_with_passage(n, [])[1]), len(words) - 140)
        for n, words in repeats
    ]
    assert_same_rows(((i, text, removed) for i, text, _, removed in actual), expected)
    assert {i for i, _, repeated, _ in actual if repeated} == {
        i for i, _ in originals + repeats
    }
    words_by_doc = {
        doc_id: plain_words(text) for doc_id, text, *_ in actual if doc_id is not None
    }
    ngram_counts = Counter(
        ngram
        for words in words_by_doc.values()
        for ngram in reference_shingles(words, 50)
    )
    assert max(ngram_counts.values()) == 1


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "shuffled"])
def test_removes_near_repeats_made_of_frequent_lines(spark, configure, limit):
    configure(BROADCAST_ROWS_SETTING, limit)
    rows, expected = [], {}
    for n in range(100):
        passage = prose(("lines", n), 90)
        # Each line appears alone in an earlier document. For every second passage, so do the shingles that span lines.
        size = 15 + 4 * (n % 2)
        rows += [
            make_document_with_passage(-1 - 100 * n - pos, passage[pos : pos + size])
            for pos in range(0, 90, 15)
        ]
        replacement = [["changed"], [], ["inserted", passage[45]]][n % 3]
        edited = passage[:45] + replacement + passage[46:]
        rows += [
            make_document_with_passage(n, passage),
            make_document_with_passage(1_000 + n, edited),
        ]
        expected[1_000 + n] = len(edited)
    cleaned = remove_repeated_passages(
        make_documents(spark, rows), PassageRules(filter_bytes=limit)
    )
    assert (
        dict(
            collect_sorted_rows(
                cleaned.filter("removed_words > 0"), "doc_id", "removed_words"
            )
        )
        == expected
    )


def test_finds_source_among_many_partial_matches(spark):
    passage, rng = prose("stock", 90), Random(0)
    starts = (rng.randrange(-25, 85) for _ in range(1_500))
    rows = [
        make_document_with_passage(n, passage[max(pos, 0) : pos + 30])
        for n, pos in enumerate(starts)
    ]
    rows += [
        make_document_with_passage(2_000, passage),
        make_document_with_passage(2_001, replace_words(passage, 45)),
    ]
    actual = find_repeated_passages(make_documents(spark, rows))
    assert collect_sorted_rows(actual) == [(2_001, 70, 160, 2_000, 70)]


def test_removes_near_repeats_of_repetitive_passages(spark):
    first, second = ["la"] * 40, ["di"] * 40
    rows = [
        make_document_with_passage(n, words[:n])
        for n, words in enumerate([first, second] * 5, 25)
    ]
    rows += [
        make_document_with_passage(100, first + second),
        make_document_with_passage(101, [*first, "inserted", *second]),
    ]
    cleaned = remove_repeated_passages(make_documents(spark, rows))
    assert collect_sorted_rows(
        cleaned.filter("removed_words > 0"), "doc_id", "removed_words"
    ) == [(101, 81)]


def test_deduplicates_identical_candidates_and_reports_earliest_source(spark):
    passage = mix64(np.arange(1, 87, dtype=np.uint64))
    edited = np.concatenate([passage[:40], mix64(passage[40:45]), passage[45:]])
    rows = [(n, n, 0, passage.tobytes()) for n in range(10)] + [
        (99, 99, 0, edited.tobytes())
    ]
    excerpts = table(
        spark, "doc_id bigint, row_key bigint, start bigint, text binary", rows
    )
    columns = ["doc_id", "row_key", "source_id", "source_key", "shift", "start", "end"]
    known_repeats = [(n, n, 0, 0, 0, 0, 90) for n in range(1, 10)]
    passages = table(
        spark, ", ".join(f"{name} bigint" for name in columns), known_repeats
    )
    with scratch_tables() as store:
        threshold = near_repeats.SimilarityThreshold(46, 5, 80)
        actual = near_repeats.add_near_repeats(
            passages, excerpts, threshold, 2**20, store
        )
        assert collect_sorted_rows(
            actual.filter("doc_id = 99"), "source_id", "start", "end"
        ) == [(0, 0, 90)]


def test_finds_source_when_candidates_span_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_repeats, "_TILE_ROWS", 1)
    passage = prose("tiled", 90)
    rows = [
        make_document_with_passage(n, passage[max(pos, 0) : pos + 48])
        for n, pos in enumerate(range(-3, 46))
    ]
    rows += [
        make_document_with_passage(2_000, passage),
        make_document_with_passage(2_001, replace_words(passage, 45)),
    ]
    actual = find_repeated_passages(make_documents(spark, rows))
    assert collect_sorted_rows(actual) == [(2_001, 70, 160, 2_000, 70)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
