from itertools import combinations
from random import Random

import numpy as np
import pytest

from dueboard.llm import odd_sketches
from dueboard.llm.frames import BROADCAST_ROWS_SETTING
from dueboard.llm.near_duplicates import (
    NearDuplicateRules,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from dueboard.llm.words import HashedTexts
from tests.llm.support import (
    as_text,
    assert_keeps_columns,
    make_documents,
    replace_words,
    reference_shingles,
    plain_words,
    prose,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def brute_force_duplicate_groups(rows, width):
    shingle_sets = [
        (doc_id, reference_shingles(plain_words(text), width)) for doc_id, text in rows
    ]
    group_ids = {doc_id: doc_id for doc_id, _ in rows if doc_id is not None}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        if group_ids[left_id] != group_ids[right_id] and 100 * len(
            left & right
        ) >= 80 * len(left | right):
            low, high = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (i, len(shingles), group_ids.get(i), group_ids.get(i) == i)
        for i, shingles in shingle_sets
    ]


def test_groups_match_brute_force_when_buckets_are_split_into_blocks(spark, configure):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = Random(1)
    base = prose("base", 100)
    chain = prose(2, 200)
    long_text = prose(3, 40_000)
    threshold_text = prose(4, 104)
    texts = [
        *(
            replace_words(base, *rng.sample(range(100), 1 + n % 4), mark=n)
            for n in range(120)
        ),
        *(chain[start : start + 100] for start in range(0, 100, 10)),
        *(threshold_text[:size] for size in (83, 103)),
        *(prose(5, 104)[:size] for size in (83, 104)),
        long_text,
        replace_words(long_text, 39_990),
        long_text[:30_000],
        *[None, None, "", " \n", "One two", "one\tTWO", "É", "é"],
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), start=-20))
    rows += [
        (None, chain[:100]),
        (None, chain[:100]),
        rows[0],
        (500, "one two"),
        (500, "three"),
    ]
    rules = NearDuplicateRules(
        shingle_words=4, block_documents=16, block_shingles=20_000
    )
    actual = find_near_duplicate_groups(make_documents(spark, rows), rules)
    assert_same_rows(collect_sorted_rows(actual), brute_force_duplicate_groups(rows, 4))


def test_keeps_one_document_per_group(spark):
    words = prose(1, 200)
    expected = [
        (1, words),
        (4, "twice"),
        (5, None),
        (6, None),
        (None, words),
        (7, "a"),
        (7, "b"),
    ]
    near_duplicates = [
        (100 + n, replace_words(words, n % 200, mark=n)) for n in range(700)
    ]
    docs = make_documents(
        spark, [*expected, (2, words), (4, "twice"), *near_duplicates]
    )
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(
        collect_sorted_rows(deduplicated, "doc_id", "text"),
        ((i, as_text(t)) for i, t in expected),
    )
    assert_keeps_columns(deduplicated, docs)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("similarity", [0.8, 0.95])
def test_odd_sketches_estimate_high_similarities(similarity):
    num_pairs, num_samples, num_bits = 200, 384, 1024
    values = np.random.default_rng(1).integers(0, 2**64, (num_pairs, 400), np.uint64)

    def build_sketches(size):
        sets = HashedTexts(values[:, :size].ravel(), np.arange(num_pairs + 1) * size)
        return odd_sketches.build_odd_sketches(
            odd_sketches.minhash_samples(sets, num_samples), num_bits
        )

    distances = odd_sketches.pairwise_hamming_distance(
        build_sketches(400), build_sketches(round(400 * similarity))
    )
    estimates = odd_sketches.estimate_similarity(distances, num_samples, num_bits)
    stddev = odd_sketches.similarity_stddev(similarity, num_samples, num_bits)
    assert estimates.diagonal().mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.diagonal().std() == pytest.approx(stddev, rel=0.2)
    assert estimates[0, 1:].max() < 4 * odd_sketches.similarity_stddev(
        0, num_samples, num_bits
    )
