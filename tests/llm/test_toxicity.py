"""The insults in these tests are made-up nonsense words."""

from random import Random

import numpy as np
import pytest

from dueboard.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from dueboard.llm.queries import train_toxicity_model_from_labels
from dueboard.llm.toxicity import (
    TrainingSampleLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import assert_keeps_columns, make_documents, prose, table
from tests.support.compare import collect_sorted_rows

INSULTS = ["zorblat", "quizzle", "жмурк", "wumpus"]
VOCABULARY = prose("harmless", 300)


def make_harmless_words(seed, count=80):
    return Random(seed).choices(VOCABULARY, k=count)


def make_toxic_words(seed, count=80):
    return make_harmless_words(seed, count) + Random(seed).choices(
        INSULTS, k=3 + count // 60
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where 20% of documents are toxic and only 25% of those are labelled."""
    rows = [
        (n, make_harmless_words(n) if n % 5 else make_toxic_words(n))
        for n in range(1_500)
    ]
    docs = make_documents(spark, [*rows, (None, None), (None, "a"), rows[0]])
    positive_ids = [(n,) for n in [*range(0, 1_500, 20), 0, None, -1]]
    limits = TrainingSampleLimits(positives=60, unlabelled=1_000)
    return train_toxicity_model(
        docs, table(spark, "doc_id bigint", positive_ids), 0.2, limits
    )


def test_classifies_held_out_texts(spark, model):
    rows = [
        (n, make_harmless_words(-n, n) if n % 2 else make_toxic_words(-n, n))
        for n in range(1, 900, 3)
    ]
    scores = collect_sorted_rows(score_toxicity(make_documents(spark, rows), model))
    assert [score >= 0.7 for _, score in scores] == [n % 2 == 0 for n, _ in rows]


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, make_harmless_words(3, 60_000)),
        (4, "fine"),
        (4, "fine"),
        (None, "a"),
    ]
    toxic_rows = [
        (4, "“ZORBLAT”, Жмурк… quizzle!"),
        (None, make_harmless_words(5, 60_000) + INSULTS * 4),
    ]
    docs = make_documents(spark, clean_rows + toxic_rows)
    filtered = drop_toxic(docs, model)
    assert collect_sorted_rows(filtered, "doc_id") == [
        (doc_id,) for doc_id, _ in clean_rows
    ]
    assert_keeps_columns(filtered, docs)


def test_duplicates_of_long_toxic_text_do_not_change_model(spark):
    def train(rows):
        labels = table(
            spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n, _ in rows]
        )
        return train_toxicity_model_from_labels(make_documents(spark, rows), labels)

    long_toxic_text = prose("rant", 1_500) + INSULTS[:1] * 20
    rows = [
        (n, make_harmless_words(n) if n % 5 else make_toxic_words(n))
        for n in range(500)
    ] + [(500, long_toxic_text)]
    baseline = train(rows)
    with_duplicates = train(
        rows + [(500 + n // 2 * 5, long_toxic_text) for n in range(300)]
    )
    held_out = make_documents(
        spark,
        [
            (n, make_harmless_words(n) if n % 2 else make_toxic_words(n))
            for n in range(600, 640)
        ],
    )
    assert collect_sorted_rows(drop_toxic(held_out, with_duplicates), "doc_id") == [
        (n,) for n in range(601, 640, 2)
    ]
    assert with_duplicates.terms.tolist() == baseline.terms.tolist()
    assert [*with_duplicates.weights, with_duplicates.bias] == pytest.approx(
        [*baseline.weights, baseline.bias]
    )


def test_discriminative_terms_get_nonzero_weights(spark):
    slang = prose("slang", 1_500)
    docs = make_documents(
        spark, [(n, make_harmless_words(n) + slang * (n < 20)) for n in range(100)]
    )
    trained_model = train_toxicity_model(docs, docs.filter("doc_id < 20"), prior=0.2)
    # Each word produces two terms, and a few of them are lost to hash collisions.
    assert np.count_nonzero(trained_model.weights) > 2_950


@pytest.mark.parametrize("rows", [[], [(1, "zorblat"), (2, None)]])
def test_scores_are_zero_without_labelled_positives(spark, rows):
    docs = make_documents(spark, rows)
    empty_model = train_toxicity_model(docs, docs.limit(0), prior=0.1)
    assert collect_sorted_rows(score_toxicity(docs, empty_model)) == [
        (doc_id, 0.0) for doc_id, _ in rows
    ]


def test_class_prior_accounts_for_unlabelled_positives():
    def make_examples(count, num_with_feature):
        return SparseRows(
            count,
            np.arange(num_with_feature),
            np.zeros(num_with_feature, int),
            np.ones(num_with_feature),
        )

    def fit_and_score(prior):
        weights, bias = fit_non_negative_pu(
            make_examples(10, 10), make_examples(100, 30), prior, np.zeros(1)
        )
        return sigmoid(np.array([bias, bias + weights[0]]))

    assert fit_and_score(prior=0.3) == pytest.approx([0, 1], abs=0.05)
    assert fit_and_score(prior=0.1) == pytest.approx([0, 0], abs=0.05)
