import math
from collections import Counter
from random import Random

import pytest

from dueboard.llm import tallies
from dueboard.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from tests.llm.support import make_documents, plain_words, prose
from tests.support.compare import assert_same_rows, collect_sorted_rows

END_TOKEN = None


def make_markov_text(seed, count):
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng, vocabulary, state = Random(seed), prose("vocabulary", 200), 0
    return [
        vocabulary[state := (7 * state + rng.randrange(3)) % 200] for _ in range(count)
    ]


def reference_scores(training_rows, rows, settings):
    """Yield the expected scores for each document, computed from exact n-gram counts."""
    counts = Counter(
        tuple(tokens[end - order : end])
        for tokens in (
            [END_TOKEN, *plain_words(text), END_TOKEN] for _, text in training_rows
        )
        for end in range(2, len(tokens) + 1)
        for order in range(1, min(settings.order, end) + 1)
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    for doc_id, text in rows:
        tokens, base_score, score = [END_TOKEN, *plain_words(text), END_TOKEN], 0, 0
        for end in range(2, len(tokens) + 1):
            probability = (counts[(tokens[end - 1],)] + 1) / smoothed_total
            base_score += math.log10(probability)
            for order in range(2, min(settings.order, end) + 1):
                ngram = tuple(tokens[end - order : end])
                weight = settings.context_weight / (
                    counts[ngram[:-1]] + settings.context_prior
                )
                probability += weight * (
                    counts[ngram] - counts[ngram[:-1]] * probability
                )
            score += math.log10(probability)
        yield doc_id, len(tokens) - 1, sum(
            (t,) in counts for t in tokens[1:]
        ), base_score, score


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_with_broadcast_and_shuffle(spark, monkeypatch, order):
    monkeypatch.setattr(tallies, "_KEYS_PER_SHARD", 5_000)
    monkeypatch.setattr(tallies, "_KEYS_PER_FLUSH", 1_000)
    training_rows = [(n, make_markov_text(n, 300)) for n in range(60)] + [
        (None, None),
        (0, "É a"),
        (0, "É a"),
    ]
    fluent_text = make_markov_text("new", 400)
    rows = [
        (1, fluent_text),
        (2, fluent_text[::-1]),
        (3, prose(3, 400)),
        (4, make_markov_text(4, 30_000)),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, "é A"),
        (7, "é A"),
        *[(8, None)] * 50,
        (None, "É\tA"),
    ]
    settings = ModelSettings(order=order)
    model = train_language_model(make_documents(spark, training_rows), settings)
    docs = make_documents(spark, rows)
    assert model.shards > 2

    actual = collect_sorted_rows(score_documents(docs, model))
    expected = list(reference_scores(training_rows, rows, settings))
    assert_same_rows((row[:4] for row in actual), (row[:4] for row in expected))
    for (_, token_count, *_, score), (*_, exact_score) in zip(actual, expected):
        assert score == pytest.approx(exact_score, abs=0.3 + 0.02 * token_count)
    assert actual[0][4] > actual[0][3] + 400 > actual[1][4] > actual[2][4]
    assert_same_rows(
        collect_sorted_rows(score_documents(docs, model, broadcast_bytes=0)), actual
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_handles_empty_inputs(spark, broadcast_bytes):
    model = train_language_model(make_documents(spark, []))
    scores = score_documents(
        make_documents(spark, [(1, "a b")]), model, broadcast_bytes
    )
    assert collect_sorted_rows(scores) == [(1, 3, 0, 0, 0)]
    assert score_documents(make_documents(spark, []), model, broadcast_bytes).isEmpty()
