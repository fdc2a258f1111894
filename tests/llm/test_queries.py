"""Validate the predefined queries on the sample corpus against SQL, plain Python or held-out labels."""

import html
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dueboard.llm import queries, statements
from dueboard.llm.tables import read_table
from tests.llm.support import run_corpus_sql, reference_shingles, plain_words
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.nearest_vectors, statements.NEAREST_VECTORS),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    expected = run_corpus_sql(sample_dir, sql)
    assert expected
    assert_same_rows(collect_sorted_rows(query(spark, sample_dir)), expected)


def test_language_model_counts_match_sql_and_score_beats_baseline(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, statements.WORD_COUNT_SCORES)
    assert_same_rows(collect_sorted_rows(scores.drop("score")), expected)
    score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labels = read_table(spark, large_dir, "labels")
    predictions = collect_sorted_rows(
        scores.join(labels, "doc_id"), "predicted", "toxic"
    )
    true_positives = predictions.count((1, 1))
    assert true_positives / (true_positives + predictions.count((1, 0))) > 0.95
    assert true_positives / (true_positives + predictions.count((0, 1))) > 0.9


def test_main_text_matches_article_element(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = run_corpus_sql(
        sample_dir, "SELECT page_id, html FROM pages ORDER BY page_id"
    )
    actual = collect_sorted_rows(
        queries.main_text(spark, sample_dir), "page_id", "text"
    )
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]


def test_replaces_pii_and_preserves_other_text(spark, sample_dir, texts):
    pii_pattern = (
        r"\w[\w.]*@[\w.]+\w|\d{16}|(?:\d+\.){3}\d+|\(\d+\) \d+-\d+|(?<=\")\w{40}"
    )
    pii_pattern = re.compile(rf"(?<!\w)(?:{pii_pattern})(?!\w)")
    original_pii = {
        value for text in texts.values() for value in pii_pattern.findall(text)
    }
    assert original_pii
    for doc_id, text, count in collect_sorted_rows(
        queries.pseudonymised_documents(spark, sample_dir)
    ):
        assert pii_pattern.split(text) == pii_pattern.split(texts[doc_id])
        assert original_pii.isdisjoint(pii_pattern.findall(text)) and count == len(
            pii_pattern.findall(text)
        )


def test_packed_pieces_match_tokenizer_with_minimal_padding(
    spark, sample_dir, tokenizer_file, texts
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(sorted(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    actual = collect_sorted_rows(queries.packed_pieces(spark, sample_dir))
    assert [row[:5] for row in actual] == expected
    assert (
        len({row[5] for row in actual}) <= 1.01 * sum(row[3] for row in actual) / 1024
    )


def test_removes_all_exact_repeats_and_only_previously_seen_passages(
    spark, sample_dir, texts
):
    deduplicated = queries.deduplicated_passages(spark, sample_dir)
    removed_spans = dict(deduplicated.select("doc_id", "removed").collect())
    seen_hashes = set()
    seen_shingles = set()
    for doc_id, text in texts.items():
        words = plain_words(text)
        ngram_hashes = [
            hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)
        ]
        for pos in (
            pos
            for pos, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
        ):
            assert any(start <= pos <= end - 50 for start, end in removed_spans[doc_id])
        for start, end in removed_spans[doc_id]:
            removed_shingles = reference_shingles(words[start:end], 5)
            assert end - start >= 50 and len(
                removed_shingles & seen_shingles
            ) >= 0.8 * len(removed_shingles)
        seen_hashes.update(ngram_hashes)
        seen_shingles.update(reference_shingles(words, 5))
