"""Toxicity scoring with a positive-unlabelled (PU) classifier.

Moderation provides confirmed toxic examples but no reliable negatives. Spark computes the document
frequency of each word and word stem over the deduplicated training texts. Terms that are
significantly over-represented in confirmed texts become features, valued by their density in a
text. ``pu_learning`` fits the weights on a bounded sample, and they are broadcast to score the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    make_valid_utf8,
    try_divide,
    when,
    xxhash64,
)

from dueboard.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    run_offsets,
    iter_text_chunks,
)
from dueboard.llm.frames import (
    MaterializeFn,
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    anti_join_keys,
    scratch_tables,
    limit_arrow_batch_size,
)
from dueboard.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from dueboard.llm.words import HashedTexts, hash_words
from dueboard.session import materialize, materialized

TOXICITY_THRESHOLD = 0.7

_TERM_BITS = 21
_STEM_BYTES = 6
_SEPARATORS = string.whitespace + string.punctuation
_OTHER_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_DENSITY_WORDS = 100
_DENSITY_CAP = 2
_PASSAGE_WORDS = 500
_MIN_ENRICHMENT = 2
_MIN_TEST_STATISTIC = (
    10.83  # Critical value of the likelihood-ratio test (G-test) at p = 0.001.
)
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class TrainingSampleLimits:
    """Size limits for the sample used to fit the model weights.

    Attributes:
        positives: Maximum number of confirmed toxic examples.
        unlabelled: Maximum number of unlabelled examples.
    """

    positives: int = 20_000
    unlabelled: int = 60_000


class ToxicityModel(NamedTuple):
    """Logistic model defined by hashed ``terms``, their ``weights`` and a ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    limits: TrainingSampleLimits = TrainingSampleLimits(),
) -> ToxicityModel:
    """Train on ``docs``, treating rows whose ``doc_id`` is in ``confirmed`` as toxic.

    The remaining rows are unlabelled; ``prior`` is the fraction of the distinct texts in ``docs``
    that are toxic. Texts are deduplicated, and a text is positive if any of its duplicates is
    confirmed. Null ids never match. If there are no confirmed texts or no significant terms, the
    model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior must be a share, not {prior}")
    positive_labels = confirmed.select("doc_id", lit(True).alias("positive")).distinct()
    with limit_arrow_batch_size(docs.sparkSession), scratch_tables() as store:
        labelled_docs = _with_text_key(docs).join(
            broadcast_if_small(store(positive_labels)), "doc_id", "left"
        )
        texts, n_positive, n_total = _deduplicate_texts(
            labelled_docs.fillna({"positive": False}), store
        )
        terms, g_statistics = _select_significant_terms(texts, n_positive, n_total)
        if not len(terms):
            return ToxicityModel(terms, np.zeros(0), -np.inf)
        sample_fractions = limits.positives / n_positive, limits.unlabelled / n_total
        with materialized(
            _sample_training_examples(texts, terms, *sample_fractions)
        ) as examples:
            positives = _collect_sparse_rows(
                examples.filter("positive"), limits.positives
            )
            unlabelled = _collect_sparse_rows(
                examples.filter("unlabelled"), limits.unlabelled
            )
    weights, bias = fit_non_negative_pu(
        positives, unlabelled, prior, _RIDGE_PENALTY / g_statistics
    )
    return ToxicityModel(terms, weights, bias)


def estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of distinct labelled texts with any ``toxic`` = 1 label, or 0 if none."""
    binary_labels = labels.select(
        "doc_id", (col("toxic") == 1).cast("int").alias("toxic")
    )
    with materialized(binary_labels.distinct()) as binary_labels:
        labelled_docs = _with_text_key(docs).join(
            broadcast_if_small(binary_labels), "doc_id"
        )
        text_labels = labelled_docs.groupBy("text_key").agg(
            F.max("toxic").alias("toxic")
        )
        return text_labels.agg(avg("toxic")).first()[0] or 0.0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Long texts are split into passages of several hundred words and take the maximum passage score,
    so benign filler cannot dilute toxic content. A null or empty text gets the model's minimum
    score. There is one output row per input row, even if ids are null or duplicated. Other columns
    are ignored, and empty input returns an empty result.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        return materialize(_score_documents(docs, model).drop("row_key"), "toxicity")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    toxic_keys = (
        _score_documents(docs, model)
        .filter(col("score") >= threshold)
        .select("row_key")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return anti_join_keys(docs, row_key(), materialize(toxic_keys, "toxic"))


def _valid_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))


def _with_text_key(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).withColumn("text_key", xxhash64("text"))


def _deduplicate_texts(
    docs: DataFrame, store: MaterializeFn
) -> tuple[DataFrame, int, int]:
    """Return one row per distinct text, the number of positive texts, and the total number."""
    groups = store(
        docs.groupBy("text_key").agg(
            F.min("row_key").alias("row_key"),
            F.max("positive").alias("positive"),
            count("*").alias("copies"),
        )
    )
    duplicate_groups = groups.filter("copies > 1")
    unique_docs = anti_join_keys(
        docs, col("text_key"), duplicate_groups.select("text_key")
    )
    representatives = docs.select("row_key", "text").join(
        broadcast_if_small(duplicate_groups), "row_key"
    )
    columns = ["text_key", "positive", make_valid_utf8("text").alias("text")]
    # Rows with the same text and id share a row key, so the representatives can contain duplicates.
    texts = unique_docs.select(columns).union(
        store(representatives.select(columns).distinct())
    )
    return texts, *groups.agg(count_if("positive"), count("*")).first()


def _hash_terms(texts: pa.Array) -> HashedTexts:
    """Return two term hashes per word: one for the word and one for its stem."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    words = hash_words(normalised, _SEPARATORS)
    stems = hash_words(normalised, _SEPARATORS, _STEM_BYTES)
    term_hashes = np.stack([words.values, ~stems.values], axis=1) >> np.uint64(
        64 - _TERM_BITS
    )
    return HashedTexts(term_hashes.view(np.int64), words.bounds)


def _count_pairs(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, term) pairs and their counts."""
    pairs = np.sort(rows << _TERM_BITS | terms, axis=None)
    offsets = run_offsets(pairs)
    pairs = pairs[offsets[:-1]]
    return pairs >> _TERM_BITS, pairs & (2**_TERM_BITS - 1), np.diff(offsets)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freq, positive_doc_freq = np.zeros((2, 2**_TERM_BITS), np.int64)
    for chunk in iter_text_chunks(batches):
        words = _hash_terms(chunk["text"])
        rows, terms, _ = _count_pairs(words.owners()[:, None], words.values)
        np.add.at(doc_freq, terms, 1)
        np.add.at(
            positive_doc_freq,
            terms[chunk["positive"].to_numpy(zero_copy_only=False)[rows]],
            1,
        )
    seen = np.flatnonzero(doc_freq)
    yield pa.record_batch(
        {"term": seen, "in_all": doc_freq[seen], "in_positive": positive_doc_freq[seen]}
    )


def _select_significant_terms(
    texts: DataFrame, n_positive: int, n_total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly over-represented in positive texts and their G-test statistics."""

    def g_component(observed: Column, expected: Column) -> Column:
        return coalesce(2 * observed * log(try_divide(observed, expected)), lit(0))

    total = F.sum("in_all")
    observed = F.sum("in_positive")
    expected = total * (n_positive / max(n_total, 1))
    g_statistic = g_component(observed, expected) + g_component(
        total - observed, total - expected
    )
    is_enriched = (
        observed * (total - expected) >= _MIN_ENRICHMENT * (total - observed) * expected
    )
    significant_terms = (
        texts.select("text", "positive")
        .mapInArrow(
            _count_document_frequencies,
            "term bigint, in_all bigint, in_positive bigint",
        )
        .groupBy("term")
        .agg(when(is_enriched, g_statistic).alias("evidence"))
        .filter(col("evidence") >= _MIN_TEST_STATISTIC)
        .toArrow()
        .sort_by("term")
    )
    return (
        significant_terms["term"].to_numpy(),
        significant_terms["evidence"].to_numpy(),
    )


def _build_feature_index(terms: np.ndarray) -> np.ndarray:
    """Build a lookup array from term hash to index in ``terms``, with -1 for absent terms."""
    feature_index = np.full(2**_TERM_BITS, -1, np.int32)
    feature_index[terms] = np.arange(len(terms))
    return feature_index


def _compute_term_densities(
    words: HashedTexts, feature_index: np.ndarray
) -> SparseRows:
    """Compute occurrences per 100 words, damped for short texts and capped to limit repetition."""
    features = feature_index[words.values]
    word_indices, term_types = np.nonzero(features >= 0)
    text_indices = words.bounds.searchsorted(word_indices, side="right") - 1
    rows, columns, counts = _count_pairs(
        text_indices, features[word_indices, term_types]
    )
    density = counts * _DENSITY_WORDS / (words.sizes()[rows] + _DENSITY_WORDS)
    return SparseRows(
        len(words.sizes()), rows, columns, np.minimum(density, _DENSITY_CAP)
    )


def _sample_training_examples(
    texts: DataFrame,
    terms: np.ndarray,
    positive_fraction: float,
    unlabelled_fraction: float,
) -> DataFrame:
    """Extract features for two hash-based samples: one of positive texts and one of all texts."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(terms)
        for chunk in iter_text_chunks(batches):
            densities = _compute_term_densities(
                _hash_terms(chunk["text"]), feature_index
            )
            offsets = sizes_to_offsets(
                np.bincount(densities.rows, minlength=len(chunk))
            )
            yield (
                chunk.drop_columns("text")
                .append_column("columns", to_list_array(densities.columns, offsets))
                .append_column("values", to_list_array(densities.values, offsets))
            )

    uniform_hash = col("text_key") / 2.0**64 + 0.5
    flagged_texts = texts.select(
        "text",
        "text_key",
        (col("positive") & (uniform_hash <= positive_fraction)).alias("positive"),
        (uniform_hash <= unlabelled_fraction).alias("unlabelled"),
    )
    schema = "text_key bigint, positive boolean, unlabelled boolean"
    return flagged_texts.filter("positive OR unlabelled").mapInArrow(
        extract_features, f"{schema}, columns array<bigint>, values array<double>"
    )


def _collect_sparse_rows(examples: DataFrame, limit: int) -> SparseRows:
    table = examples.orderBy("text_key").limit(limit).toArrow()
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return SparseRows(len(table), *(array.to_numpy() for array in coo_arrays))


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    score = partial(_score_batches, model=model)
    return _valid_texts(docs).mapInArrow(
        score, "doc_id bigint, row_key bigint, score double"
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    feature_index = _build_feature_index(model.terms)
    for chunk in iter_text_chunks(batches):
        words = _hash_terms(chunk["text"])
        passage_counts = np.maximum(words.sizes() // _PASSAGE_WORDS, 1)
        rows = np.repeat(np.arange(len(chunk)), passage_counts)
        starts = (
            words.bounds[rows]
            + concat_ranges(0, passage_counts)
            * words.sizes()[rows]
            // passage_counts[rows]
        )
        passages = HashedTexts(words.values, np.append(starts, words.bounds[-1]))
        margins = (
            _compute_term_densities(passages, feature_index).times(model.weights)
            + model.bias
        )
        scores = sigmoid(
            np.maximum.reduceat(margins, sizes_to_offsets(passage_counts)[:-1])
        )
        yield chunk.drop_columns("text").append_column("score", pa.array(scores))
