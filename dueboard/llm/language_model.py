"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (EMNLP 2007). Each count is
quantised to a level on a logarithmic scale, and the n-gram is inserted once per level up to its
own. A lookup probes successive levels until the first miss, so it never underestimates the level.
Capping an n-gram's level at those of its sub-n-grams corrects most false positives.

Smoothing only requires counts: each order is interpolated with the next lower order, using a weight
that grows with the context count (two-stage smoothing, Zhai and Lafferty, SIGIR 2002).

The filter grows with the corpus. It is broadcast if it fits within a size limit; otherwise, blocks
of texts shuffle lookup requests to its shards. Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from dueboard.llm.batches import (
    sizes_to_offsets,
    distinct,
    to_list_array,
    run_offsets,
    iter_text_chunks,
)
from dueboard.llm.bloom import BloomFilter, collect_filter, build_filter_shard
from dueboard.llm.cogroups import cogroup_streamed
from dueboard.llm.frames import select_keyed_texts, limit_arrow_batch_size
from dueboard.llm.tallies import (
    collect_packed_column,
    estimate_shard_count,
    assign_shards,
    count_keys_by_shard,
)
from dueboard.llm.words import GOLDEN_GAMMA, hash_words, mix64
from dueboard.operators.joins import join_summary
from dueboard.session import materialize, default_partition_count

LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_REQUESTS_SCHEMA = "block bigint, shard bigint, keys array<bigint>"
_RESPONSES_SCHEMA = (
    "block bigint, shard bigint, levels array<smallint>, exact array<bigint>"
)
_EXACT_COUNT_COLUMNS = ("words", "word_counts")

# Unigram keys are odd and higher-order keys are even; 0 is the sentinel for a missing n-gram.
_END_TOKEN = GOLDEN_GAMMA.astype(np.int64)


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    Attributes:
        order: Maximum n-gram length. Each order adds about one byte per training token.
        base: Ratio between the counts of consecutive quantisation levels. Must be at least 1.01.
        context_prior: Context count at which the interpolation weight is half its maximum.
        context_weight: Maximum interpolation weight of an order relative to the lower orders.
    """

    order: int = 2
    base: float = 1.5
    context_prior: float = 20.0
    context_weight: float = 0.6

    def __post_init__(self) -> None:
        weights_valid = self.context_prior > 0 and 0 <= self.context_weight < 1
        if self.order < 1 or self.base < 1.01 or not weights_valid:
            raise ValueError(f"Invalid settings: {self}")

    def level_floors(self) -> np.ndarray:
        """Return the minimum count of each quantisation level, starting at level 0."""
        exponents = np.arange(np.log(2.0**62) / np.log(self.base))
        return np.unique(np.append(0, np.ceil(self.base**exponents)))


class TokenTotals(NamedTuple):
    """Total and distinct token counts of the training corpus."""

    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``table`` holds each shard's Bloom filter and exact unigram counts."""

    table: DataFrame
    shards: int
    totals: TokenTotals
    settings: ModelSettings


class _NgramCounts(NamedTuple):
    """A Bloom filter, or one of its shards, with its sorted unigram keys and their counts."""

    levels: BloomFilter
    words: np.ndarray
    word_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantisation level of each key and, for unigrams, the exact count."""
        levels, exact_counts = np.zeros((2, len(keys)), np.int64)
        if len(self.words):
            unigram_idx = np.flatnonzero(keys & 1)
            unigram_idx = unigram_idx[np.argsort(keys[unigram_idx])]
            unigram_keys = keys[unigram_idx].view(np.uint64)
            pos = np.minimum(self.words.searchsorted(unigram_keys), len(self.words) - 1)
            exact_counts[unigram_idx] = np.where(
                self.words[pos] == unigram_keys, self.word_counts[pos], 0
            )
        starts, sizes = self.levels.regions(keys)
        active, level = np.flatnonzero(keys), 0
        while len(active):
            level += 1
            active = active[
                self.levels.probe(keys[active] + level, starts[active], sizes[active])
            ]
            levels[active] = level
        return levels, exact_counts


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model by counting all n-grams in the ``text`` column, without pruning.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. Null texts
    are treated as empty, and duplicate rows are counted each time. Empty input produces a model
    with an empty vocabulary that scores every text 0.
    """
    texts = select_keyed_texts(docs)
    shards = estimate_shard_count(texts, keys_per_word=max(settings.order - 1, 0.1))
    table = count_keys_by_shard(
        texts,
        lambda chunk: np.concatenate(
            [keys[keys != 0] for keys in _hash_ngrams(chunk, settings)[0]]
        ),
        shards,
        partial(_build_shard, settings=settings),
        "bits binary, words binary, word_counts binary, tokens bigint",
    )
    with limit_arrow_batch_size(docs.sparkSession):
        table = materialize(table, "language-model")
    token_count, vocab_size = table.agg(
        F.sum("tokens"), expr("sum(length(words) DIV 8)")
    ).first()
    return LanguageModel(
        table, shards, TokenTotals(token_count or 0, vocab_size or 0), settings
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 2**28
) -> DataFrame:
    """Score each text in full, broadcasting the model unless it exceeds ``broadcast_bytes``.

    A null or empty text is scored as just the end token. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored, and empty input produces an
    empty result.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
        probability from exact unigram counts with add-one smoothing) and ``score`` (log10
        probability under the model).
    """
    texts = select_keyed_texts(docs)
    totals = model.totals
    settings = model.settings
    bloom_filter = collect_filter(
        model.table, model.shards, broadcast_bytes - 16 * totals.vocabulary
    )
    if bloom_filter is None:
        return _score_by_shuffle(texts, model)
    columns = [
        collect_packed_column(model.table, name, model.shards)[0][:-1]
        for name in _EXACT_COUNT_COLUMNS
    ]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(bloom_filter), columns)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _NgramCounts(
            BloomFilter(*broadcast_model.value[0]), *broadcast_model.value[1]
        )
        for chunk in iter_text_chunks(batches):
            yield _score_chunk(chunk, counts.look_up, totals, settings)

    try:
        return _stored(
            texts.drop("row_key").mapInArrow(
                score_partition, f"doc_id bigint, {_SCORES_SCHEMA}"
            )
        )
    finally:
        broadcast_model.unpersist()


def _stored(scores: DataFrame) -> DataFrame:
    with limit_arrow_batch_size(scores.sparkSession):
        return materialize(scores, "scores")


def _hash_ngrams(
    texts: pa.Array, settings: ModelSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys of the n-grams ending at each token, per order, and the text offsets.

    Each text has one end token as its leading context; n-grams do not extend before that token.
    """
    words = hash_words(texts)
    offsets = sizes_to_offsets(words.sizes() + 1)
    keys_by_order = [
        np.insert(words.values.view(np.int64) | 1, words.bounds[1:], _END_TOKEN)
    ]
    while len(keys_by_order) < settings.order:
        contexts = _lag_tokens(keys_by_order[-1], offsets, wrap=len(keys_by_order) == 1)
        keys = mix64(
            contexts.view(np.uint64) * GOLDEN_GAMMA + keys_by_order[0].view(np.uint64)
        ).view(np.int64)
        keys_by_order.append(np.where(contexts != 0, keys & ~1, 0))
    return keys_by_order, offsets


def _lag_tokens(values: np.ndarray, offsets: np.ndarray, wrap: bool) -> np.ndarray:
    """Lag values by one token. A text's first token gets an end token's value if ``wrap``, else 0."""
    shifted = np.roll(values, 1)
    if not wrap:
        shifted[offsets[:-1]] = 0
    return shifted


def _build_shard(keys: np.ndarray, counts: np.ndarray, settings: ModelSettings) -> dict:
    floors = settings.level_floors()
    used_floors = floors[1:][floors[1:] <= counts.max()]
    entries = [
        keys[counts >= floor] + level
        for level, floor in enumerate(used_floors.astype(int), 1)
    ]
    is_unigram = keys & 1 == 1
    return {
        "bits": build_filter_shard(np.concatenate(entries)),
        "words": keys[is_unigram].tobytes(),
        "word_counts": counts[is_unigram].tobytes(),
        "tokens": counts[is_unigram].sum(),
    }


def _score_chunk(
    chunk: pa.RecordBatch,
    lookup_fn: LookupFn,
    totals: TokenTotals,
    settings: ModelSettings,
) -> pa.RecordBatch:
    """Return token counts and scores for each ``text``, keyed by the chunk's first column."""

    def look_up_deduplicated(keys: np.ndarray) -> list[np.ndarray]:
        codes, unique_keys = pd.factorize(keys)
        return [values[codes] for values in lookup_fn(unique_keys)]

    floors = settings.level_floors()
    count_at_level = np.sqrt(floors[:-1] * (floors[1:] - 1))
    denominator = totals.tokens + totals.vocabulary + 1

    (unigram_keys, *higher_order_keys), offsets = _hash_ngrams(chunk["text"], settings)
    levels, exact_counts = look_up_deduplicated(unigram_keys)
    levels[exact_counts == 0] = 0
    probability = (count_at_level[levels] + 1) / denominator
    for order, keys in enumerate(higher_order_keys, 2):
        context_levels = _lag_tokens(levels, offsets, wrap=order == 2)
        levels = np.minimum(
            look_up_deduplicated(keys)[0], np.minimum(levels, context_levels)
        )
        context_counts = count_at_level[context_levels]
        weight = settings.context_weight / (context_counts + settings.context_prior)
        probability += weight * (count_at_level[levels] - context_counts * probability)

    starts = offsets[:-1]
    return pa.record_batch(
        {
            chunk.column_names[0]: chunk[0],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + 1) / denominator), starts
            ),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )


def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts in blocks of a few megabytes by shuffling lookup requests to the model shards.

    A single shuffle of the texts is reused for building requests and for scoring. Keys are
    deduplicated per block and sent as arrays; responses preserve that order and omit the keys. Each
    task holds either one shard or one deduplicated block with its responses.
    """
    settings = model.settings
    shards = model.shards
    totals = model.totals
    num_partitions = default_partition_count(texts.sparkSession)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_requests(block, settings, shards)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, totals, settings)

    block_id = pmod(
        "row_key", lit(estimate_shard_count(texts, keys_per_word=settings.order / 2))
    )
    partitioned = texts.select(block_id.alias("block"), "row_key", "text").repartition(
        num_partitions, "block"
    )
    blocks = partitioned.dropDuplicates(["block", "row_key"]).groupBy("block")
    requests = blocks.applyInArrow(build_requests, _REQUESTS_SCHEMA)
    responses = cogroup_streamed(
        model.table, requests, "shard", _lookup_in_shard, _RESPONSES_SCHEMA
    )
    cogrouped = blocks.cogroup(
        responses.repartition(num_partitions, "block").groupBy("block")
    )
    scores = cogrouped.applyInArrow(score_block, f"row_key bigint, {_SCORES_SCHEMA}")
    return _stored(
        join_summary(texts.drop("text"), scores, ["row_key"]).drop("row_key")
    )


def _distinct_block_keys(block: pa.Table, settings: ModelSettings) -> np.ndarray:
    """Return the distinct n-gram keys of a block's texts, ordered by shard."""
    chunk_keys = (
        _hash_ngrams(chunk["text"], settings)[0]
        for chunk in iter_text_chunks(block.to_batches())
    )
    keys = np.concatenate(
        [np.concatenate(keys_by_order) for keys_by_order in chunk_keys]
    )
    return distinct(keys.view(np.uint64)).view(np.int64)


def _build_requests(block: pa.Table, settings: ModelSettings, shards: int) -> pa.Table:
    """Group a block's keys into one lookup request row per shard."""
    keys = _distinct_block_keys(block, settings)
    shard_ids = assign_shards(keys, shards)
    offsets = run_offsets(shard_ids)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "shard": shard_ids[offsets[:-1]],
            "keys": to_list_array(keys, offsets),
        }
    )


def _lookup_in_shard(
    shard: list[pa.RecordBatch], requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up the level of each key and the exact count of each unigram in one shard.

    A shard that received no training keys has no row, so all of its lookups return 0.
    """
    shard_row = shard[0].to_pylist()[0] if shard else {"bits": bytes(8)}
    bits, *word_columns = (
        np.frombuffer(shard_row.get(name, b""), np.uint64)
        for name in ("bits", *_EXACT_COUNT_COLUMNS)
    )
    counts = _NgramCounts(
        BloomFilter(bits, sizes_to_offsets([len(bits)])), *word_columns
    )
    for batch in requests:
        keys = batch["keys"].flatten().to_numpy()
        (levels, exact_counts), is_unigram = counts.look_up(keys), keys & 1 == 1
        offsets = sizes_to_offsets(batch["keys"].value_lengths().to_numpy())
        yield (
            batch.select(["block", "shard"])
            .append_column("levels", to_list_array(levels.astype(np.int16), offsets))
            .append_column(
                "exact",
                to_list_array(
                    exact_counts[is_unigram], sizes_to_offsets(is_unigram)[offsets]
                ),
            )
        )


def _score_block(
    block: pa.Table, responses: pa.Table, totals: TokenTotals, settings: ModelSettings
) -> pa.Table:
    keys = _distinct_block_keys(block, settings)
    responses = responses.sort_by("shard")
    key_index = pd.Index(keys)
    exact_counts = np.zeros_like(keys)
    levels = pc.list_flatten(responses["levels"]).to_numpy()
    exact_counts[keys & 1 == 1] = pc.list_flatten(responses["exact"]).to_numpy()

    def look_up(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pos = key_index.get_indexer(query_keys)
        return levels[pos], exact_counts[pos]

    chunks = iter_text_chunks(block.select(["row_key", "text"]).to_batches())
    return pa.Table.from_batches(
        [_score_chunk(chunk, look_up, totals, settings) for chunk in chunks]
    )
