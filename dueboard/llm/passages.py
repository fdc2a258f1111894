"""Find and remove exact and near-duplicate passages across documents.

Tokens are word shingles. ``build_compact_windows`` groups a text's subsequences by their MinHash
under each of several hash functions. Every window is matched with the earliest window that has the
same signature, so a passage in a million documents costs only a million matches. The matched
intervals are then intersected across hash functions: where enough of them agree on one source and
alignment, the two passages are verified by exact comparison.

A common phrase can cause a passage's windows to match an unrelated document. Subsequences that
share all their signatures but were not verified are therefore compared with each other by
fingerprint, which guarantees that no exact duplicate remains in two documents. Subsequences that
share enough signatures with any documents are then passed to ``near_repeats``, which tries other
candidate sources for the words that are still unmatched.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dueboard.llm.batches import iter_text_chunks, rebatch_by_group
from dueboard.llm.bloom import BloomFilter, collect_filter, build_filter_shard
from dueboard.llm.compact_windows import (
    Windows,
    build_compact_windows,
    coverage_mask,
    find_overlap_ranges,
    find_similar_spans,
    find_true_runs,
    rolling_sum,
)
from dueboard.llm.contexts import SimilarityThreshold
from dueboard.llm.frames import (
    MaterializeFn,
    left_join_sparse,
    select_keyed_texts,
    semi_join_keys,
    scratch_tables,
    limit_arrow_batch_size,
)
from dueboard.llm.near_repeats import add_near_repeats
from dueboard.llm.tallies import estimate_shard_count, count_keys_by_shard
from dueboard.llm.words import HashedTexts, hash_shingles, hash_words
from dueboard.operators.joins import join_summary
from dueboard.session import materialize, materialized, default_partition_count

_WINDOWS_SCHEMA = (
    "doc_id bigint, row_key bigint, signature bigint, centre int, first int, last int"
)
_ALIGNMENT_KEY = ("row_key", "source_id", "source_key", "shift")
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PASSAGE_TYPE = pa.struct(
    dict.fromkeys([*_ALIGNMENT_KEY[1:], *_SPAN_TYPE.names], pa.int64())
)
_VERIFIED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "open_starts": pa.list_(pa.int64()),
        "fingerprints": pa.list_(pa.int64()),
        "excerpts": pa.list_(pa.struct({"start": pa.int64(), "text": pa.binary()})),
    }
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "repeated_words": pa.int64(),
        "removed_words": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
    }
)
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)
_TOKEN_BYTES = 4


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and search settings for repeated-passage detection.

    Attributes:
        min_words: Minimum passage length in words.
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, of the shingles of ``min_words`` words.
        hash_functions: Number of MinHash values per subsequence.
        min_agreeing: Number of MinHash values that must match before a pair is compared. With the
            defaults, a pair of minimum length and similarity qualifies with probability 0.998.
        filter_bytes: Maximum size of the broadcast Bloom filter of repeated signatures or shingles.
            Above it, all of them are shuffled instead, and a passage with many sources may be
            attributed to different ones.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    hash_functions: int = 6
    min_agreeing: int = 2
    filter_bytes: int = 2**28

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_agreeing <= self.hash_functions
            and 0 < self.min_percent <= 100
        ):
            raise ValueError(f"Invalid rules: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in ``min_words`` words."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a lower id.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. Texts of any length are
    searched in full; null, empty and short texts yield no passages. Duplicates within one document,
    or between rows with the same id, are not reported. Rows with a null id are skipped, other
    columns are ignored, and empty input gives an empty result.

    Returns:
        ``doc_id``, the passage's ``start`` and ``end`` (0-based word offsets, end exclusive),
        ``source_id`` and ``source_start``. Passages with different sources may overlap.
    """
    source_start = (col("start") + col("shift")).alias("source_start")
    passages = _find_passages(select_keyed_texts(docs), rules)
    return passages.select("doc_id", "start", "end", "source_id", source_start)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages``, keeping the first occurrence of each.

    Returns:
        One row per input row, with ``doc_id``, the remaining ``text``, ``repeated_words`` (words in
        passages removed from this or a later document), ``removed_words`` and the ``removed`` word
        spans. Texts with nothing to remove, including nulls, are returned unchanged.
    """
    texts = select_keyed_texts(docs)

    def build_span_struct(key: str, shift: Column, is_copy: bool) -> Column:
        span = struct(*((col(name) + shift).alias(name) for name in _SPAN_TYPE.names))
        copy_flag = lit(is_copy).alias("copy")
        return struct(col(key).alias("row_key"), span.alias("span"), copy_flag)

    copy_and_source = array(
        build_span_struct("row_key", lit(0), True),
        build_span_struct("source_key", col("shift"), False),
    )
    spans_by_row = (
        _find_passages(texts, rules)
        .select(inline(copy_and_source))
        .distinct()
        .groupBy("row_key")
        .agg(
            collect_list("span").alias("repeated"),
            collect_list(when(col("copy"), col("span"))).alias("copies"),
        )
    )
    with_spans = left_join_sparse(
        texts, materialize(spans_by_row, "passage-marks"), "row_key"
    )
    matched = with_spans.where("repeated IS NOT NULL").withColumn(
        "text", make_valid_utf8("text")
    )
    unmatched = with_spans.where("repeated IS NULL").selectExpr(
        "doc_id", "text", "0", "0", "array()"
    )
    return matched.mapInArrow(
        _remove_passages_from_batches, from_arrow_schema(_CLEANED_SCHEMA)
    ).union(unmatched)


def _find_passages(texts: DataFrame, rules: PassageRules) -> DataFrame:
    texts = texts.where(col("doc_id").isNotNull())
    with scratch_tables() as materialize_fn:
        with materialized(_find_repeated_windows(texts, rules)) as windows:
            candidate_ranges = materialize_fn(_find_candidate_ranges(windows, rules))
        verified = materialize_fn(
            _verify_candidate_ranges(candidate_ranges, texts, rules)
        )
        passages = verified.select("doc_id", "row_key", inline("passages"))
        exact_matches = _match_fingerprints(verified, rules, materialize_fn)
        passages = materialize_fn(passages.unionByName(exact_matches))
        excerpts = verified.select("doc_id", "row_key", inline("excerpts"))
        threshold = SimilarityThreshold(
            rules.width, rules.shingle_words, rules.min_percent
        )
        with limit_arrow_batch_size(texts.sparkSession):
            passages = add_near_repeats(
                passages, excerpts, threshold, rules.filter_bytes, materialize_fn
            )
        return materialize(passages.distinct(), "passages")


def _shingle_texts(texts: pa.Array, rules: PassageRules) -> HashedTexts:
    return hash_shingles(hash_words(texts), rules.shingle_words)


def _find_repeated_windows(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return all windows whose signature occurs at least twice, possibly with false positives."""

    def build_windows(chunk: pa.Array) -> Windows:
        return build_compact_windows(
            _shingle_texts(chunk, rules), rules.width, rules.hash_functions
        )

    num_shards = estimate_shard_count(
        texts, keys_per_word=2 * rules.hash_functions / (rules.width + 1)
    )
    filter_shards = count_keys_by_shard(
        texts,
        lambda chunk: build_windows(chunk).signature.copy(),
        num_shards,
        lambda signatures, counts: {"bits": build_filter_shard(signatures[counts > 1])},
        "bits binary",
    )
    with materialized(filter_shards) as filter_shards:
        bloom_filter = collect_filter(filter_shards, num_shards, rules.filter_bytes)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        tuple(bloom_filter or ())
    )

    def iter_repeated_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            windows = build_windows(chunk["text"])
            keep_mask = (
                BloomFilter(*broadcast_filter.value).contains(windows.signature)
                if broadcast_filter.value
                else ...
            )
            rows, signatures, *positions = (column[keep_mask] for column in windows)
            doc_keys = chunk.select(["doc_id", "row_key"]).take(rows)
            columns = [
                *doc_keys.columns,
                signatures,
                *(position.astype(np.int32) for position in positions),
            ]
            yield pa.record_batch(
                columns, [*doc_keys.column_names, *Windows._fields[1:]]
            )

    return texts.mapInArrow(iter_repeated_windows, _WINDOWS_SCHEMA)


def _with_earliest(df: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents and attach the key's ``earliest`` row."""
    earliest = (
        df.groupBy(key)
        .agg(
            F.min(struct("doc_id", "row_key", *extra_columns)).alias("earliest"),
            F.max("doc_id").alias("latest_id"),
        )
        .where(col("earliest.doc_id") < col("latest_id"))
    )
    return join_summary(df, earliest, [key])


def _find_candidate_ranges(windows: DataFrame, rules: PassageRules) -> DataFrame:
    """Find ranges of start positions that share at least ``depth`` signatures with a source.

    A null source means the signatures may be shared with any documents.
    """
    shift = col("earliest.centre") - col("centre")
    matches = _with_earliest(windows, "signature", "centre", "first", "last").select(
        "row_key",
        "signature",
        col("earliest.doc_id").alias("source_id"),
        col("earliest.row_key").alias("source_key"),
        shift.cast("bigint").alias("shift"),
        (col("earliest.doc_id") < col("doc_id")).alias("is_later"),
        "first",
        "last",
        greatest("first", col("earliest.first") - shift).alias("joint_first"),
        least("last", col("earliest.last") - shift).alias("joint_last"),
    )
    schema = (
        ", ".join(f"{name} bigint" for name in _ALIGNMENT_KEY) + ", first int, last int"
    )
    schema += ", depth int"
    return (
        matches.repartition(default_partition_count(windows.sparkSession), "row_key")
        .distinct()
        .drop("signature")
        .sortWithinPartitions("row_key")
        .mapInArrow(partial(_count_shared_signatures, rules=rules), schema)
    )


def _count_shared_signatures(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    def to_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
        return [batch[name].to_numpy(zero_copy_only=False) for name in names]

    output_columns = [*_ALIGNMENT_KEY, "first", "last", "depth"]
    for batch, _ in rebatch_by_group(batches, ["row_key"]):
        is_later, first, last = to_arrays(
            batch, "is_later", "joint_first", "joint_last"
        )
        is_valid = is_later & (first <= last)
        alignments = batch.select(_ALIGNMENT_KEY).filter(is_valid)
        indices, *bounds = find_overlap_ranges(
            to_arrays(alignments, *_ALIGNMENT_KEY),
            first[is_valid],
            last[is_valid],
            rules.min_agreeing,
            rules.width,
        )
        depths = np.full(len(indices), rules.min_agreeing, np.int32)
        yield pa.record_batch(
            [*alignments.take(indices).columns, *bounds, depths], output_columns
        )

        keys, first, last = to_arrays(batch, "row_key", "first", "last")
        for depth, gap in (
            (rules.min_agreeing, rules.width),
            (rules.hash_functions, 0),
        ):
            indices, *bounds = find_overlap_ranges([keys], first, last, depth, gap)
            null_source = pa.nulls(len(indices), pa.int64())
            depths = np.full(len(indices), depth, np.int32)
            yield pa.record_batch(
                [keys[indices], *[null_source] * 3, *bounds, depths], output_columns
            )


def _verify_candidate_ranges(
    candidate_ranges: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Join each document with excerpts of its candidate sources and verify the matches."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles = _shingle_texts(chunk["text"], rules)
            tokens = [
                shingles.of(row).astype(np.uint32).tobytes()
                for row in range(len(chunk))
            ]
            yield pa.record_batch({"source_key": chunk["row_key"], "tokens": tokens})

    ranges_with_source = candidate_ranges.where(col("source_key").isNotNull())
    sources = (
        semi_join_keys(texts, col("row_key"), ranges_with_source.select("source_key"))
        .mapInArrow(tokenise, "source_key bigint, tokens binary")
        .dropDuplicates(["source_key"])
    )
    # Pad the range to include neighbouring subsequences on which too few hash functions agreed.
    start = greatest(col("first") - rules.width, -col("shift"), lit(0))
    excerpt = col("tokens").substr(
        ((start + col("shift")) * _TOKEN_BYTES + 1).cast("int"),
        ((col("last") + 2 * rules.width - start) * _TOKEN_BYTES).cast("int"),
    )
    checks = (
        ranges_with_source.join(sources.hint("rebalance"), "source_key")
        .select(*_ALIGNMENT_KEY, start.alias("start"), excerpt.alias("excerpt"))
        .unionByName(
            candidate_ranges.where(col("source_key").isNull()), allowMissingColumns=True
        )
    )
    collected_checks = collect_list(struct(*checks.drop("row_key").columns)).alias(
        "checks"
    )
    return (
        semi_join_keys(texts, col("row_key"), candidate_ranges.select("row_key"))
        .dropDuplicates(["row_key"])
        .join(checks.groupBy("row_key").agg(collected_checks), "row_key")
        .mapInArrow(
            partial(_verify_batches, rules=rules), from_arrow_schema(_VERIFIED_SCHEMA)
        )
    )


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingles = _shingle_texts(chunk["text"], rules)
        docs = chunk.drop_columns("text").to_pylist()
        for row, doc in enumerate(docs):
            doc.update(_verify_document(shingles.of(row), doc["checks"], rules))
        yield pa.RecordBatch.from_pylist(docs, _VERIFIED_SCHEMA)


def _verify_document(
    shingles: np.ndarray, checks: list[dict], rules: PassageRules
) -> dict:
    passages = set()
    is_candidate, shares_all_signatures, is_verified, is_exact_match = np.zeros(
        (4, len(shingles) - rules.width + 1), bool
    )
    for check in checks:
        if check["source_key"] is None:
            is_candidate[check["first"] : check["last"] + 1] = True
            shares_all_signatures[check["first"] : check["last"] + 1] |= (
                check["depth"] == rules.hash_functions
            )
            continue
        offset = check["start"]
        source_tokens = np.frombuffer(check["excerpt"], np.uint32)
        doc_tokens = shingles[offset : offset + len(source_tokens)].astype(np.uint32)
        for start, end in find_similar_spans(
            doc_tokens, source_tokens[: len(doc_tokens)], rules.width, rules.min_percent
        ):
            starts = slice(offset + start, offset + end - rules.width + 1)
            is_verified[starts] = True
            is_exact_match[starts] |= (
                rolling_sum(
                    doc_tokens[start:end] != source_tokens[start:end], rules.width
                )
                == 0
            )
            word_span = offset + start, offset + end + rules.shingle_words - 1
            passages.add(
                (check["source_id"], check["source_key"], check["shift"], *word_span)
            )
    unverified_starts = np.flatnonzero(shares_all_signatures & ~is_verified)
    fingerprints = rolling_sum(shingles, rules.width)[unverified_starts].view(np.int64)
    # Exact duplicates are not needed as candidate sources, since their own source already is one.
    excerpts = find_true_runs(
        coverage_mask(is_candidate & ~is_exact_match, rules.width)
    )
    return {
        "passages": sorted(passages),
        "open_starts": unverified_starts,
        "fingerprints": fingerprints,
        "excerpts": [(start, shingles[start:end].tobytes()) for start, end in excerpts],
    }


def _match_fingerprints(
    verified: DataFrame, rules: PassageRules, materialize_fn: MaterializeFn
) -> DataFrame:
    """Build passages from unverified subsequences that have the same shingles as an earlier one."""
    starts = inline(arrays_zip("open_starts", "fingerprints")).alias(
        "start", "fingerprint"
    )
    unverified = verified.select("doc_id", "row_key", starts)
    duplicate_fingerprints = materialize_fn(
        unverified.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    duplicates = semi_join_keys(unverified, col("fingerprint"), duplicate_fingerprints)
    window_spec = Window.partitionBy(*_ALIGNMENT_KEY).orderBy("start")
    return (
        _with_earliest(duplicates, "fingerprint", "start")
        .where(col("earliest.doc_id") < col("doc_id"))
        .withColumn("source_id", col("earliest.doc_id"))
        .withColumn("source_key", col("earliest.row_key"))
        .withColumn("shift", col("earliest.start") - col("start"))
        .withColumn("run", col("start") - row_number().over(window_spec))
        .groupBy("doc_id", *_ALIGNMENT_KEY, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + rules.min_words).alias("end"),
        )
        .drop("run")
    )


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        yield pa.RecordBatch.from_pylist(
            list(map(_remove_passages_from_document, chunk.to_pylist())),
            _CLEANED_SCHEMA,
        )


def _remove_passages_from_document(doc: dict) -> dict:
    words = _WORD_AND_SPACE.findall(doc["text"])
    is_repeated, is_removed = np.zeros((2, len(words)), bool)
    for mask, spans in ((is_repeated, doc["repeated"]), (is_removed, doc["copies"])):
        for span in spans:
            mask[span["start"] : span["end"]] = True
    leading_whitespace = doc["text"][: doc["text"].index(words[0])]
    return {
        "doc_id": doc["doc_id"],
        "text": leading_whitespace
        + "".join(
            "".join(words[start:end]) for start, end in find_true_runs(~is_removed)
        ),
        "repeated_words": is_repeated.sum(),
        "removed_words": is_removed.sum(),
        "removed": list(map(tuple, find_true_runs(is_removed))),
    }
