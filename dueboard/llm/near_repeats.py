"""Search document excerpts for near-duplicate text not yet covered by a known passage.

Two similar subsequences differ in at most ``slack`` tokens, so they share at least one of any
``slack + 1`` tokens and only the rarest need to be looked up (prefix filtering). This keeps
boilerplate phrases cheap, because the rarest tokens are those at phrase boundaries.

Occurrences of a token are deduplicated by context, keeping the earliest as the candidate source.
Probes and contexts are cogrouped in tiles of bounded size, so candidate pairs are never
materialized. Within a tile, a probe tries candidate sources until the surrounding words are covered
by a passage or the candidates run out. Only probes left unresolved by the first tile of their token
are searched against its remaining tiles.

A run of one repeated token would align with another at every offset. Runs are compared at multiple
offsets only where they can match: if they are long, or adjacent to runs of the same second token.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dueboard.llm.batches import run_offsets, iter_text_chunks
from dueboard.llm.bloom import BloomFilter, collect_filter, build_filter_shard
from dueboard.llm.cogroups import cogroup_streamed
from dueboard.llm.compact_windows import coverage_mask, find_true_runs, rolling_sum
from dueboard.llm.contexts import (
    AlignedContexts,
    SimilarityThreshold,
    Probe,
    find_bridgeable_gaps,
)
from dueboard.llm.frames import MaterializeFn, broadcast_if_small, semi_join_keys
from dueboard.llm.holders import unpack_tokens, map_with_token_counts
from dueboard.llm.tallies import estimate_shard_count, count_keys_by_shard
from dueboard.llm.words import HashedTexts, mix64
from dueboard.session import materialized

_EXCERPT_KEY = ["doc_id", "row_key", "start"]
_MATCH_KEY = ["doc_id", "row_key", "source_id", "source_key", "shift"]
_COUNTED_EXCERPT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_EXCERPT_KEY, pa.int64()),
        **dict.fromkeys(["masked", "text", "holders"], pa.binary()),
        "keys": pa.list_(pa.int64()),
    }
)
_PROBE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["key", "doc_id", "row_key", "at", "centre", "play"], pa.int64()
        ),
        **dict.fromkeys(["context", "wanted", "kept"], pa.binary()),
    }
)
_PROBE_QUERY_COLUMNS = ("centre", "play", "context", "wanted", "kept")
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_MATCH_KEY, "start", "end"], pa.int64()),
        "unsettled": pa.struct(_PROBE_SCHEMA),
    }
)
_TOKEN_BYTES = 4
_TOKENS_PER_BLOCK = 250_000
_TILE_ROWS = 4_096


def add_near_repeats(
    passages: DataFrame,
    excerpts: DataFrame,
    likeness: SimilarityThreshold,
    filter_bytes: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Extend the materialized ``passages`` with near duplicates covering more words of ``excerpts``.

    Each excerpt has ``doc_id``, ``row_key``, ``start`` and ``text`` (packed 64-bit tokens).
    """
    with materialized(
        _prefilter_excerpts(excerpts, likeness, filter_bytes)
    ) as prefiltered:
        annotate = partial(_annotate_excerpts, likeness=likeness)
        excerpts = materialize_fn(
            map_with_token_counts(
                prefiltered, annotate, from_arrow_schema(_COUNTED_EXCERPT_SCHEMA)
            )
        )
    probes = materialize_fn(_build_probes(excerpts, passages, likeness))
    keys = materialize_fn(probes.select("key").distinct())
    contexts = materialize_fn(_distinct_contexts(excerpts, keys, likeness.reach))
    results = materialize_fn(
        _search_contexts(probes, contexts, likeness, materialize_fn, first_tile=True)
    )
    unresolved = results.where("unsettled IS NOT NULL").select("unsettled.*")
    if not unresolved.isEmpty():
        results = results.union(
            materialize_fn(
                _search_contexts(
                    unresolved, contexts, likeness, materialize_fn, first_tile=False
                )
            )
        )
    return passages.unionByName(
        _merge_overlapping_passages(results.where("unsettled IS NULL"))
    )


def _candidate_start_mask(
    shared: np.ndarray, likeness: SimilarityThreshold
) -> np.ndarray:
    return rolling_sum(~shared, likeness.width) <= likeness.slack


def _find_candidate_rows(
    shared: np.ndarray, tokens: HashedTexts, likeness: SimilarityThreshold
) -> np.ndarray:
    """Return the indices of excerpts with a subsequence in which nearly all tokens are ``shared``."""
    is_candidate = _candidate_start_mask(shared, likeness)
    token_rows = tokens.owners()
    is_candidate &= token_rows[: len(is_candidate)] == token_rows[likeness.width - 1 :]
    return np.unique(token_rows[np.flatnonzero(is_candidate)])


def _find_token_runs(
    tokens: np.ndarray, likeness: SimilarityThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's run length (0 outside a run) and lookup key (0 if it is not indexed).

    Runs of the same token are merged when only a small edit separates them.
    """
    lengths = np.zeros(len(tokens), np.int64)
    keys = tokens.copy()
    starts, ends = (find_true_runs(tokens[1:] == tokens[:-1]) + [0, 1]).T
    if not len(starts):
        return lengths, keys
    values = tokens[starts]
    is_adjacent = starts[1:] - ends[:-1] <= likeness.slack
    merged_offsets = run_offsets(values, np.cumsum(np.append(0, ~is_adjacent)))
    sizes = np.repeat(
        ends[merged_offsets[1:] - 1] - starts[merged_offsets[:-1]],
        np.diff(merged_offsets),
    )
    for start, end, size in zip(starts, ends, sizes):
        lengths[start:end], keys[start:end] = size, 0
    keys[starts] = np.where(sizes >= likeness.width - likeness.slack, values, 0)
    keys[ends[:-1][is_adjacent] - 1] = _boundary_keys(values[:-1], values[1:])[
        is_adjacent
    ]
    return lengths, keys


def _boundary_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix64(before.view(np.uint64)).view(np.int64) + after


def _prefilter_excerpts(
    excerpts: DataFrame, likeness: SimilarityThreshold, filter_bytes: int
) -> DataFrame:
    """Return the segments in which nearly every token occurs at least twice, assigned to blocks.

    The result may include false positives.
    """
    num_shards = estimate_shard_count(excerpts, keys_per_word=1)
    filter_shards = count_keys_by_shard(
        excerpts,
        lambda chunk: unpack_tokens(chunk).values,
        num_shards,
        lambda tokens, counts: {"bits": build_filter_shard(tokens[counts > 1])},
        "bits binary",
    )
    with materialized(filter_shards) as filter_shards:
        bloom_filter = collect_filter(filter_shards, num_shards, filter_bytes)
    broadcast_filter = excerpts.sparkSession.sparkContext.broadcast(
        tuple(bloom_filter or ())
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id, remaining_tokens = 0, 0
        for chunk in iter_text_chunks(batches):
            tokens = unpack_tokens(chunk["text"])
            segments = []
            is_repeated = np.ones(len(tokens.values), bool)
            if broadcast_filter.value:
                is_repeated = BloomFilter(*broadcast_filter.value).contains(
                    tokens.values
                )
            is_candidate = _candidate_start_mask(is_repeated, likeness)
            for row in _find_candidate_rows(is_repeated, tokens, likeness):
                start_mask = is_candidate[
                    tokens.bounds[row] : tokens.bounds[row + 1] - likeness.width + 1
                ]
                for first, end in find_true_runs(
                    coverage_mask(start_mask, likeness.width)
                ):
                    segments.append((row, first, tokens.of(row)[first:end]))
            if segments:
                rows, offsets, values = map(list, zip(*segments))
                doc_ids, row_keys, start = chunk.select(_EXCERPT_KEY).take(rows).columns
                if remaining_tokens <= 0:
                    block_id = row_keys[0].as_py()
                    remaining_tokens = _TOKENS_PER_BLOCK
                remaining_tokens -= sum(map(len, values))
                texts = [segment.tobytes() for segment in values]
                block_ids = np.full(len(rows), block_id)
                columns = [
                    doc_ids,
                    row_keys,
                    start.to_numpy() + offsets,
                    texts,
                    block_ids,
                ]
                yield pa.record_batch(columns, [*_EXCERPT_KEY, "text", "block"])

    schema = "doc_id bigint, row_key bigint, start bigint, text binary, block bigint"
    return excerpts.mapInArrow(filter_batches, schema)


def _annotate_excerpts(
    chunk: pa.RecordBatch,
    tokens: HashedTexts,
    holders: np.ndarray,
    earliest: np.ndarray,
    likeness: SimilarityThreshold,
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpts that could be in a passage, with their shared tokens and lookup keys.

    An excerpt that could be a duplicate also retains its ``text`` and, in ``holders``, the
    frequencies of the tokens that occur in an earlier document.
    """
    shared = holders > 0
    seen_earlier = shared & (
        earliest < np.repeat(chunk["doc_id"].to_numpy(), tokens.sizes())
    )
    masked = tokens.values.astype(np.uint32) * shared
    duplicate_rows = set(_find_candidate_rows(seen_earlier, tokens, likeness).tolist())
    rows = _find_candidate_rows(shared, tokens, likeness)
    annotated = chunk.select(_EXCERPT_KEY).take(rows).to_pylist()
    for row, excerpt in zip(rows.tolist(), annotated):
        row_slice = slice(*tokens.bounds[row : row + 2])
        excerpt["masked"] = masked[row_slice].tobytes()
        excerpt["keys"] = (
            _find_token_runs(tokens.of(row), likeness)[1] * shared[row_slice]
        )
        if row in duplicate_rows:
            excerpt["text"] = tokens.of(row).tobytes()
            excerpt["holders"] = (
                holders[row_slice] * seen_earlier[row_slice]
            ).tobytes()
    yield pa.RecordBatch.from_pylist(annotated, _COUNTED_EXCERPT_SCHEMA)


def _build_probes(
    excerpts: DataFrame, passages: DataFrame, likeness: SimilarityThreshold
) -> DataFrame:
    """Build one probe per lookup, with its position, its context and two masks over that context.

    ``wanted`` marks the tokens still to be matched, and ``kept`` the words not yet in a passage.
    """

    def iter_probes(excerpt: dict) -> Iterator[dict]:
        start = excerpt["start"]
        tokens, holders = (
            np.frombuffer(excerpt[name], np.int64) for name in ("text", "holders")
        )
        kept_words = np.ones(len(tokens) + likeness.shingle_words - 1, bool)
        for span in excerpt["spans"] or ():
            kept_words[max(span["start"] - start, 0) : max(span["end"] - start, 0)] = (
                False
            )
        is_uncovered = rolling_sum(kept_words, likeness.shingle_words) > 0
        is_target = _potential_coverage_mask(holders > 0, likeness) & is_uncovered
        for position, key, max_shift in _select_probes(
            tokens, holders, is_uncovered, is_target, likeness
        ):
            first = max(position - likeness.reach - max_shift, 0)
            end = position + likeness.reach + max_shift
            fields = (
                key,
                excerpt["doc_id"],
                excerpt["row_key"],
                start + position,
                position - first,
                max_shift,
            )
            context = excerpt["masked"][first * _TOKEN_BYTES : end * _TOKEN_BYTES]
            masks = (
                is_target[first:end],
                kept_words[first : end + likeness.shingle_words - 1],
            )
            yield dict(
                zip(
                    _PROBE_SCHEMA.names,
                    (*fields, context, *(mask.tobytes() for mask in masks)),
                )
            )

    def build_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            probes = [
                probe for excerpt in chunk.to_pylist() for probe in iter_probes(excerpt)
            ]
            yield pa.RecordBatch.from_pylist(probes, _PROBE_SCHEMA)

    spans = passages.groupBy("row_key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    candidates = (
        excerpts.where("holders IS NOT NULL")
        .drop("keys")
        .join(spans, "row_key", "left")
    )
    return candidates.mapInArrow(build_probe_batches, from_arrow_schema(_PROBE_SCHEMA))


def _potential_coverage_mask(
    seen_earlier: np.ndarray, likeness: SimilarityThreshold
) -> np.ndarray:
    """Mark the tokens that passages would cover if one source had every ``seen_earlier`` token."""
    is_covered = np.zeros(len(seen_earlier), bool)
    for start, end in find_true_runs(
        coverage_mask(_candidate_start_mask(seen_earlier, likeness), likeness.width)
    ):
        first, last = start + np.flatnonzero(seen_earlier[start:end])[[0, -1]]
        is_covered[first : last + 1] = last - first + 1 >= likeness.width
    return is_covered


def _select_probes(
    tokens: np.ndarray,
    holders: np.ndarray,
    is_uncovered: np.ndarray,
    is_target: np.ndarray,
    likeness: SimilarityThreshold,
) -> Iterator[tuple[int, int, int]]:
    """Yield the position, lookup key and maximum alignment shift of each probe.

    Any passage that contains a target token shares at least one of these keys with its source.
    ``holders`` is 0 for a token that occurs in no earlier document.
    """
    if not is_target.any():
        return
    width = likeness.width
    slack = likeness.slack
    seen_earlier = holders > 0
    is_candidate = _candidate_start_mask(seen_earlier, likeness)

    # A passage grows only by sharing an uncovered token, unless it bridges a short gap to the next.
    is_bridgeable = find_bridgeable_gaps(is_uncovered, likeness)
    needs_rarest = (rolling_sum(is_target, width) > slack) | (
        rolling_sum(is_bridgeable & is_target, width) > 0
    )
    selected = is_target & coverage_mask(is_candidate & ~needs_rarest, width)
    run_lengths, keys = _find_token_runs(tokens, likeness)
    by_rarity = np.lexsort([holders, seen_earlier & (run_lengths > 0)])
    ranks = sliding_window_view(np.argsort(by_rarity), width)[
        is_candidate & needs_rarest
    ]
    selected[by_rarity[np.partition(ranks, slack)[:, : slack + 1]]] = True
    in_run = selected & seen_earlier & (run_lengths > 0)
    near_run = coverage_mask(in_run, 2 * width - 1)[width - 1 :][: len(tokens)]
    is_token_probe = np.where(
        run_lengths > 0,
        in_run & (run_lengths >= width),
        (selected | near_run) & seen_earlier,
    )
    yield from (
        (position, tokens[position], 0) for position in np.flatnonzero(is_token_probe)
    )

    # Similarity ignores order, so two adjacent runs also match the same runs in reverse order.
    ends = np.flatnonzero(near_run & seen_earlier & (keys != 0) & (keys != tokens))
    run_positions = np.flatnonzero(run_lengths)
    next_starts = run_positions[run_positions.searchsorted(ends, side="right")]
    ends, next_starts = (
        ends[seen_earlier[next_starts]],
        next_starts[seen_earlier[next_starts]],
    )
    reversed_keys = _boundary_keys(tokens[next_starts], tokens[ends])
    for boundary_keys, max_shift in ((keys[ends], slack), (reversed_keys, width)):
        yield from (
            (position, key, max_shift) for position, key in zip(ends, boundary_keys)
        )


def _distinct_contexts(excerpts: DataFrame, keys: DataFrame, radius: int) -> DataFrame:
    """Return the earliest occurrence of each distinct context of the materialized ``keys``."""
    occurrences = excerpts.select(
        *_EXCERPT_KEY, posexplode("keys").alias("at", "key")
    ).where("key != 0")
    probed = semi_join_keys(occurrences, col("key"), keys)
    by_excerpt = probed.groupBy(_EXCERPT_KEY).agg(
        collect_list(struct("at", "key")).alias("places")
    )
    centre = least("at", lit(radius))
    context = col("masked").substr(
        (col("at") - centre) * _TOKEN_BYTES + 1, (centre + radius) * _TOKEN_BYTES
    )
    location = struct("doc_id", "row_key", (col("start") + col("at")).alias("at"))
    return (
        excerpts.join(by_excerpt, _EXCERPT_KEY)
        .select(*_EXCERPT_KEY, "masked", inline("places"))
        .groupBy("key", centre.cast("bigint").alias("centre"), context.alias("context"))
        .agg(F.min(location).alias("earliest"))
        .select("key", "centre", "context", "earliest.*")
    )


def _search_contexts(
    probes: DataFrame,
    contexts: DataFrame,
    likeness: SimilarityThreshold,
    materialize_fn: MaterializeFn,
    first_tile: bool,
) -> DataFrame:
    """Find passages by matching probes against the first tile of their key's contexts, or the rest.

    The probes of a skewed key are salted into slices. A probe that must also be searched against
    the remaining tiles is returned in the ``unsettled`` column.
    """
    tagged_keys = probes.selectExpr("key", "true AS is_probe").union(
        contexts.selectExpr("key", "false")
    )
    split_counts = (
        greatest(ceil(count_if(side) / _TILE_ROWS), lit(1)).alias(name)
        for name, side in (("slices", col("is_probe")), ("tiles", ~col("is_probe")))
    )
    skewed_keys = broadcast_if_small(
        materialize_fn(
            tagged_keys.groupBy("key")
            .agg(*split_counts)
            .where("slices > 1 OR tiles > 1")
        )
    )
    probes, contexts = (
        side.join(skewed_keys, "key", "left" if first_tile else "inner").fillna(
            1, ["slices", "tiles"]
        )
        for side in (probes, contexts)
    )
    tiles = (
        array(lit(0).cast("bigint")) if first_tile else expr("sequence(1, tiles - 1)")
    )
    probes = probes.withColumn("slice", pmod(xxhash64("row_key"), col("slices")))
    contexts = contexts.withColumn("tile", pmod(xxhash64("context"), col("tiles")))
    contexts = contexts.where("tile = 0" if first_tile else "tile > 0")
    build_side = contexts.withColumn("slice", explode(expr("sequence(0, slices - 1)")))
    stream_side = probes.withColumn("tile", explode(tiles))
    group_key = xxhash64("key", "tile", "slice").alias("group")
    has_more_tiles = (lit(first_tile) & (col("tiles") > 1)).alias("goes_on")
    return cogroup_streamed(
        build_side.select(group_key, "doc_id", "row_key", "at", "centre", "context"),
        stream_side.select(group_key, has_more_tiles, *_PROBE_SCHEMA.names),
        "group",
        partial(_search_tile, likeness=likeness),
        from_arrow_schema(_SEARCH_RESULT_SCHEMA),
    )


def _search_tile(
    context_batches: list[pa.RecordBatch],
    probe_batches: Iterator[pa.RecordBatch],
    likeness: SimilarityThreshold,
) -> Iterator[pa.RecordBatch]:
    contexts = (
        AlignedContexts(pa.concat_batches(context_batches), likeness.reach)
        if context_batches
        else None
    )
    for batch in probe_batches:
        search_cache, passages, unresolved = {}, set(), []
        for row in batch.to_pylist():
            num_earlier = contexts.ids.searchsorted(row["doc_id"]) if contexts else 0
            matches, is_resolved = [], False
            if num_earlier:
                # Cache results, since repetitive text issues the same query at many positions.
                cache_key = num_earlier, *(row[name] for name in _PROBE_QUERY_COLUMNS)
                if cache_key not in search_cache:
                    probe = Probe(row, likeness)
                    search_cache[cache_key] = (
                        list(probe.search(contexts, num_earlier)),
                        probe.is_settled(),
                    )
                matches, is_resolved = search_cache[cache_key]
            for source_index, *offsets in matches:
                aligned_position, start, end = (
                    row["at"] + offset for offset in offsets
                )
                source = contexts.ids[source_index], contexts.row_keys[source_index]
                shift = contexts.places[source_index] - aligned_position
                passages.add(
                    (row["doc_id"], row["row_key"], *source, shift, start, end)
                )
            if row["goes_on"] and not is_resolved:
                unresolved.append({"unsettled": row})
        if (
            results := [
                dict(zip(_SEARCH_RESULT_SCHEMA.names, passage)) for passage in passages
            ]
            + unresolved
        ):
            yield pa.RecordBatch.from_pylist(results, _SEARCH_RESULT_SCHEMA)


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Merge overlapping passages that different probes found with the same source and alignment."""
    window_spec = Window.partitionBy(_MATCH_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("is_apart", col("start") >= prev_max_end)
        .withColumn("run", count_if("is_apart").over(window_spec))
        .groupBy(*_MATCH_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
