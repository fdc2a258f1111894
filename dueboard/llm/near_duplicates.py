"""Near-duplicate detection using MinHash LSH, odd-sketch screening and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band, and
each bucket is split into *tiles* of bounded size. Within a tile, odd sketches select the candidate
documents. Only their texts are fetched, and the tile returns a spanning forest of the edges
verified against the full shingle sets. The full list of pairs is never emitted.

Buckets with multiple blocks take two passes. The first compares documents within each block and
against a hub document shared by all blocks, which connects a large cluster of near duplicates in
linear time. The second compares members outside the bucket's largest component against all bucket
members, so that no edge is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from dueboard.llm.batches import (
    sizes_to_offsets,
    distinct,
    to_list_array,
    iter_text_chunks,
    rebatch_by_group,
)
from dueboard.llm.frames import (
    MaterializeFn,
    select_keyed_texts,
    row_key,
    semi_join_keys,
    anti_join_keys,
    scratch_tables,
    limit_arrow_batch_size,
)
from dueboard.llm.odd_sketches import (
    band_keys,
    pairwise_hamming_distance,
    similarity_stddev,
    estimate_similarity,
    minhash_samples,
    build_odd_sketches,
)
from dueboard.llm.words import hash_shingles, hash_words
from dueboard.operators.components import connected_components
from dueboard.operators.joins import join_summary
from dueboard.session import materialize, default_partition_count

_SIGNATURES_SCHEMA = (
    "doc_id bigint, row_key bigint, n_shingles bigint, digest binary, bands array<bigint>, "
    "sketch array<bigint>"
)
_TILE_KEY = ("bucket", "probe_block", "target_block")
_SCREENING_COLUMNS = (
    "label",
    "n_shingles",
    "is_probe",
    "is_target",
    "sketch",
    "earlier_bands",
)
_PROBE_BATCH_SIZE = 64
_SCREENING_STDDEVS = 5


@dataclass(frozen=True)
class NearDuplicateRules:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity for two documents to match, in percent.
        miss_rate: Probability that a pair exactly at the threshold shares no band. Determines the
            number of bands.
        band_rows: Number of MinHash samples per band.
        sketch_samples: Number of MinHash samples used to build the odd sketch.
        sketch_bits: Size of the odd sketch in bits. Must be a multiple of 64.
        block_documents: Approximate maximum number of documents per block of a bucket.
        block_shingles: Approximate maximum number of shingles per block. Neither block limit
            affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5
    band_rows: int = 6
    sketch_samples: int = 384
    sketch_bits: int = 1024
    block_documents: int = 512
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(f"Invalid rules: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands required to achieve ``miss_rate``."""
        collision_prob = (self.min_percent / 100) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate, 1 - collision_prob))
        )

    @property
    def min_estimate(self) -> float:
        """The estimated similarity below which a pair is pruned without reading its texts."""
        similarity = self.min_percent / 100
        stddev = similarity_stddev(similarity, self.sketch_samples, self.sketch_bits)
        return similarity - _SCREENING_STDDEVS * stddev


def find_near_duplicate_groups(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Group documents into connected components of near-duplicate pairs.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and are never truncated. A text
    shorter than the shingle size forms a single shingle. Null texts and texts without words match
    nothing. Rows that share an id are treated as one document with the matches of all its texts.
    A row with a null id matches nothing, has a null component and is kept. Other columns are
    ignored, and empty input produces an empty result.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles`` (distinct shingle count),
        ``component_id`` (the minimum id in its group) and ``kept`` (whether the two ids are equal).
    """
    texts = select_keyed_texts(docs)
    with limit_arrow_batch_size(docs.sparkSession), scratch_tables() as materialize_fn:
        signatures = materialize_fn(
            texts.mapInArrow(
                partial(_compute_signatures, rules=rules), _SIGNATURES_SCHEMA
            )
        )
        shingle_counts = signatures.select("doc_id", "n_shingles")
        labelled = _with_component_label(
            shingle_counts, _find_components(texts, signatures, rules, materialize_fn)
        )
        is_kept = col("doc_id").eqNullSafe(col("label")).alias("kept")
        groups = labelled.select(
            *shingle_counts.columns, col("label").alias("component_id"), is_kept
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    texts = select_keyed_texts(docs)
    with limit_arrow_batch_size(docs.sparkSession), scratch_tables() as materialize_fn:
        signatures = materialize_fn(
            texts.mapInArrow(
                partial(_compute_signatures, rules=rules), _SIGNATURES_SCHEMA
            )
        )
        ids_to_drop = _find_components(texts, signatures, rules, materialize_fn).select(
            "node"
        )
        duplicate_keys = (
            signatures.groupBy("row_key").count().filter("count > 1").select("row_key")
        )
        duplicate_keys = materialize(duplicate_keys, "repeated-rows")
    retained_docs = anti_join_keys(docs, col("doc_id"), ids_to_drop)
    deduplicated = (
        semi_join_keys(retained_docs, row_key(), duplicate_keys)
        .select(row_key().alias("row_key"), struct("*").alias("row"))
        .dropDuplicates(["row_key"])
    )
    return anti_join_keys(retained_docs, row_key(), duplicate_keys).union(
        deduplicated.select("row.*")
    )


def _find_components(
    texts: DataFrame,
    signatures: DataFrame,
    rules: NearDuplicateRules,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return ``node`` and ``component`` for each document whose id is not its group's minimum."""
    eligible = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    exact_duplicates = materialize_fn(_find_exact_duplicates(eligible))
    originals = anti_join_keys(
        eligible, col("row_key"), exact_duplicates.select("row_key")
    )
    members = materialize_fn(_get_bucket_members(originals, rules, materialize_fn))
    sketches = semi_join_keys(
        originals.select("row_key", "bands", "sketch"),
        col("row_key"),
        members.select("row_key"),
    ).dropDuplicates(["row_key"])

    edges = _find_edges(
        _tiles_within_blocks(members), sketches, texts, rules, materialize_fn
    )
    components = connected_components(
        edges.union(exact_duplicates.select("doc_id", "original"))
    )

    multi_block_members = members.filter(col("blocks") > 1)
    if multi_block_members.isEmpty():
        return components
    tiles = _tiles_across_blocks(_with_component_label(multi_block_members, components))
    cross_block_edges = materialize_fn(
        _find_edges(tiles, sketches, texts, rules, materialize_fn)
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else connected_components(cross_block_edges.union(components))
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return rows with the same shingle set as a lower id, with the lowest id as ``original``."""
    duplicate_digests = (
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter(col("original") < col("last"))
    )
    return (
        join_summary(signatures, duplicate_digests, ["digest"])
        .filter(col("doc_id") > col("original"))
        .select("doc_id", "row_key", "original")
    )


def _get_bucket_members(
    signatures: DataFrame, rules: NearDuplicateRules, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return members of multi-row buckets, with each bucket's ``blocks`` count and ``hub`` key."""
    entries = signatures.select(
        explode("bands").alias("bucket"), "doc_id", "row_key", "n_shingles"
    )
    shared_buckets = materialize_fn(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    block_fraction = greatest(
        lit(1 / rules.block_documents), col("n_shingles") / rules.block_shingles
    )
    # Decimal sums are order-independent, so a retried task produces the same blocks.
    load = least(block_fraction, lit(1)).cast("decimal(8, 7)")
    members = (
        semi_join_keys(entries, col("bucket"), shared_buckets)
        .distinct()
        .withColumn("load", load)
    )
    bucket_stats = members.groupBy("bucket").agg(
        ceil(F.sum("load")).cast("bigint").alias("blocks"),
        F.min("row_key").alias("hub"),
    )
    return join_summary(members, bucket_stats, ["bucket"])


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("label", coalesce("component", "doc_id"))
        .drop("component")
    )


def _block_id(count_col: str) -> Column:
    return pmod("row_key", col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    is_hub = col("row_key") == col("hub")
    block_ids = when(is_hub, _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    block_members = members.withColumn("label", col("doc_id")).withColumn(
        "block", explode(block_ids)
    )
    return _tile_rows(
        block_members, col("block"), col("block"), is_probe=True, is_target=True
    )


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Build tiles that pair members outside a bucket's largest component with all its members."""
    unresolved_buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "label"))["label"].alias("largest"),
            ceil(F.sum("load") - F.max("load")).cast("bigint").alias("stray_blocks"),
        )
        .filter(col("stray_blocks") > 0)
    )
    target_members = join_summary(members, unresolved_buckets, ["bucket"])
    probe_members = target_members.filter(col("label") != col("largest"))
    probes = _tile_rows(
        probe_members,
        _block_id("stray_blocks"),
        explode(_all_block_ids("blocks")),
        is_probe=True,
    )
    targets = _tile_rows(
        target_members,
        explode(_all_block_ids("stray_blocks")),
        _block_id("blocks"),
        is_target=True,
    )
    return probes.union(targets)


def _tile_rows(
    members: DataFrame,
    probe_block: Column,
    target_block: Column,
    is_probe: bool = False,
    is_target: bool = False,
) -> DataFrame:
    return members.select(
        "bucket",
        probe_block.alias("probe_block"),
        target_block.alias("target_block"),
        lit(is_probe).alias("is_probe"),
        lit(is_target).alias("is_target"),
        "row_key",
        "label",
        "n_shingles",
    )


def _find_edges(
    tiles: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    rules: NearDuplicateRules,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return edges between labels with the same connectivity as the tiles' similar pairs."""
    earlier_bands = F.slice(
        "bands", 1, (array_position("bands", col("bucket")) - 1).cast("int")
    )
    with_sketches = (
        tiles.join(sketches, "row_key")
        .withColumn("earlier_bands", earlier_bands)
        .drop("bands")
    )
    candidates = materialize_fn(
        _repartition_by_tile(with_sketches).mapInArrow(
            partial(_screen_candidates, rules=rules), with_sketches.schema
        )
    )
    candidate_texts = semi_join_keys(
        texts.drop("doc_id"), col("row_key"), candidates.select("row_key")
    )
    return _repartition_by_tile(
        candidates.join(candidate_texts.dropDuplicates(["row_key"]), "row_key")
    ).mapInArrow(partial(_verify_candidates, rules=rules), "node bigint, other bigint")


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        default_partition_count(df.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], rules: NearDuplicateRules
) -> Iterator[pa.RecordBatch]:
    sample_count = max(rules.sketch_samples, rules.bands * rules.band_rows)
    for chunk in iter_text_chunks(batches):
        shingles = hash_shingles(hash_words(chunk["text"]), rules.shingle_words)
        shingle_sets = [distinct(shingles.of(row)) for row in range(len(chunk))]
        samples = minhash_samples(shingles, sample_count)
        bands = band_keys(samples, rules.bands, rules.band_rows)
        sketches = build_odd_sketches(
            samples[:, : rules.sketch_samples], rules.sketch_bits
        )
        sample_offsets = sizes_to_offsets(shingles.sizes() > 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "row_key": chunk["row_key"],
                "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
                "digest": [
                    blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in shingle_sets
                ],
                "bands": to_list_array(bands.ravel(), sample_offsets * bands.shape[1]),
                "sketch": to_list_array(
                    sketches.ravel(), sample_offsets * sketches.shape[1]
                ),
            }
        )


def _iter_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[slice, dict]]:
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in _SCREENING_COLUMNS
    }
    for start, end in pairwise(offsets):
        yield slice(start, end), {
            name: values[start:end] for name, values in columns.items()
        }


def _candidate_pair_mask(
    tile: dict[str, np.ndarray], rules: NearDuplicateRules
) -> np.ndarray:
    """Return a mask of a tile's candidate pairs. A pair only counts in its first shared band."""
    labels, sizes = tile["label"], tile["n_shingles"]
    sketches = np.stack(tile["sketch"])
    earlier_bands = np.stack(tile["earlier_bands"])
    candidate_mask = np.zeros((len(labels), len(labels)), bool)
    all_probes = np.flatnonzero(tile["is_probe"])
    targets = np.flatnonzero(tile["is_target"])
    for start in range(0, len(all_probes), _PROBE_BATCH_SIZE):
        probes = all_probes[start : start + _PROBE_BATCH_SIZE]
        is_new_pair = (earlier_bands[probes, None] != earlier_bands[targets]).all(
            axis=2
        )
        is_new_pair &= labels[probes, None] != labels[targets]
        if is_new_pair.any():
            distances = pairwise_hamming_distance(sketches[probes], sketches[targets])
            similarity = estimate_similarity(
                distances, rules.sketch_samples, rules.sketch_bits
            )
            pair_sizes = sizes[probes, None], sizes[targets]
            passes_size_filter = 100 * np.minimum(
                *pair_sizes
            ) >= rules.min_percent * np.maximum(*pair_sizes)
            passes_sketch_filter = similarity >= rules.min_estimate
            candidate_mask[probes[:, None], targets] = (
                is_new_pair & passes_size_filter & passes_sketch_filter
            )
    return candidate_mask | candidate_mask.T


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], rules: NearDuplicateRules
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, _TILE_KEY):
        is_candidate = np.zeros(len(batch), bool)
        for rows, tile in _iter_tiles(batch, offsets):
            is_candidate[rows] = _candidate_pair_mask(tile, rules).any(axis=1)
        yield batch.filter(is_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rules: NearDuplicateRules
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, _TILE_KEY):
        labels = batch["label"].to_numpy()
        min_labels = labels.copy()
        for rows, tile in _iter_tiles(batch, offsets):
            shingle_sets = list(_iter_shingle_sets(batch[rows], rules.shingle_words))
            candidate_mask = _candidate_pair_mask(tile, rules)
            min_labels[rows] = _min_connected_labels(
                labels[rows], shingle_sets, candidate_mask, rules.min_percent
            )
        yield pa.record_batch({"node": labels, "other": min_labels}).filter(
            min_labels < labels
        )


def _iter_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks([batch]):
        shingles = hash_shingles(hash_words(chunk["text"]), shingle_words)
        yield from (distinct(shingles.of(row)) for row in range(len(chunk)))


def _min_connected_labels(
    labels: np.ndarray,
    shingle_sets: list[np.ndarray],
    candidate_mask: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Return each row's minimum label reachable via verified edges.

    Rows that are already connected are not compared.
    """
    min_labels = labels.copy()
    for row, shingle_set in enumerate(shingle_sets):
        for other in row + np.flatnonzero(
            candidate_mask[row, row:] & (min_labels[row:] != min_labels[row])
        ):
            if min_labels[other] != min_labels[row] and _are_similar(
                shingle_set, shingle_sets[other], min_percent
            ):
                low, high = sorted((min_labels[row], min_labels[other]))
                min_labels[min_labels == high] = low
    return min_labels


def _are_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )
