"""Detect benchmark items in documents using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is tiny even when the document contains
the whole item, so the search uses *containment*: the fraction of the item's shingles found in the
document. As in Zhu et al., "LSH Ensemble" (VLDB 2016), the indexed sets are partitioned by size and
each partition is tuned for its upper bound.

An item's sketch is k of its shingle hashes, ordered by item frequency and then by value. A
partition's k exceeds the number of shingles that may be missing for its largest item, so a document
that contains an item must hit its sketch: there are no false negatives, whatever the document
length. A document's sketch is all its hashes up to the maximum sampled hash of the partitions that
it is long enough to match. Pairs with enough hits are verified against the shingle text.

The implementation uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    when,
    xxhash64,
)

from dueboard.llm.frames import (
    MaterializeFn,
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    semi_join_keys,
    anti_join_keys,
    scratch_tables,
)
from dueboard.operators.joins import join_summary
from dueboard.session import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContainmentRules:
    """Thresholds for deciding whether a document contains an item.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum percentage of the item's distinct shingles found in the document.
        min_hits: Minimum number of sketch hits for a candidate pair. Higher values give longer
            sketches and fewer candidates without changing the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    min_hits: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.min_hits) < 1
        ):
            raise ValueError(f"Invalid rules: {self}")


def find_contamination(
    docs: DataFrame, items: DataFrame, rules: ContainmentRules = ContainmentRules()
) -> DataFrame:
    """Pair documents with the benchmark ``items`` (``item_id``, ``text``) that they contain.

    Words are runs of letters and digits; case and punctuation are ignored. Texts are never
    truncated. A text shorter than one shingle is treated as a single shingle, so such an item
    matches only a document with exactly the same words. Null texts and texts without words match
    nothing. Each distinct (ID, text) pair is evaluated once and independently, even if the ID is
    null or duplicated. Other columns are ignored, and the result is empty if either input is empty.

    Returns:
        ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``.
    """
    return _find_matches(docs, items, rules).drop("row_key")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: ContainmentRules = ContainmentRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return anti_join_keys(
        docs, row_key(), _find_matches(docs, items, rules).select("row_key")
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, rules: ContainmentRules
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with scratch_tables() as materialize_fn:
        shingles = materialize_fn(_build_item_shingles(items, rules.shingle_words))
        candidates = materialize_fn(
            _find_candidates(
                texts, materialize_fn(_build_item_sketches(shingles, rules)), rules
            )
        )
        return materialize(
            _verify_candidates(candidates, texts, shingles, rules, materialize_fn),
            "contamination",
        )


def _with_words(texts: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    return texts.withColumn("words", words).drop("text")


def _explode_shingles(tokenized: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, computing ``hash`` without building its text."""
    word_count = F.size("words")
    starts = when(
        word_count > 0, sequence(lit(0), greatest(word_count - width, lit(0)))
    )
    words = [get("words", col("start") + offset) for offset in range(width)]
    return (
        tokenized.withColumn("start", explode(starts))
        .withColumns({"shingle": concat_ws(" ", *words), "hash": xxhash64(*words)})
        .drop("words", "start")
    )


def _build_item_shingles(items: DataFrame, width: int) -> DataFrame:
    keyed_items = items.select(
        "item_id", xxhash64("item_id", "text").alias("item_key"), "text"
    )
    shingle_count = count("*").over(Window.partitionBy("item_key"))
    return (
        _explode_shingles(_with_words(keyed_items), width)
        .distinct()
        .withColumn("item_shingles", shingle_count)
    )


def _build_item_sketches(shingles: DataFrame, rules: ContainmentRules) -> DataFrame:
    """Return one row per sampled hash of each item, with its size partition and required hits."""

    def max_missing(size: Column) -> Column:
        return floor(size * (100 - rules.min_percent) / 100)

    size = col("item_shingles")
    partition = ceil(log2(size))
    sketch_size = least(size, max_missing(F.pow(2, partition)) + rules.min_hits)
    # Prefer rare shingles: a common phrase in many sketches would pair all those items with every
    # document that contains it.
    hash_counts = shingles.groupBy("hash").agg(count("*").alias("holders"))
    rarity_window = Window.partitionBy("item_key").orderBy("holders", "hash")
    return (
        join_summary(shingles, hash_counts, ["hash"])
        .withColumn("rank", row_number().over(rarity_window))
        .filter(col("rank") <= sketch_size)
        .select(
            "hash",
            "item_key",
            partition.alias("partition"),
            (size - max_missing(size)).alias("shingles_needed"),
            (sketch_size - max_missing(size)).alias("hits_needed"),
        )
    )


def _max_sample_hash(sketches: DataFrame, doc_size: Column) -> Column:
    """Return the maximum sampled hash of the partitions (at most 32) whose items fit ``doc_size``."""
    partition_stats = sketches.groupBy("partition").agg(
        F.min("shingles_needed"), F.max("hash")
    )
    max_hashes = [
        when(doc_size >= min_size, max_hash)
        for _, min_size, max_hash in partition_stats.collect()
    ]
    return array_max(array(*max_hashes).cast("array<bigint>"))


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, rules: ContainmentRules
) -> DataFrame:
    tokenized = _with_words(texts).withColumn(
        "ceiling", _max_sample_hash(sketches, F.size("words"))
    )
    doc_sketches = _explode_shingles(tokenized, rules.shingle_words).filter(
        col("hash") <= col("ceiling")
    )
    return (
        doc_sketches.join(broadcast_if_small(sketches), "hash")
        .groupBy("row_key", "item_key", "hits_needed")
        .agg(count_distinct("hash").alias("hits"))
        .filter(col("hits") >= col("hits_needed"))
        .select("row_key", "item_key")
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    shingles: DataFrame,
    rules: ContainmentRules,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    candidate_docs = materialize_fn(
        semi_join_keys(texts, col("row_key"), candidates.select("row_key"))
    )
    doc_shingles = _explode_shingles(_with_words(candidate_docs), rules.shingle_words)
    matched_shingles = semi_join_keys(
        doc_shingles, col("hash"), shingles.select("hash")
    ).distinct()
    return (
        candidates.join(shingles, "item_key")
        .join(matched_shingles, ["row_key", "shingle"])
        .groupBy("row_key", "item_key", "doc_id", "item_id", "item_shingles")
        .agg(count("*").alias("shared_shingles"))
        .filter(
            100 * col("shared_shingles") >= rules.min_percent * col("item_shingles")
        )
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
        .drop("item_key")
    )
