"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, and Spark counts how many of a host's pages contain each hash. A
subtree that recurs on many of them is treated as part of the site's template, regardless of its
markup, and is removed. Boilerplate identified by its markup, such as navigation, adverts and reader
comments, varies between pages and is dropped during parsing; see ``html_blocks``.

Pages are parsed once, and the counting shuffles only hashes. Subtrees are joined to the template as
individual rows, so a host with many sections or languages can have a template of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dueboard.llm.batches import iter_text_chunks
from dueboard.llm.frames import left_join_sparse, broadcast_if_small
from dueboard.llm.html_blocks import ARTICLE_PROSE, LAYOUT, PROSE, extract_blocks
from dueboard.operators.joins import join_summary
from dueboard.session import materialize, settings_applied

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_SUBTREE_TYPE = pa.struct(
    {"hash": pa.int64(), "kind": pa.string(), "first": pa.int32(), "end": pa.int32()}
)
_PARSED_SCHEMA = "blocks array<string>, subtrees array<struct<hash bigint, kind string, first int, end int>>"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count and share of a host's distinct pages that must contain a subtree.

    The share requirement is waived once the count reaches ``ample_pages``, because a section of a
    large host has its own template.
    """

    pages: int
    share: float
    ample_pages: int = 1_000


@dataclass(frozen=True)
class TemplateRules:
    """Recurrence thresholds for classifying a subtree as part of the template.

    Authors also repeat sentences, so subtrees that look more like content have higher thresholds.

    Attributes:
        layout: For containers such as ``div`` and ``section``.
        prose: For paragraphs, headings, lists and tables.
        article_prose: For prose inside a region marked up as an article or main content.
    """

    layout: RecurrenceThreshold = RecurrenceThreshold(
        pages=3, share=0.3, ample_pages=100
    )
    prose: RecurrenceThreshold = RecurrenceThreshold(
        pages=3, share=0.7, ample_pages=1_000
    )
    article_prose: RecurrenceThreshold = RecurrenceThreshold(
        pages=5, share=0.8, ample_pages=10_000
    )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Pages of any size or depth are parsed in full; null or empty html
    yields empty text. Pages with identical content count once per host, so duplicates never make an
    article look like a template. A page without a host has no template. Each input row produces one
    output row, even if its id is null or duplicated. Other columns are ignored, and empty input
    returns an empty result.

    Returns:
        ``page_id``, ``url``, ``text``, ``n_chars`` and ``template_blocks``, the number of blocks
        removed.
    """
    parsed = _parse_pages(pages).withColumn("page_key", xxhash64("host", "subtrees"))
    templates = materialize(_find_template_subtrees(parsed, rules), "templates")
    removal_ranges = materialize(
        _find_removal_ranges(parsed, templates), "template-blocks"
    )

    def is_removed(index: Column) -> Column:
        in_range = exists(
            "removed", lambda span: (span["first"] <= index) & (index < span["end"])
        )
        return coalesce(in_range, lit(False))

    return (
        left_join_sparse(parsed, removal_ranges, "page_key")
        .withColumn("kept", F.filter("blocks", lambda _, index: ~is_removed(index)))
        .withColumn("text", array_join("kept", "\n"))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("bigint").alias("n_chars"),
            (size("blocks") - size("kept")).alias("template_blocks"),
        )
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    raw_pages = pages.select(
        "page_id", "url", col("html").cast("string").cast("binary")
    )
    schema = StructType(
        [*raw_pages.drop("html").schema, *StructType.fromDDL(_PARSED_SCHEMA)]
    )
    with settings_applied(
        pages.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        parsed = materialize(raw_pages.mapInArrow(_parse_page_batches, schema), "pages")
    host = lower(regexp_extract("url", _HOST_PATTERN, 1))
    return parsed.withColumn("host", when(host != "", xxhash64(host)))


def _parse_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, "html"):
        sources = chunk["html"].fill_null(b"").to_pylist()
        blocks, subtrees = zip(
            *(extract_blocks(s.decode("utf-8-sig", "replace")) for s in sources)
        )
        yield (
            chunk.drop_columns("html")
            .append_column("blocks", pa.array(blocks, pa.list_(pa.string())))
            .append_column("subtrees", pa.array(subtrees, pa.list_(_SUBTREE_TYPE)))
        )


def _subtree_key(subtree: Column) -> Column:
    return xxhash64(subtree["hash"], subtree["kind"])


def _find_template_subtrees(parsed: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``host`` and ``identity`` of each template subtree."""

    def meets_threshold(kind: str, threshold: RecurrenceThreshold) -> Column:
        min_pages_by_share = least(
            lit(threshold.ample_pages), threshold.share * col("host_pages")
        )
        min_pages = greatest(lit(threshold.pages), min_pages_by_share)
        return (col("kind") == kind) & (col("pages") >= min_pages)

    eligible_pages = parsed.filter(col("host").isNotNull() & (size("subtrees") > 0))
    eligible_pages = eligible_pages.withColumn("content", xxhash64("blocks"))
    host_page_counts = eligible_pages.groupBy("host").agg(
        count_distinct("content").alias("host_pages")
    )
    subtree_counts = (
        eligible_pages.select("host", "content", explode("subtrees").alias("tree"))
        .groupBy("host", "tree.kind", _subtree_key(col("tree")).alias("identity"))
        .agg(count_distinct("content").alias("pages"))
        .filter(col("pages") > 1)
    )
    return (
        join_summary(subtree_counts, host_page_counts, ["host"])
        .filter(
            meets_threshold(LAYOUT, rules.layout)
            | meets_threshold(PROSE, rules.prose)
            | meets_threshold(ARTICLE_PROSE, rules.article_prose)
        )
        .select("host", "identity")
    )


def _find_removal_ranges(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each ``page_key`` with template subtrees and its ``removed`` block ranges."""
    return (
        parsed.select("page_key", "host", explode("subtrees").alias("tree"))
        .withColumn("identity", _subtree_key(col("tree")))
        .join(broadcast_if_small(templates), ["host", "identity"], "left_semi")
        .groupBy("page_key")
        .agg(collect_set(struct("tree.first", "tree.end")).alias("removed"))
    )
