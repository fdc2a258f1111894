"""Format conversations for training and parse them back, using only built-in Spark functions.

A turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline. To
prevent control token injection, an extra backslash is inserted wherever the text has ``<``, zero or
more backslashes and ``|``. Roles are percent-encoded. Parsing reverses both encodings losslessly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from dueboard.llm.reply_trees import select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_control_tokens(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_reply_trees(
    messages_df: DataFrame,
    max_branches: int | None = 1,
    trained_role: str = "assistant",
) -> DataFrame:
    """Format each path returned by ``select_best_paths`` as one conversation.

    See that function for the input schema and edge cases. A null role or text is treated as an
    empty string, and texts are never truncated.

    Returns:
        ``tree_id``, ``branch``, ``path_score``, ``formatted`` and ``loss_mask``. The mask has one
        span per ``trained_role`` message: ``start`` (zero-based) and ``length`` in code points,
        and ``byte_start`` and ``byte_length`` in UTF-8 bytes.
    """
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    path_key = ["tree_id", "branch"]
    preceding_turns = (
        Window.partitionBy(*path_key)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def text_offset(turn_length: Column) -> Column:
        return coalesce(F.sum(turn_length).over(preceding_turns), lit(0)) + length(
            "head"
        )

    span = struct(
        text_offset(length("turn")).alias("start"),
        length("body").alias("length"),
        text_offset(octet_length("turn")).alias("byte_start"),
        octet_length("body").alias("byte_length"),
    )
    turns = sort_array(collect_list(struct("position", "turn")))
    return (
        select_best_paths(messages_df, max_branches)
        .withColumn("head", concat(lit(TURN_START), url_encode(role), lit("\n")))
        .withColumn("body", escape_control_tokens(text))
        .withColumn("turn", concat("head", "body", lit(TURN_END)))
        .withColumn("span", when(role == trained_role, span))
        .groupBy(*path_key, "path_score")
        .agg(
            array_join(turns["turn"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        role = url_decode(parts[0])
        text = unescape_control_tokens(parts[1])
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def audit_conversations(conversations_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums to validate them against the source.

    Returns:
        ``tree_id``, ``branch``, ``n_turns``, ``turns_sha256`` (over each role and text, both
        newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text covered by
        the loss mask), and ``formatted_chars``.
    """

    def extract_span_text(span: Column) -> Column:
        span_bytes = col("bytes").substr(
            (span["byte_start"] + 1).cast("int"), span["byte_length"]
        )
        return unescape_control_tokens(span_bytes.cast("string"))

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    # Use explode so the cast is evaluated once; if inlined, it would copy the bytes for every span.
    formatted_bytes = explode(array(col("formatted").cast("binary")))
    return (
        conversations_df.withColumn("bytes", formatted_bytes)
        .withColumn("turns", parse_turns(col("formatted")))
        .withColumn("loss", array_join(transform("loss_mask", extract_span_text), ""))
        .select(
            "tree_id",
            "branch",
            size("turns").cast("bigint").alias("n_turns"),
            sha2(array_join(transform("turns", serialize_turn), ""), 256).alias(
                "turns_sha256"
            ),
            length("loss").cast("bigint").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
