"""Select conversations from reply trees, using built-in Spark functions only.

Uses pointer jumping: each self-join doubles the distance of a message's ancestor pointer and
accumulates the scores along it. After about log2(depth) joins, every leaf has the length and score
of its root-to-leaf path. The best leaves are then expanded into paths through the same pointers. No
row stores a whole path, so a deep thread's row count is proportional to its length, and message
text is only joined at the end.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from dueboard.llm.frames import MaterializeFn, scratch_tables
from dueboard.operators.ordered import top_n_per_group
from dueboard.session import materialize

_MESSAGE_KEY = ["tree", "message_id"]


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert each conversation (``conv_id``, ``turn``, ``role``, ``text``) to a one-branch tree.

    All rows are preserved. Null turns sort last, and ties are broken by role and text.
    """
    text = coalesce("text", lit(""))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", text
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(
        col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        when(row_number > 1, row_number - 1).alias("parent_id"),
        "role",
        text.alias("text"),
        lit(None).cast("double").alias("score"),
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` root-to-leaf paths, or all paths if None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. A path's score is the mean of its scores that are not null or NaN.
    Unscored paths rank last, and ties go to the longer path, then to the lower leaf id.

    A message whose parent is null or missing is a root. Messages with a null id, and those in or
    below a cycle, are excluded. Rows that share an id are deduplicated, keeping the highest score.
    A null ``tree_id`` is treated like any other tree id. Empty input returns an empty result.

    Returns:
        ``tree_id``, ``branch`` (the path's rank, from 1), ``path_score``, ``position`` (from 1 at
        the root), ``message_id``, ``role`` and ``text``.
    """
    score = col("score").cast("double")
    valid_messages = messages.filter(col("message_id").isNotNull()).select(
        "tree_id",
        "message_id",
        "parent_id",
        "role",
        "text",
        when(~isnan(score), score).alias("score"),
    )
    dedup_order = [desc("score"), "parent_id", "role", "text"]
    # Wrap the tree id in a struct to make the join key null-safe.
    deduplicated = top_n_per_group(
        valid_messages, ["tree_id", "message_id"], dedup_order
    ).withColumn("tree", struct("tree_id"))
    with scratch_tables() as materialize_temp:
        edges = materialize_temp(
            deduplicated.select(
                *_MESSAGE_KEY,
                col("parent_id").alias("up"),
                lit(1).cast("bigint").alias("depth"),
                coalesce("score", lit(0.0)).alias("score_sum"),
                col("score").isNotNull().cast("bigint").alias("scored"),
            )
        )
        path_totals, pointers = _accumulate_by_pointer_jumping(edges, materialize_temp)
        path_nodes = materialize(
            _expand_ancestors(
                _select_best_leaves(path_totals, edges, branches), pointers
            ),
            "paths",
        )
    return path_nodes.join(deduplicated, _MESSAGE_KEY).select(
        "tree_id", "branch", "path_score", "position", "message_id", "role", "text"
    )


def _accumulate_by_pointer_jumping(
    edges: DataFrame, materialize_temp: MaterializeFn
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's totals from its root and, for each k, the 2**k-th ancestor pointers."""
    total_columns = ("depth", "score_sum", "scored")
    resolved = [edges.filter("up IS NULL")]
    pending = edges.filter("up IS NOT NULL")
    pointers, previous_count = [], None
    # If an iteration resolves no message to its root, only cycles remain.
    while (pending_count := pending.count()) not in (0, previous_count):
        pointers.append(pending)
        ancestors = reduce(DataFrame.union, resolved, pending).select(
            "tree",
            col("message_id").alias("up"),
            struct("up", *total_columns).alias("above"),
        )
        updated_totals = (
            (col(c) + coalesce(f"above.{c}", lit(0))).alias(c) for c in total_columns
        )
        joined = pending.join(ancestors, ["tree", "up"], "left")
        level = materialize_temp(
            joined.select(*_MESSAGE_KEY, "above.up", *updated_totals)
        )
        resolved.append(level.filter("up IS NULL"))
        pending = level.filter("up IS NOT NULL")
        previous_count = pending_count
    return reduce(DataFrame.union, resolved), pointers


def _select_best_leaves(
    path_totals: DataFrame, edges: DataFrame, branches: int | None
) -> DataFrame:
    parents = edges.select("tree", col("up").alias("message_id")).distinct()
    rank_window = Window.partitionBy("tree").orderBy(
        desc("path_score"), desc("depth"), "message_id"
    )
    ranked = (
        path_totals.join(parents, _MESSAGE_KEY, "left_anti")
        .withColumn("path_score", try_divide("score_sum", "scored"))
        .withColumn("branch", F.row_number().over(rank_window))
    )
    best_leaves = (
        ranked if branches is None else ranked.filter(col("branch") <= branches)
    )
    return best_leaves.select(
        *_MESSAGE_KEY, "branch", "path_score", col("depth").alias("position")
    )


def _expand_ancestors(path_nodes: DataFrame, pointers: list[DataFrame]) -> DataFrame:
    """Add all ancestors of the leaves, each once, via the binary decomposition of its distance."""
    for power, pointer in reversed(list(enumerate(pointers))):
        current = struct("message_id", "position")
        ancestor_position = (col("position") - 2**power).alias("position")
        ancestor = struct(col("up").alias("message_id"), ancestor_position)
        path_nodes = (
            path_nodes.join(pointer.select(*_MESSAGE_KEY, "up"), _MESSAGE_KEY, "left")
            .select("tree", "branch", "path_score", inline(array(current, ancestor)))
            .filter(col("position") > 0)
        )
    return path_nodes
