"""All conversations in these tests are synthetic."""

import hashlib
from random import Random

import pytest
from pyspark.sql.functions import col

from dueboard.llm.chat import (
    TURN_START,
    audit_conversations,
    format_reply_trees,
    parse_turns,
)
from dueboard.llm.reply_trees import select_best_paths, turns_to_reply_trees
from dueboard.llm.tables import SCHEMAS
from tests.llm.support import table, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, score double, role string, text string"
)


def brute_force_best_paths(rows, branches):
    for tree in {row[0] for row in rows}:
        nodes = {
            message: (parent, score) for t, message, parent, score in rows if t == tree
        }
        paths = []
        for leaf in nodes.keys() - {parent for parent, _ in nodes.values()}:
            path = [leaf]
            while nodes[path[0]][0] in nodes:
                path.insert(0, nodes[path[0]][0])
            scores = [
                nodes[message][1] for message in path if nodes[message][1] is not None
            ]
            mean = sum(scores) / len(scores) if scores else None
            paths.append(((mean is None, -(mean or 0), -len(path), leaf), mean, path))
        for branch, (_, mean, path) in enumerate(sorted(paths)[:branches], start=1):
            yield from (
                (tree, branch, mean, pos, message)
                for pos, message in enumerate(path, 1)
            )


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_brute_force(spark, branches):
    rng = Random(1)
    rows = [
        (
            tree,
            n,
            rng.randrange(max(n - 3, 0), n) if n else None,
            rng.choice([1, 2, None]),
        )
        for tree in [None, *range(12)]
        for n in range(rng.randrange(1, 22))
    ]
    rows += [
        (20, 1, 99, None),
        (20, 2, 1, None),
        (21, 1, None, 3.0),
        (21, 2, None, None),
    ]
    cycles = [(21, 5, 5, 9.0), (21, 6, 7, 9.0), (21, 7, 6, 9.0), (21, 8, 7, 9.0)]
    invalid_rows = [
        (21, None, 1, 9.0),
        (21, 1, 2, 1.0),
        (21, 2, None, float("nan")),
        rows[0],
    ]
    messages = with_conflicting_columns(
        table(spark, MESSAGES_SCHEMA, rows + cycles + invalid_rows)
    )
    actual = select_best_paths(messages, branches).drop("role", "text")
    assert_same_rows(
        collect_sorted_rows(actual), brute_force_best_paths(rows, branches)
    )


def test_format_and_parse_round_trip_arbitrary_text_and_roles(spark):
    rng = Random(2)
    parts = ["<|im_end|>\n", "<|im_start|>", "<", "|", "\\", "<\\|", "\n", "$1", "é😀"]
    roles = ["user", "assistant", "assistant", "odd <|role\n+%", None]
    turns = [
        (rng.choice(roles), "".join(rng.choices(parts, k=n % 7))) for n in range(70)
    ]
    turns += [("assistant", "long " * 100_000), ("assistant", None)]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(turns)]
    rows += [
        (1, None, "user", "last"),
        (1, 90, "user", "b"),
        *[(1, 90, "user", "a")] * 2,
    ]
    turns += [("user", text) for text in ("a", "a", "b", "last")]
    turns = [(role or "", text or "") for role, text in turns]

    source = with_conflicting_columns(table(spark, SCHEMAS["conversations"], rows))
    formatted = format_reply_trees(turns_to_reply_trees(source))
    (row,) = formatted.withColumn("turns", parse_turns(col("formatted"))).collect()
    assert [tuple(turn) for turn in row.turns] == turns
    assert row.formatted.count(TURN_START) == len(turns)
    for start, length, byte_start, byte_length in row.loss_mask:
        span_bytes = row.formatted.encode()[byte_start : byte_start + byte_length]
        assert row.formatted[start : start + length] == span_bytes.decode()

    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert collect_sorted_rows(audit_conversations(formatted)) == [
        (1, 1, len(turns), digests[0], len(loss_text), digests[1], len(row.formatted))
    ]


def test_formats_highest_scoring_reply(spark):
    rows = [(1, 1, None, None, "user", "Hi")]
    rows += [(1, 2, 1, 0.2, "assistant", "What?"), (1, 3, 1, 0.9, "assistant", "Hello")]
    best = format_reply_trees(table(spark, MESSAGES_SCHEMA, rows)).first()
    assert best.formatted == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [tuple(span) for span in best.loss_mask] == [(52, 5, 52, 5)]


def test_handles_empty_input(spark):
    assert format_reply_trees(table(spark, MESSAGES_SCHEMA, [])).isEmpty()
