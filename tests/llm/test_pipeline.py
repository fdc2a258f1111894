"""End-to-end pipeline tests. The corpus, including its insults and addresses, is synthetic."""

from random import Random

import pytest

import corpus_pipeline
from dueboard.llm.tables import SCHEMAS
from dueboard.session import materialize
from tests.llm.support import (
    as_text,
    replace_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tokenizer_file")


def write_data_folder(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        table(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_applies_and_preserves_other_rows_and_schema(spark, tmp_path):
    vocabulary = prose("words", 300)
    item = prose("item", 20)
    texts = {n: Random(n).choices(vocabulary, k=120) for n in range(200)}
    toxic_ids = set(range(0, 200, 5))
    texts |= {n: [*texts[n], "zorblat", "wumpus", "zorblat"] for n in toxic_ids}
    texts |= {
        201: texts[1],
        202: replace_words(texts[1], 60),
        203: prose(203, 90) + item,
    }
    texts |= {204: "Mail jo@example.com", 205: None, 206: ""}
    texts |= {207: prose(207, 30_000), None: "no id"}
    rows = [(n, as_text(words), None, None, None) for n, words in texts.items()]
    labels = [(n, None, int(n in toxic_ids)) for n in range(100)] + [(None, None, None)]
    data_dir = write_data_folder(
        spark, tmp_path, labels=labels, benchmark=[(1, as_text(item))]
    )
    docs = with_conflicting_columns(
        table(spark, SCHEMAS["documents"], [*rows, rows[2]])
    )

    remaining_ids, dtypes = set(texts), docs.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [toxic_ids, {201, 202}, {203}, set()], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir), name),
            remaining_ids - dropped_ids,
        )
        assert (
            {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")},
            docs.dtypes,
        ) == (remaining_ids, dtypes)
    ((text, n_chars),) = collect_sorted_rows(
        docs.filter("doc_id = 204"), "text", "n_chars"
    )
    assert "example" not in text and n_chars == len(text) == len(texts[204])
    first_pieces = collect_sorted_rows(
        pack(spark, docs, data_dir).filter("piece = 0"), "doc_id"
    )
    assert (
        len(first_pieces) == len(remaining_ids)
        and {doc_id for (doc_id,) in first_pieces} == remaining_ids
    )


def test_handles_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(spark, tmp_path)).isEmpty()
