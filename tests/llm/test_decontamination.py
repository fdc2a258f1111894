import re
from random import Random

import pytest

from dueboard.llm.decontamination import (
    ContainmentRules,
    drop_contaminated,
    find_contamination,
)
from dueboard.llm.frames import BROADCAST_ROWS_SETTING
from tests.llm.support import (
    as_text,
    assert_keeps_columns,
    make_documents,
    replace_words,
    reference_shingles,
    prose,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingle_sets(rows):
    distinct_rows = {(row_id, as_text(text)) for row_id, text in rows}
    return [
        (i, reference_shingles(re.findall(r"\w+", (t or "").lower()), 5))
        for i, t in distinct_rows
    ]


@pytest.mark.parametrize(("min_percent", "broadcast_rows"), [(80, 10_000), (40, 0)])
def test_contamination_matches_brute_force(
    spark, configure, min_percent, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    rng = Random(1)
    boilerplate = "which of the following is true".split()
    items = [
        (n, prose(n, size))
        for n, size in enumerate([2, 5, 6, 9, 14, 20, 21, 37, 54, 300])
    ]
    items += [(10 + n, boilerplate + prose(10 + n, 12)) for n in range(3)]
    docs = [
        (0, prose("long", 50_000) + items[4][1]),
        (1, items[0][1]),
        (2, boilerplate),
        (3, None),
    ]
    for _, words in items:
        edited = replace_words(words, rng.randrange(len(words)))
        uppercased = [f"{word.upper()}," for word in words]
        for variant in (
            words,
            edited,
            uppercased,
            words[:-2],
            words[:-3],
            words[: len(words) // 2],
        ):
            docs.append((len(docs), prose(-len(docs), 30) + variant + prose("end", 8)))
    docs += [(None, items[5][1]), (3, ""), (3, items[6][1]), docs[-6]]
    items += [(None, items[5][1]), (20, None), (21, "?!"), items[4]]

    expected = [
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in shingle_sets(docs)
        for item_id, item in shingle_sets(items)
        if item and 100 * len(item & doc) >= min_percent * len(item)
    ]
    rules = ContainmentRules(min_percent=min_percent)
    actual = find_contamination(
        make_documents(spark, docs), make_benchmark(spark, items), rules
    )
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_drops_only_contaminated_rows(spark):
    item = prose(1, 20)
    clean_rows = [(1, "clean"), (1, "clean"), (2, None), (None, "")]
    docs = make_documents(spark, [*clean_rows, (1, item), (None, prose(2, 9) + item)])
    decontaminated = drop_contaminated(docs, make_benchmark(spark, [(0, item)]))
    assert collect_sorted_rows(decontaminated, "doc_id", "text") == clean_rows
    assert_keeps_columns(decontaminated, docs)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a")]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
