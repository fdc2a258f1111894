from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    least,
    lit,
    spark_partition_id,
    struct,
)

from dueboard.operators.components import connected_components
from dueboard.operators.intervals import match_covering_intervals
from dueboard.operators.joins import join_summary
from dueboard.operators.ordered import top_n_per_group, rank_in_blocks, sum_in_range
from dueboard.operators.shaping import (
    union_by_name,
    conform_columns,
    merge_counts,
    project_by_position,
)
from dueboard.operators.totals import (
    with_report_order,
    with_grand_total,
    with_subtotals,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import dataframe_from_columns


def dataframe_from_tuples(spark, rows, *column_names):
    return dataframe_from_columns(spark, **dict(zip(column_names, zip(*rows))))


def test_project_by_position_ignores_column_names(spark):
    source_df = dataframe_from_columns(spark, key=[0], a=[1], b=[2], c=[3]).toDF(
        "key", "x.y", "same", "same"
    )
    projected_df = project_by_position(source_df, {"last": 2, "first": 0}, keep=["key"])
    assert projected_df.first().asDict() == {"key": 0, "last": 3, "first": 1}
    with pytest.raises(ValueError, match="Need 5 columns, found 4"):
        project_by_position(source_df, {"beyond": 4})


def test_conform_columns_adds_reorders_casts_and_drops(spark):
    source_df = dataframe_from_columns(spark, **{"extra": [1], "a.b": ["2"]})
    conformed_df = conform_columns(source_df, "absent date, `a.b` int")
    assert conformed_df.dtypes == [("absent", "date"), ("a.b", "int")]
    assert collect_sorted_rows(conformed_df) == [(None, 2)]


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = dataframe_from_columns(spark, a=[1], b=[2])
    second_df = dataframe_from_columns(spark, c=[3], a=[4])
    assert collect_sorted_rows(union_by_name([first_df, second_df, first_df])) == [
        (1, 2, None)
    ] * 2 + [(4, None, 3)]


def test_merge_counts_fills_missing_counts_with_zero(spark):
    count_dfs = [
        dataframe_from_columns(spark, key=["a", "b"], x=[1, 2]),
        dataframe_from_columns(spark, key=["b", "c"], y=[3, 4]),
        dataframe_from_columns(spark, key=["c"], z=[5]),
    ]
    expected = [("a", 1, 0, 0), ("b", 2, 3, 0), ("c", 0, 4, 5)]
    assert collect_sorted_rows(merge_counts(count_dfs, ["key"])) == expected


def test_report_order_sorts_by_group_name_not_subtotal_label(spark):
    counts_df = dataframe_from_columns(
        spark, g=["A", "A (2)", "A"], d=["y", "x", "x"], total=[1, 5, 1]
    )
    assert collect_sorted_rows(
        with_report_order(with_subtotals(counts_df, "g", "d"), "g", "d")
    ) == [
        (1, "detail", "A", "x", 1),
        (2, "detail", "A", "y", 1),
        (3, "subtotal", "A - Вкупно", "", 2),
        (4, "detail", "A (2)", "x", 5),
        (5, "subtotal", "A (2) - Вкупно", "", 5),
        (6, "grand", "ВКУПНО", "", 7),
    ]


def test_report_order_sorts_by_descending_total_within_group(spark):
    counts = [("Б", "x", 1), ("Б", "z", 4), ("Ј", "x", 1), ("Б", "y", 4)]
    ordered_df = with_report_order(
        dataframe_from_tuples(spark, counts, "g", "d", "total"), "g", "d"
    )
    assert [g + d for _, g, d, _ in collect_sorted_rows(ordered_df)] == [
        "Јx",
        "Бy",
        "Бz",
        "Бx",
    ]


def test_empty_input_produces_grand_total_row(spark):
    empty_df = dataframe_from_tuples(spark, [("A", "x", 1)], "g", "d", "total").limit(0)
    assert collect_sorted_rows(with_subtotals(empty_df, "g", "d")) == [
        ("grand", "ВКУПНО", "", 0)
    ]
    assert collect_sorted_rows(with_grand_total(empty_df.drop("g"), "d")) == [
        ("grand", "ВКУПНО", 0)
    ]


def test_grand_total_excludes_null_labels_but_keeps_their_report(spark):
    counts_df = dataframe_from_tuples(
        spark, [(1, "x", 2), (1, None, 9), (2, None, 9)], "report", "d", "total"
    )
    totals_df = with_grand_total(counts_df, "d", by=["report"])
    expected = [
        (1, "detail", "x", 2),
        (1, "grand", "ВКУПНО", 2),
        (2, "grand", "ВКУПНО", 0),
    ]
    assert collect_sorted_rows(totals_df) == expected


def test_top_n_per_group(spark):
    df = dataframe_from_columns(spark, key=[1, 1, 1, 2], value=[5, 7, 6, 1])
    assert collect_sorted_rows(top_n_per_group(df, ["key"], [desc("value")], 2)) == [
        (1, 6),
        (1, 7),
        (2, 1),
    ]


def test_join_summary_splits_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(200_000, numPartitions=10).withColumn(
        "key", least("id", lit(20_000))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    partition_ids = joined_df.withColumn("task", spark_partition_id()).toPandas()[
        "task"
    ]
    assert len(partition_ids) == 200_000
    assert partition_ids.value_counts().max() < 50_000


def test_sum_in_range_matches_brute_force(spark):
    rng = Random(1)
    points = [(at, rng.randrange(5)) for at in rng.sample(range(80), 40)]
    range_sum = sum_in_range("weight", Window.orderBy("at"), -7, -1)
    expected = [
        (at, sum(w for other, w in points if at - 7 <= other < at)) for at, _ in points
    ]
    actual_df = dataframe_from_tuples(spark, points, "at", "weight").select(
        "at", range_sum
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_rank_in_blocks_matches_brute_force(spark):
    rng = Random(2)
    rows = sorted((rng.randrange(2), rng.randrange(4), n) for n in range(-50, 150))
    expected = [
        (*row, rank)
        for _, group in groupby(rows, key=lambda row: row[0])
        for rank, row in enumerate(group, start=1)
    ]
    block = struct("due", floor(col("n") / 16))
    df = dataframe_from_tuples(spark, rows, "key", "due", "n").repartition(5)
    assert (
        collect_sorted_rows(rank_in_blocks(df, ["key"], ["due", "n"], block, "rank"))
        == expected
    )


def test_covering_intervals_match_brute_force(spark):
    rng = Random(3)
    points = [
        (key, at) for key in range(40) for at in rng.sample(range(70), key * 3 // 2)
    ]
    intervals = [
        (rng.randrange(42), *sorted(rng.choices(range(70), k=2)), preference)
        for preference in range(300)
    ]
    expected = [
        (key, at, len(matches), min(matches))
        for key, at in points
        if (
            matches := [
                p for k, start, end, p in intervals if k == key and start <= at <= end
            ]
        )
    ]
    actual_df = match_covering_intervals(
        dataframe_from_tuples(spark, points, "key", "at"),
        dataframe_from_tuples(spark, intervals, "key", "start", "end", "preference"),
        ["key"],
        floor(col("at") / 8),
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_connected_components_match_brute_force(spark):
    rng = Random(4)
    chain = rng.sample(range(300), 300)
    graphs = {
        "shuffled chain": list(zip(chain, chain[1:])),
        "rising chain": [(node, node + 1) for node in range(200)],
        "hub": [(999, node) for node in range(100)] + [(5, 5)],
        "sparse": [(rng.randrange(200), rng.randrange(200)) for _ in range(110)],
    }
    expected = []
    for name, edges in graphs.items():
        components = {node: {node} for edge in edges for node in edge}
        for node, neighbor in edges:
            merged = components[node] | components[neighbor]
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(members))
            for node, members in components.items()
            if node != min(members)
        ]

    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    actual_df = connected_components(
        dataframe_from_tuples(spark, rows, "graph", "node", "other"), ["graph"]
    )
    assert collect_sorted_rows(actual_df, "graph", "node", "component") == sorted(
        expected
    )
