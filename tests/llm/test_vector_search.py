import numpy as np
from pyspark.sql.functions import col

from dueboard.llm.ball_tree import NO_SCORE, TopK
from dueboard.llm.vector_search import quantise, top_inner_products
from tests.llm.support import table, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows


def make_vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id bigint, vector array<bigint>", rows)
    )


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scored = (
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def test_sharded_search_matches_brute_force(spark):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-2, 3, (600, 3)).tolist(), start=-100
        )
    )
    rows += [
        (1000, []),
        (1010, [1]),
        (1020, [0, 0, 0, 2**30 + 1]),
        (1030, [1, 1, 1, 2**30 + 3]),
    ]
    rows.append((0, [2, -2, 2, 0]))
    invalid_rows = [
        (None, [9, 9, 9]),
        (2000, None),
        (2010, [9, None]),
        (2020, [2**31]),
        rows[0],
    ]
    df = make_vectors(spark, rows + invalid_rows)
    result_df = top_inner_products(
        df, df.filter("vec_id % 10 = 0"), k=4, task_components=200
    )
    queries = [row for row in rows if row[0] % 10 == 0]
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_top_k(rows, queries, 4)
    )


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    df = make_vectors(spark, [(1, [1, 2]), (2, [-3, 0])])
    empty_df = make_vectors(spark, [])
    assert collect_sorted_rows(top_inner_products(df, df, k=5)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert top_inner_products(empty_df, df, k=5).isEmpty()
    assert top_inner_products(df, empty_df, k=5).isEmpty()


def test_ball_tree_prunes_clusters_and_prunes_more_with_score_lower_bound():
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, (32, 8))
    points = centres[np.arange(16_384) % 32] + rng.integers(-20, 20, (16_384, 8))
    ids, queries = np.arange(len(points)), points[:50]
    exact_scores = -np.sort(-(queries @ points.T))[:, :5]

    def run_search(lower_bounds):
        top_k = TopK(np.full(50, -1), queries, lower_bounds, k=5)
        top_k.search(ids, points)
        return top_k

    baseline = run_search(np.full(50, NO_SCORE))
    assert (baseline.scores == exact_scores).all()
    assert baseline.scored < 0.3 * len(queries) * len(points)
    assert run_search(2 * exact_scores[:, -1]).scored < baseline.scored / 2


def test_quantise_scales_values_and_nulls_invalid_ones(spark):
    values = [0.5, -0.001, 0.999, float("nan"), float("-inf"), 3e38, None]
    embedding_df = table(spark, "x array<float>", [(values,)])
    assert embedding_df.select(quantise(col("x"), 256)).first()[0] == [
        128,
        -1,
        255,
        *[None] * 4,
    ]
