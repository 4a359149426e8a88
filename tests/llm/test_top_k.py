import numpy as np
import pytest

from dealwright.llm import top_k
from dealwright.llm.top_k import JoinSettings, quantize, top_k_inner_products
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import in_order, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_BLOCKS = JoinSettings(pivots=64, block_queries=8, block_rows=100)


def run_top_k(spark, queries, data, k, settings=SMALL_BLOCKS):
    dfs = (table(spark, rows, VECTOR_SCHEMA) for rows in (queries, data))
    return collect_sorted_rows(top_k_inner_products(*dfs, k, settings))


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(int.__mul__, query, vec)), vec_id)
            for vec_id, vec in data
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(neg_scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


def test_handles_ties_skew_and_unequal_dimensions(unshrunk):
    vectors = np.random.default_rng(9).integers(-3, 4, (400, 4)).tolist()
    data = list(
        enumerate(
            [*vectors, *[[2, 2, 1, 0]] * 200, [0, 0, 0, 0], [40], [], [1] * 6], -7
        )
    )
    queries = data[::15] + data[-4:]
    assert run_top_k(unshrunk, queries, data, 5) == brute_force_top_k(
        dict(queries).items(), data, 5
    )


def test_clustered_rows_are_routed_only_to_nearby_groups(spark, monkeypatch):
    rng = np.random.default_rng(10)
    centroids = 1000 * np.vstack([np.eye(4, dtype=int), -np.eye(4, dtype=int)])
    data = list(
        enumerate((centroids.repeat(100, 0) + rng.integers(-9, 9, (800, 4))).tolist())
    )
    routed_dfs = []
    original_with_groups = top_k._with_groups

    def with_groups_spy(*args):
        routed_dfs.append(original_with_groups(*args))
        return routed_dfs[0]

    monkeypatch.setattr(top_k, "_with_groups", with_groups_spy)
    assert run_top_k(spark, data[::13], data, 3) == brute_force_top_k(
        data[::13], data, 3
    )
    groups = in_order(routed_dfs[0], "groups", "vec_id")
    assert (
        max(map(len, groups)) <= 3
        and len({g for row_groups in groups for g in row_groups}) >= 8
    )


def test_handles_invalid_rows_duplicate_ids_and_large_values(spark):
    valid_rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 0]), (3, [-1, -1])]
    data = [
        *valid_rows,
        valid_rows[0],
        (3, [9, 9]),
        (None, [5, 5]),
        (4, None),
        (5, [1, None]),
    ]
    df = table(spark, [(*row, "own") for row in data], f"{VECTOR_SCHEMA}, score string")
    assert collect_sorted_rows(top_k_inner_products(df, df, 5)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


@pytest.mark.parametrize(("queries", "rows"), [(0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, queries, rows):
    assert run_top_k(spark, [(1, [1])] * queries, [(1, [1])] * rows, 5) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors = [[0.5, -0.001], [float("nan"), float("-inf"), None], None, [1e30]]
    df = table(spark, enumerate(vectors), "vec_id long, embedding array<float>")
    quantized = in_order(
        df.withColumn("vector", quantize("embedding")), "vector", "vec_id"
    )
    assert quantized == [[128, -1], [None] * 3, None, [2**63 - 1]]
