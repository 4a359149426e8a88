"""Compare the distributed operators with plain Python, using hot keys and many partitions."""

import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from dealwright.operators.absorption import compute_absorption_probabilities
from dealwright.operators.components import connected_components_by_key
from dealwright.operators.median import BAND_WIDTH, exact_medians
from dealwright.operators.ordered import forward_fill, with_lag
from dealwright.operators.salted import salted_join, with_group_aggregate
from dealwright.operators.sketches import find_heavy_hitters
from dealwright.session import create_local_df
from tests.helpers import get_physical_plan, collect_sorted_rows


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def timeline():
    """Return (key, time, value) rows skewed to key 0, whose null runs span whole partitions."""
    rng, rows = random.Random(1), []
    for ts in range(900):
        key = 0 if rng.random() < 0.7 else rng.choice([None, *range(1, 40)])
        rows.append((key, ts, ts if rng.random() < (0.3 if key else 0.005) else None))
    return rows


@pytest.mark.parametrize("backwards", [False, True])
def test_lag_and_forward_fill_cross_partition_boundaries(unshrunk, timeline, backwards):
    df = create_local_df(unshrunk, timeline, "key int, at int, value int").repartition(
        5
    )
    order_by = [desc("at")] if backwards else ["at"]

    expected_lag = {}
    expected_fill = {}
    last_ts = {}
    last_non_null = {}
    for key, ts, value in timeline[:: -1 if backwards else 1]:
        expected_lag[ts], last_ts[key] = last_ts.get(key), ts
        expected_fill[ts] = last_non_null[key] = (
            last_non_null.get(key) if value is None else value
        )

    lagged_df = with_lag(df, "key", order_by, "at", "before")
    assert dict(collect_sorted_rows(lagged_df, "at", "before")) == expected_lag
    assert (
        dict(
            collect_sorted_rows(
                forward_fill(df, "key", order_by, "value"), "at", "value"
            )
        )
        == expected_fill
    )


@pytest.mark.parametrize("size", [0, 1, 3, 200])
def test_lag_and_forward_fill_handle_empty_and_all_null_partitions(unshrunk, size):
    unshrunk.conf.set("spark.sql.shuffle.partitions", "17")
    df = unshrunk.range(size).selectExpr(
        "0 AS key", "id AS at", "if(id = 0, 7, NULL) AS value"
    )
    filled_df = forward_fill(df, "key", ["at"], "value")
    assert collect_sorted_rows(filled_df) == [(0, ts, 7) for ts in range(size)]
    lagged_df = with_lag(df, "key", ["at"], "value", "before")
    assert collect_sorted_rows(lagged_df, "at", "before") == [
        (ts, 7 if ts == 1 else None) for ts in range(size)
    ]


def test_lag_and_forward_fill_each_shuffle_twice(unshrunk, capsys):
    df = unshrunk.range(100).selectExpr(
        "id % 3 AS key", "id AS at", "nullif(id, 5) AS value"
    )
    lagged_df = with_lag(df, "key", ["at"], "value", "before")
    for result_df in (lagged_df, forward_fill(df, "key", ["at"], "value")):
        assert (
            len(re.findall(r"\(\d+\) Exchange", get_physical_plan(result_df, capsys)))
            == 2
        )


def test_hot_key_is_spread_across_partitions(unshrunk):
    unshrunk.conf.set("spark.sql.shuffle.partitions", "32")
    df = unshrunk.range(20_000).selectExpr(
        "least(id, 0) AS key", "id AS at", "id AS value"
    )
    assert (
        largest_partition_share(with_lag(df, "key", ["at"], "value", "before")) < 0.08
    )
    assert largest_partition_share(forward_fill(df, "key", ["at"], "value")) < 0.08
    assert (
        largest_partition_share(
            with_group_aggregate(df, "key", "at", F.max("at").alias("last"))
        )
        < 0.08
    )
    assert (
        largest_partition_share(
            salted_join(df, unshrunk.range(5).toDF("key"), "key", "at")
        )
        < 0.08
    )


def test_medians_are_exact(unshrunk):
    rng = random.Random(3)
    groups = {
        "one": [5],
        "middle two in different bands": [1, 10 * BAND_WIDTH],
        "all equal": [BAND_WIDTH] * 6,
        "negative": [-BAND_WIDTH - 1, -1, 0, 3],
        **{
            f"random {size}": [
                rng.choice([0, rng.randrange(10**5)]) for _ in range(size)
            ]
            for size in (2, 3, 50, 51, 400)
        },
    }
    counts = [
        (name, *pair)
        for name, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram_df = create_local_df(
        unshrunk, counts, "name string, seconds bigint, times bigint"
    )
    medians = dict(
        collect_sorted_rows(exact_medians(histogram_df, ["name"], "seconds", "times"))
    )
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_connected_components_handle_long_chains_and_hot_keys(unshrunk):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    pairs = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    pairs += [(node, "placeholder") for node in range(1000, 1300)]
    pairs += [
        (rng.randrange(1290, 1500), f"key {rng.randrange(200)}") for _ in range(260)
    ]

    roots, nodes_by_key = {node: node for node, _ in pairs}, defaultdict(list)
    for node, key in pairs:
        nodes_by_key[key].append(node)
    for nodes in nodes_by_key.values():
        to_merge = {roots[node] for node in nodes}
        roots = {
            node: min(to_merge) if root in to_merge else root
            for node, root in roots.items()
        }

    components_df = connected_components_by_key(
        create_local_df(unshrunk, pairs, "node bigint, key string")
    )
    assert collect_sorted_rows(components_df, "node", "root") == sorted(
        p for p in roots.items() if p[0] != p[1]
    )


def test_absorption_probabilities_with_slowly_converging_cycle(spark):
    states = [(name, name == "won") for name in ("a", "b", "won", "lost")]
    edges = [("a", "b", 100), ("b", "a", 100), ("a", "lost", 1), ("b", "won", 1)]
    result_df = compute_absorption_probabilities(
        create_local_df(spark, states, "state string, is_goal boolean"),
        create_local_df(spark, edges, "source string, target string, weight bigint"),
    )
    expected = {"a": 100 / 201, "b": 101 / 201, "won": 1, "lost": 0}
    assert dict(collect_sorted_rows(result_df, "state", "chance")) == pytest.approx(
        expected, abs=1e-11
    )


def test_absorption_probabilities_with_self_loops_closed_cycles_and_sinks(spark):
    weights = {
        "a": {"a": 10**9, "b": 1, "won": 500, "lost": 499},
        "b": {"a": 1, "trap": 98, "won": 1},
        "trap": {"other trap": 1},
        "other trap": {"trap": 1},
        "idle": {"idle": 1},
    }
    edges = [
        (source, *edge)
        for source, outgoing in weights.items()
        for edge in outgoing.items()
    ]
    states = sorted({state for edge in edges for state in edge[:2]})
    result_df = compute_absorption_probabilities(
        create_local_df(
            spark, [(s, s == "won") for s in states], "state string, is_goal boolean"
        ),
        create_local_df(spark, edges, "source string, target string, weight bigint"),
    )
    prob_a = (0.5 + 0.001 * 0.01) / (1 - 0.001 * 0.01)
    expected = dict.fromkeys(states, 0) | {
        "won": 1,
        "a": prob_a,
        "b": 0.01 * prob_a + 0.01,
    }
    assert dict(collect_sorted_rows(result_df, "state", "chance")) == pytest.approx(
        expected, abs=1e-9
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 60 = 1 THEN -2 WHEN id % 300 = 2 THEN -3"
    df = spark.range(300_000, numPartitions=12).selectExpr(
        f"{key_expr} ELSE id END AS key"
    )
    estimates = dict(collect_sorted_rows(find_heavy_hitters(df, ["key"], share=0.01)))
    assert estimates.keys() == {-1, -2}
    assert 100_000 <= estimates[-1] < 100_750 and 5_000 <= estimates[-2] < 5_750
