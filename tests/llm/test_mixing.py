import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dealwright.llm import queries
from dealwright.llm.mixing import (
    MixSettings,
    cycling_weights,
    mix_report,
    mix_sources,
    named_weights,
    compute_source_targets,
    split_quotas,
)
from dealwright.llm.tables import read_corpus
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import table

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SETTINGS = MixSettings(budget=1.5, max_epochs=2, block_words=16, shard_words=2000)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        s: budget * weight / sum(weights.values()) for s, weight in weights.items()
    }


def assert_meets_targets(report, rows):
    source_by_doc_id = {doc_id: source for doc_id, source, _ in rows}
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    for row in report:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    assert Counter(row.doc_id for row in report) == Counter(row[0] for row in rows)
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (r.source_size, r.target) == pytest.approx((sizes[source], target))
            for r in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    sources = rng.choices(["a", "B", "hot", "é", "", None], [1, 2, 9, 1, 1, 3], k=900)
    regular_rows = [
        (i, source, "word " * rng.randint(1, 20)) for i, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "a", "no id"),
        (900, "empty", None),
        (901, "a", " "),
        *[(902, "a", "twice")] * 2,
    ]
    return [*regular_rows, *edge_cases]


def test_sources_meet_targets_regardless_of_partitioning(unshrunk, rows):
    docs_df = table(unshrunk, rows, DOCUMENT_SCHEMA)
    weights = cycling_weights(5, 2, 1)
    report_df = mix_report(docs_df, weights, SETTINGS)
    assert_meets_targets(report_df.collect(), rows)
    assert collect_sorted_rows(
        mix_report(docs_df.repartition(7), weights, SETTINGS)
    ) == collect_sorted_rows(report_df)


def test_mix_matches_report_and_shards_are_balanced_and_shuffled(spark, rows):
    docs_df = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"size": lit("own"), "shard": lit(-1)}
    )
    weights = cycling_weights(5, 2, 1)
    mixed_rows = mix_sources(docs_df, weights, SETTINGS, shard_column="shard").collect()
    report = mix_report(docs_df, weights, SETTINGS).collect()
    expected_counts = Counter(
        (row.doc_id, shard) for row in report for shard in row.shards
    )
    assert Counter((row.doc_id, row.shard) for row in mixed_rows) == expected_counts
    assert {row[:4] for row in mixed_rows} <= {(*row, "own") for row in rows}
    hot_fraction = np.mean([row.source == "hot" for row in mixed_rows])
    for shard in range(max(row.shard for row in mixed_rows) + 1):
        shard_rows = [row for row in mixed_rows if row.shard == shard and row.doc_id]
        assert np.mean([row.source == "hot" for row in shard_rows]) == pytest.approx(
            hot_fraction, abs=0.15
        )
        assert [row.doc_id for row in shard_rows] != sorted(
            row.doc_id for row in shard_rows
        )


def test_quota_splits_are_exact_and_consistent_across_tasks():
    quotas = np.array([700, 0, 3, 297])
    single_task = list(split_quotas(quotas, 7, range(7), seed=1))
    multi_task = [
        leaf
        for i in range(7)
        for leaf in split_quotas(quotas, 7, range(i, i + 1), seed=1)
    ]
    offsets, counts = (
        np.array([leaf[field] for leaf in single_task]) for field in (1, 2)
    )
    assert np.array_equal(counts, [leaf[2] for leaf in multi_task])
    assert np.array_equal(offsets + counts, np.cumsum(counts, axis=0))
    assert np.array_equal(counts.sum(axis=0), quotas) and {*counts.sum(axis=1)} == {
        142,
        143,
    }


def test_shard_counts_are_hypergeometric():
    leaves = (
        next(split_quotas(np.array([30, 70]), 5, range(3, 4), seed))
        for seed in range(2000)
    )
    samples = [counts[0] for _, _, counts in leaves]
    assert np.mean(samples) == pytest.approx(20 * 0.3, rel=0.03)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_source_without_weight_has_zero_target(spark):
    sizes_df = table(
        spark, [("a", 10), ("b", 100), (None, 50)], "source string, source_size long"
    )
    targets_df = compute_source_targets(
        sizes_df, named_weights({"a": 9, "b": 1}), replace(SETTINGS, budget=1)
    )
    assert collect_sorted_rows(targets_df, "source", "target") == [
        ("a", 20),
        ("b", 140),
        (None, 0),
    ]


@pytest.mark.parametrize(
    ("texts", "taken"),
    [([], []), ([None, ""], [0, 0]), (["word " * 500_000], [500_000])],
)
def test_handles_empty_input_and_very_long_text(spark, texts, taken):
    docs_df = table(
        spark, [(i, "a", text) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    assert [
        row.taken for row in mix_report(docs_df, cycling_weights(1)).collect()
    ] == taken


def test_query_meets_targets_on_sample_corpus(spark, small_corpus):
    sample_rows = collect_sorted_rows(
        read_corpus(spark, small_corpus), "doc_id", "source", "text"
    )
    assert_meets_targets(queries.source_mix(spark, small_corpus).collect(), sample_rows)
