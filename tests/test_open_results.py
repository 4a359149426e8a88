"""Test exact columns, error bounds and holdout accuracy of queries with no full SQL equivalent."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from dealwright.queries import (
    changes,
    changes_sql,
    learning,
    learning_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from dealwright.reports import activity
from dealwright.sources.tables import SCHEMAS, read_table
from tests.awkward_exports import write_edge_case_exports, write_export
from tests.helpers import query_duckdb, assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data(request, spark, sample_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    data_dir: Path = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        write_edge_case_exports(data_dir, seed=2)
    else:
        for table in SCHEMAS:
            write_export(data_dir, table, [])
    return str(data_dir)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_lineage_assigns_parent_row_ids_and_load_ids(spark, data):
    lineage_df = changes.stamp_lineage(spark, data)
    assert_matches_sql(lineage_df, data, changes_sql.CHANGE_AND_TAG_ROWS)
    rows = lineage_df.collect()
    root_ids = {row.seq: row.row_id for row in rows if row.table_name == "leads"}
    assert len({row.row_id for row in rows if row.row_id}) == len(rows)
    assert all(
        r.parent_row_id == (None if r.list_idx is None else root_ids[r.seq])
        for r in rows
    )
    pairs = {(row.poll_no, row.load_id) for row in rows}
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({load_id for _, load_id in pairs if load_id})
    )


def test_win_probability_matches_markov_chain_limit(spark, data):
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(reports.stage_win_probability(spark, data))
    }
    edges = [
        r for r in query_duckdb(data, reports_sql.STAGE_TRANSITIONS).fetchall() if r[0]
    ]
    stages = sorted({stage for edge in edges for stage in (edge[:2], edge[2:4])})

    transitions = np.zeros((len(stages), len(stages)))
    for edge in edges:
        if edge[1] not in (142, 143):
            transitions[stages.index(edge[:2]), stages.index(edge[2:4])] = edge[-1]
    transitions += np.diag(transitions.sum(axis=1) == 0)
    limit = np.linalg.matrix_power(
        transitions / transitions.sum(axis=1, keepdims=True), 2**14
    )
    expected = limit @ np.array([status == 142 for _, status in stages], dtype=float)
    assert actual == pytest.approx(dict(zip(stages, expected)), abs=1e-9)


def test_active_lead_estimates_are_within_tolerance(spark, data):
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(reports.approx_active_leads(spark, data))
    }
    exact = {
        r[:2]: r[2]
        for r in query_duckdb(data, reports_sql.EXACT_ACTIVE_LEADS).fetchall()
    }
    assert estimates == pytest.approx(exact, rel=0.05)

    events_df = read_table(spark, data, "crm_events")
    from_duplicates_df = activity.active_leads(
        events_df.union(events_df).repartition(3)
    )
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(from_duplicates_df)
    } == estimates


def test_sales_cycle_quantiles_are_within_rank_error_bound(spark, data):
    cycles = {
        r[:2]: r[2]
        for r in query_duckdb(data, reports_sql.SORTED_SALES_CYCLES).fetchall()
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_sales_cycle(spark, data))
    }
    assert estimates.keys() == cycles.keys()
    for group, (count, *quantiles) in estimates.items():
        assert count == len(cycles[group])
        for fraction, value in zip((0.5, 0.9), quantiles):
            ranks = [
                rank for rank, cycle in enumerate(cycles[group], 1) if cycle == value
            ]
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_busiest_entities_include_all_heavy_hitters(spark, data):
    exact = {
        r[:2]: r[2] for r in query_duckdb(data, quality_sql.ROWS_PER_RECORD).fetchall()
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(quality.approx_busiest_entities(spark, data))
    }
    total = sum(exact.values())
    assert {
        key for key, row_count in exact.items() if row_count > 0.001 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert 0.00075 * total <= exact[key] <= estimate <= exact[key] + 0.00025 * total


def test_column_profile_has_exact_counts_and_approximate_cardinality(spark, data):
    profile = collect_sorted_rows(quality.approx_column_profile(spark, data))
    assert len({row[:2] for row in profile}) == len(profile) == 43
    for table, column, rows, nulls, distinct in profile:
        aggregates = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        (exact,) = query_duckdb(data, f"SELECT {aggregates} FROM {table}").fetchall()
        assert (rows, nulls, distinct) == (
            *exact[:2],
            pytest.approx(exact[2], rel=0.05),
        )


def test_lead_scores_beat_source_baseline_on_holdout(spark, data):
    scores_df = learning.lead_win_scoring(spark, data)
    baseline_sql = learning_sql.SOURCE_WIN_RATES
    assert_matches_sql(scores_df, data, f"SELECT lead_id, split FROM ({baseline_sql})")
    scores_pdf = scores_df.toPandas().merge(query_duckdb(data, baseline_sql).df())
    assert scores_pdf.win_probability.between(0, 1).all()
    if data.endswith("sf0.1"):
        holdout_pdf = scores_pdf[scores_pdf.split == "test"]
        labels = holdout_pdf.won.astype(bool)
        baseline_auc = max(0.62, roc_auc(holdout_pdf.score, labels))
        assert roc_auc(holdout_pdf.win_probability, labels) > baseline_auc + 0.02


def test_forecast_beats_mean_baseline_on_holdout(spark, data):
    forecast_df = learning.lead_volume_forecast(spark, data)
    baseline_sql = learning_sql.BASELINE_MEAN_FORECAST
    assert_matches_sql(
        forecast_df, data, f"SELECT * EXCLUDE (forecast_count) FROM ({baseline_sql})"
    )
    forecasts = forecast_df.toPandas(), query_duckdb(data, baseline_sql).df()
    assert forecasts[0].forecast_count.between(0, 10**6).all()
    if data.endswith("sf0.1"):
        model_error, baseline_error = (
            (pdf.forecast_count - pdf.actual_count).abs().sum() for pdf in forecasts
        )
        assert model_error < 0.8 * baseline_error


def test_company_clustering_converges(spark, data):
    segments_df = learning.company_segments(spark, data)
    assert_matches_sql(segments_df, data, learning_sql.COMPANY_COUNTS)
    companies_pdf = segments_df.toPandas()
    assert companies_pdf.segment.between(0, 4).all()
    if data.endswith("sf0.1"):
        features = np.log1p(companies_pdf[["lead_count", "won_count", "contact_count"]])
        centroids = features.groupby(companies_pdf.segment).mean().to_numpy()
        distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assert len(centroids) == 5 and (np.diff(centroids.sum(axis=1)) > 0).all()
        assert (distances.argmin(axis=1) == companies_pdf.segment).all()
        assert (
            distances.min(axis=1).sum()
            < 0.4 * ((features - features.mean()) ** 2).sum().sum()
        )
