"""Test the scheduled job and its quality-gated build, from landed pages to published tables."""

import pytest

from dealwright.plans import scheduled
from dealwright.plans.loading import LoadFailedError, load_all
from dealwright.plans.quality import run_checks
from dealwright.sinks.run_log import RUN_LOG
from dealwright.sinks.warehouse import DestinationBusyError
from dealwright.streaming.marts import MODEL_ENTITIES
from tests.fetcher import TRUNCATED_BODY, page
from tests.helpers import collect_sorted_rows
from tests.small_account import (
    CLEAN_DEALS,
    CLEAN_POLL,
    CLEAN_STAGE_REPORT,
    INVALID_DEALS,
)


@pytest.fixture
def run(spark, fetcher, warehouse, namespaces):
    def run_job(full_refresh=False):
        paths = fetcher.landing.path, warehouse.folder.path
        try:
            return scheduled.run(
                spark,
                *paths,
                "test",
                full_refresh,
                entities=MODEL_ENTITIES,
                namespaces=namespaces,
            )
        finally:
            warehouse.refresh()

    return run_job


def non_passing_models(result):
    return {
        model.model: model.status for model in result.models if model.status != "passed"
    }


def test_failed_model_is_published_and_downstream_models_are_skipped(
    spark, run, fetcher, namespaces
):
    fetcher.land(**CLEAN_POLL)
    fetcher.land(leads=INVALID_DEALS)
    clean_result, failed_result = run()

    assert clean_result.succeeded and not failed_result.succeeded
    assert non_passing_models(failed_result) == {
        "fct_leads": "failed",
        "mart_leads_monthly": "skipped",
        "mart_leads_by_stage": "skipped",
    }
    assert spark.table(f"{namespaces.staging}.stg_leads").count() == 5
    assert spark.table(f"{namespaces.marts}.fct_leads").count() == 5
    assert (
        collect_sorted_rows(spark.table(f"{namespaces.marts}.mart_leads_by_stage"))
        == CLEAN_STAGE_REPORT
    )
    assert run() == []


def test_model_failure_does_not_affect_independent_models(run, fetcher):
    stage = {"id": 11, "name": "New", "pipeline_id": 1}
    pipelines_with_duplicate_stage = [
        {"id": 1, "_embedded": {"statuses": [stage, stage]}}
    ]
    fetcher.land(**CLEAN_POLL | {"pipelines": pipelines_with_duplicate_stage})
    assert non_passing_models(*run()) == {
        "stg_statuses": "failed",
        "dim_stages": "skipped",
        "mart_leads_by_stage": "skipped",
    }


def test_entity_is_retried_only_twice(run, fetcher, warehouse):
    fetcher.land_attempts(
        leads=[[TRUNCATED_BODY]] * 3 + [[page("leads", *CLEAN_DEALS)]]
    )
    (result,) = run()

    assert "attempt 3" in result.stopped_by and not result.models
    assert warehouse.read(RUN_LOG).filter("status = 'failed'").count() == 3
    assert run() == []


def test_run_interrupted_before_build_resumes_without_reloading(
    run, fetcher, warehouse, monkeypatch
):
    def failing_build(*args, **kwargs):
        raise ConnectionError("lost the cluster")

    fetcher.land(**CLEAN_POLL)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(scheduled, "build_models", failing_build)
        run()

    (result,) = run()
    assert result.succeeded
    assert warehouse.read(RUN_LOG).count() == len(MODEL_ENTITIES)
    assert (
        collect_sorted_rows(warehouse.read("mart_leads_by_stage")) == CLEAN_STAGE_REPORT
    )


def test_full_refresh_rebuilds_from_latest_poll_only(run, fetcher, warehouse):
    load_all(warehouse, fetcher.land(leads=INVALID_DEALS), MODEL_ENTITIES)
    fetcher.land(**CLEAN_POLL)
    (result,) = run(full_refresh=True)

    assert (result.poll_no, result.succeeded) == (2, True)
    assert (
        collect_sorted_rows(warehouse.read("mart_leads_by_stage")) == CLEAN_STAGE_REPORT
    )


def test_concurrent_run_is_rejected(run, warehouse):
    with warehouse.exclusive("another"), pytest.raises(DestinationBusyError):
        run()


def test_layout_error_preserves_loaded_entities_and_leaves_poll_pending(
    run, fetcher, warehouse
):
    lead_with_column_collision = {"id": 1, "updated_at": 1, "a": {"b": 1}, "a__b": 2}
    fetcher.land(**CLEAN_POLL | {"leads": [lead_with_column_collision]})
    with pytest.raises(LoadFailedError, match="^leads"):
        run()

    assert warehouse.read("users").count() == 3
    assert collect_sorted_rows(
        warehouse.read(RUN_LOG).filter("status = 'failed'"), "table_name"
    ) == [("leads",)]
    assert scheduled.is_due(warehouse, 1)
