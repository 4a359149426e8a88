"""Test the physical plan properties that determine whether the jobs scale."""

import pytest
from pyspark.sql.functions import lit

from dealwright import session
from dealwright.operators.incremental import latest_per_key
from dealwright.plans.batches import get_cursor
from dealwright.queries import changes, models, pages, quality, reports
from dealwright.session import materialize, create_scratch_dir
from dealwright.sinks import buckets
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.tables import read_table
from tests.helpers import get_physical_plan, collect_sorted_rows


@pytest.fixture
def data(sample_data):
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        changes.cursor_high_water,
        changes.lead_history,
        quality.dq_suite,
        quality.dq_count_preserved,
        quality.dq_stage_vs_events,
        reports.funnel_conversion,
        reports.message_reply_time,
        reports.monthly_series_filled,
        reports.neglected_leads,
        reports.task_backlog,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cross_join_python_udf_or_unbounded_broadcast(
    unshrunk, data, capsys, monkeypatch, query
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 0)
    plan = get_physical_plan(query(unshrunk, data), capsys)
    for operator in ("Cartesian", "NestedLoop", "Python", "Broadcast"):
        assert operator not in plan


def test_dq_suite_scans_leads_three_times(spark, data, capsys, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df, capsys))
        return materialize(df)

    for module in ("queries", "plans"):
        monkeypatch.setattr(f"dealwright.{module}.quality.materialize", materialize_spy)
    materialize_spy(quality.dq_suite(spark, data))
    assert "".join(plans).count("crm_leads.parquet") == 3


def test_stage_report_prunes_columns_and_pushes_down_deleted_filter(
    spark, data, capsys
):
    report_df = models.define_export_models(spark, data, "mart_leads_by_stage")[
        "mart_leads_by_stage"
    ]
    plan = get_physical_plan(report_df, capsys)
    columns = "responsible_user_id:bigint,status_id:bigint,pipeline_id:bigint,is_deleted:boolean"
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "EqualTo(is_deleted," in plan


@pytest.mark.parametrize("query", [pages.page_chain_gaps, pages.schema_drift_report])
def test_each_body_is_parsed_once(spark, data, capsys, query):
    assert get_physical_plan(query(spark, data), capsys).count("parseJson") == 1


def test_event_values_are_read_and_parsed_only_where_needed(spark, data, capsys):
    assert "value_after" not in get_physical_plan(
        reports.message_reply_time(spark, data), capsys
    )
    plan = get_physical_plan(quality.dq_stage_vs_events(spark, data), capsys)
    assert "value_before" not in plan and plan.count("parseJson") == 1


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, data, capsys):
    latest_df = latest_per_key(read_table(spark, data, "lead_changes"), ["id"], ["seq"])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df, capsys)


def test_cursor_filter_is_pushed_down_to_both_scans_and_skips_backfill(
    spark, warehouse, data, capsys
):
    leads_df = read_table(spark, data, "crm_leads")
    update_df = leads_df.limit(1).withColumn("updated_at", lit(2**31))
    dataset = (
        warehouse.dataset("leads", ["id"], "updated_at")
        .write(leads_df)
        .write(update_df)
    )
    accepted_df = get_cursor(dataset, "id").accepted(
        read_table(spark, data, "lead_changes")
    )

    plan = get_physical_plan(accepted_df, capsys)
    assert f"GreaterThanOrEqual(updated_at,{2**31})" in plan
    assert f"EqualTo(updated_at,{2**31})" in plan
    assert not any(dataset.parts[0].id in path for path in accepted_df.inputFiles())
    assert "Exchange hashpartitioning" not in get_physical_plan(dataset.read(), capsys)


@pytest.mark.parametrize(
    ("on_the_mark", "join"), [(2, "BroadcastHash"), (40_000, "SortMerge")]
)
def test_boundary_keys_of_large_table_are_broadcast_only_below_threshold(
    unshrunk, tmp_path, capsys, monkeypatch, on_the_mark, join
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 10_000)
    df = unshrunk.range(50_000).selectExpr(
        "id", f"if(id < {on_the_mark}, 9L, 1L) AS at"
    )
    dataset = Warehouse(unshrunk, str(tmp_path)).dataset("t", ["id"], "at").write(df)
    accepted_df = get_cursor(dataset, "id").accepted(df.withColumn("at", lit(9)))

    assert f"{join}Join" in get_physical_plan(accepted_df, capsys)
    assert accepted_df.count() == 50_000 - on_the_mark


def scan_shuffle_flags(node, is_shuffled=False):
    """Yield whether each bucketed scan under a physical plan node has an Exchange ancestor."""
    if node.nodeName().startswith("Scan") and node.relation().bucketSpec().isDefined():
        yield is_shuffled
    for i in range(node.children().size()):
        child = node.children().apply(i)
        yield from scan_shuffle_flags(
            child, is_shuffled or "Exchange" in node.nodeName()
        )


def test_scratch_tables_use_shared_checkpoint_dir(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert create_scratch_dir(new_session, "test").startswith(f"file:{tmp_path}/")
    assert all(
        str(tmp_path) in path for path in materialize(new_session.range(3)).inputFiles()
    )


def test_missing_table_has_no_cursor(spark, tmp_path):
    watermarks_df = changes.cursor_high_water(spark, str(tmp_path))
    assert (
        collect_sorted_rows(watermarks_df, "high_water", "boundary_ids")
        == [(None, 0)] * 5
    )
