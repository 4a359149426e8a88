"""Replay exports through the streaming jobs, restarting them between polls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealwright.functions.times import SECONDS_PER_DAY
from dealwright.queries import scratch
from dealwright.queries.changes import MERGED_LEAD_COLUMNS
from dealwright.session import create_local_df, create_scratch_dir
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.tables import read_table, read_tables
from dealwright.streaming import events as event_stream
from dealwright.streaming import leads as lead_stream
from dealwright.streaming.marts import watch_landing
from dealwright.streaming.runner import replay_archive

GRACE_SECONDS = 7 * SECONDS_PER_DAY

_EVENT_COLUMNS = ["id", "type", "entity_type", "entity_id", "created_at", "poll_no"]
_MONTHLY_REPORT_SCHEMA = (
    "created_month timestamp, lead_count bigint, cumulative_count bigint"
)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all changes as a stream and return the latest version of each lead."""
    leads, changes = read_tables(spark, data_dir, "crm_leads", "lead_changes")
    warehouse = scratch.new_warehouse(spark)
    lead_stream.store_leads(warehouse, leads)
    _stream_changes(warehouse, changes)
    return warehouse.read(lead_stream.LEADS_TABLE).select(*MERGED_LEAD_COLUMNS)


def stream_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted lead counts by manager and stage, maintained from the change stream."""
    leads, changes = read_tables(spark, data_dir, "crm_leads", "lead_changes")
    lead_columns = [
        "id",
        "updated_at",
        "responsible_user_id",
        "pipeline_id",
        "status_id",
        "is_deleted",
    ]
    warehouse = scratch.new_warehouse(spark)
    lead_stream.store_leads(warehouse, leads.select(*lead_columns))
    lead_stream.count_stages(warehouse)
    _stream_changes(warehouse, changes.select(*lead_columns, "seq", "poll_no"))
    return warehouse.read(lead_stream.STAGE_COUNTS_TABLE)


def stream_append_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed events with duplicates and late arrivals dropped."""
    warehouse = _stream_events(read_table(spark, data_dir, "crm_events"))
    return warehouse.read(event_stream.EVENTS_TABLE).select(*_EVENT_COLUMNS)


def stream_append_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed events by ID and event time, accepting those less than a week late."""
    events = read_table(spark, data_dir, "crm_events")
    output_dir = create_scratch_dir(spark, "events")
    replay_archive(
        events,
        lambda stream, checkpoint: event_stream.append_with_grace_period(
            stream, output_dir, checkpoint, GRACE_SECONDS
        ),
    )
    return spark.read.schema(events.schema).parquet(output_dir).select(*_EVENT_COLUMNS)


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events by type in 15-minute windows."""
    return _stream_summary(spark, data_dir, event_stream.ACTIVITY_WINDOWS, "type")


def stream_manager_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed events by manager."""
    return _stream_summary(spark, data_dir, event_stream.MANAGER_SESSIONS, "created_by")


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts from a landing zone stream and return the last published monthly report."""
    landing = scratch.create_landing(spark)
    warehouse = scratch.new_warehouse(spark)
    checkpoint = create_scratch_dir(spark, "stream")
    namespaces = scratch.create_namespaces()
    for _ in landing.replay(scratch.read_all_responses(spark, data_dir)):
        watch_landing(landing, warehouse, checkpoint, namespaces).awaitTermination()

    report = warehouse.datasets.get("mart_leads_monthly")
    if report is None:
        return create_local_df(
            spark, [], f"{_MONTHLY_REPORT_SCHEMA}, built_at_poll int"
        )
    built_at_poll = warehouse.progress["built_at_poll"][report.name]
    return (
        report.read().drop("position").withColumn("built_at_poll", lit(built_at_poll))
    )


def _stream_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    replay_archive(
        changes,
        lambda stream, checkpoint: lead_stream.upsert_changes(
            stream, warehouse, checkpoint
        ),
    )


def _stream_events(
    events: DataFrame, summaries: Sequence[event_stream.SummaryTable] = ()
) -> Warehouse:
    warehouse = scratch.new_warehouse(events.sparkSession)
    event_stream.create_tables(warehouse, events.schema, summaries)
    replay_archive(
        events,
        lambda stream, checkpoint: event_stream.append_events(
            stream, warehouse, checkpoint, summaries
        ),
    )
    return warehouse


def _stream_summary(
    spark: SparkSession,
    data_dir: str,
    summary: event_stream.SummaryTable,
    group_column: str,
) -> DataFrame:
    events = read_table(spark, data_dir, "crm_events").select(
        "id", "created_at", group_column, "poll_no"
    )
    return _stream_events(events, [summary]).read(summary.table)
