"""Load health and data quality reports: failures, missing rows and unused fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    lit,
    struct,
    trim,
    try_divide,
    unix_seconds,
    when,
)

from dealwright.functions import crm
from dealwright.functions.times import utc_day
from dealwright.operators.incremental import cursors_by_poll
from dealwright.operators.ordered import forward_fill
from dealwright.operators.sketches import find_heavy_hitters
from dealwright.plans.scheduled import MAX_ATTEMPTS
from dealwright.session import union_all
from dealwright.sinks.run_log import FAILED, SUCCESS

# An entity is a heavy hitter if it accounts for more than this fraction of the event log.
HEAVY_HITTER_SHARE = 0.001


def run_log_health(run_log: DataFrame) -> DataFrame:
    """Report attempts, failures, rows loaded, last success and last error per table and UTC day."""
    is_failure = col("status") == FAILED
    is_success = col("status") == SUCCESS
    return run_log.groupBy(
        "table_name", utc_day(unix_seconds("logged_at")).alias("log_day")
    ).agg(
        count("*").alias("attempts"),
        count_if(is_failure).alias("failures"),
        coalesce(F.sum(when(is_success, col("rows_loaded"))), lit(0)).alias(
            "rows_loaded"
        ),
        F.max(when(is_success, col("logged_at"))).alias("last_success_at"),
        F.max(when(is_failure, struct("logged_at", "id", "error")))["error"].alias(
            "last_error"
        ),
    )


def load_outages(run_log: DataFrame, min_failures: int = MAX_ATTEMPTS) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive load failures per table.

    The default threshold is the maximum number of attempts in a single run.
    """
    is_failure = col("status") == FAILED
    log_entry = struct("logged_at", "id")
    recovery_entry = when(~is_failure, log_entry).alias("end")
    attempts = run_log.select("table_name", "id", "logged_at", "status", recovery_entry)
    # Failures belong to the same outage if they share the next non-failed log entry.
    newest_first = [desc("logged_at"), desc("id")]
    return (
        forward_fill(attempts, "table_name", newest_first, "end")
        .filter(is_failure)
        .groupBy("table_name", "end")
        .agg(F.min(log_entry).alias("start"), count("*").alias("failed_attempts"))
        .filter(col("failed_attempts") >= min_failures)
        .select(
            "table_name",
            col("start.id").alias("first_id"),
            col("start.logged_at").alias("started_at"),
            "failed_attempts",
            col("end.logged_at").alias("recovered_at"),
        )
    )


def late_events(events: DataFrame) -> DataFrame:
    """Count each poll's late rows (older than the cursor) and the events lost as a result."""
    cursors = cursors_by_poll(events, "created_at")
    lateness = col("cursor_value") - col("created_at")
    delivery_stats = (
        events.join(cursors, "poll_no")
        .groupBy("poll_no", "cursor_value")
        .agg(
            count("*").alias("delivered_rows"),
            count_if(lateness > 0).alias("late_rows"),
        )
    )
    lost_event_stats = (
        events.groupBy("id")
        .agg(
            F.min("poll_no").alias("poll_no"),
            expr("min_by(created_at, poll_no) created_at"),
        )
        .join(cursors, "poll_no")
        .filter(lateness > 0)
        .groupBy("poll_no")
        .agg(
            count("*").alias("lost_events"),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )
    return delivery_stats.join(lost_event_stats, "poll_no", "left").fillna(
        {"lost_events": 0}
    )


def incremental_drift(incremental_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Return the ids that differ between an incrementally loaded table and a full snapshot.

    Both inputs need ``id`` and ``updated_at``. ``drift`` is 'missed' if an id is only in the
    snapshot, 'vanished' if only in the loaded table, and 'stale' if the latest versions differ.
    """
    stored_updated_at = col("stored_updated_at")
    listed_updated_at = col("listed_updated_at")
    version_dfs = [
        incremental_df.selectExpr("id", "updated_at AS stored"),
        snapshot_df.selectExpr("id", "updated_at AS listed"),
    ]
    drift = when(stored_updated_at.isNull(), "missed").when(
        listed_updated_at.isNull(), "vanished"
    )
    return (
        union_all(version_dfs)
        .groupBy("id")
        .agg(
            F.max("stored").alias("stored_updated_at"),
            F.max("listed").alias("listed_updated_at"),
        )
        .filter(~stored_updated_at.eqNullSafe(listed_updated_at))
        .select(
            "id",
            drift.otherwise("stale").alias("drift"),
            stored_updated_at,
            listed_updated_at,
        )
    )


def busiest_entities(
    events: DataFrame, share_threshold: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the heavy-hitter entities in the event log, such as a catch-all lead."""
    entity_key = ["entity_type", "entity_id"]
    return find_heavy_hitters(
        events.dropna(subset=entity_key), entity_key, share_threshold
    )


def custom_field_fill_rate(
    raw_tables: Mapping[str, DataFrame], definitions: DataFrame
) -> DataFrame:
    """Compute the fill rate of each defined or observed custom field over non-deleted records.

    Args:
        raw_tables: Raw tables keyed by entity type.
        definitions: Custom field definitions for all entity types.
    """
    # Each record is also counted once under a null field id, giving the total per entity type.
    field_counts = (
        union_all(
            _explode_field_ids(df, entity_type)
            for entity_type, df in raw_tables.items()
        )
        .groupBy("entity_type", "field_id")
        .agg(count("*").alias("records"), count_if("is_filled").alias("filled_records"))
    )
    defined_fields = definitions.filter(
        col("entity_type").isin(*raw_tables)
    ).selectExpr(
        "entity_type", "id AS field_id", "name AS field_name", "true AS is_defined"
    )
    total_records = when(col("field_id").isNull(), col("records"))
    return (
        defined_fields.join(field_counts, ["entity_type", "field_id"], "full")
        .fillna({"is_defined": False, "filled_records": 0})
        .withColumn(
            "records", F.max(total_records).over(Window.partitionBy("entity_type"))
        )
        .withColumn("fill_rate", try_divide("filled_records", "records"))
        .filter(col("field_id").isNotNull())
        .drop("records")
    )


def _explode_field_ids(df: DataFrame, entity_type: str) -> DataFrame:
    """Explode each non-deleted record into a row per distinct field id, plus one with a null id."""

    def has_value(field: Column) -> Column:
        return exists(field["values"], lambda item: trim(item["value"]) != "")

    field_ids = coalesce("custom_fields_values.field_id", array())
    return (
        df.filter(crm.is_live())
        .withColumn("filled", F.filter("custom_fields_values", has_value)["field_id"])
        .withColumn("field_id", explode(array_union(field_ids, array(lit(None)))))
        .select(
            lit(entity_type).alias("entity_type"),
            "field_id",
            array_contains("filled", col("field_id")).alias("is_filled"),
        )
    )
