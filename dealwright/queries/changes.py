"""Incremental cursor, upsert, append and history queries over exports of parsed records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from dealwright.entities import INCREMENTAL_ENTITIES
from dealwright.operators import history, incremental, nested
from dealwright.plans import batches
from dealwright.queries import scratch
from dealwright.session import create_scratch_dir, union_all
from dealwright.sinks.sorted_files import write_sorted
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.tables import read_table, read_table_or_empty, read_tables

# Lead columns included in upsert results.
MERGED_LEAD_COLUMNS = [
    "id",
    "name",
    "price",
    "responsible_user_id",
    "pipeline_id",
    "status_id",
    "updated_at",
    "is_deleted",
    "seq",
]

_TAGS_TABLE = "leads___embedded__tags"


def cursor_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incremental entity's high-water mark and the number of ids at that value."""
    high_water_dfs = []
    for entity in INCREMENTAL_ENTITIES:
        df = read_table_or_empty(spark, data_dir, f"crm_{entity.name}")
        labels = [
            lit(entity.name).alias("entity"),
            lit(entity.cursor).alias("cursor_field"),
        ]
        high_water_df = incremental.high_water_mark(df, entity.key, entity.cursor)
        high_water_dfs.append(high_water_df.select(*labels, "*"))
    return union_all(high_water_dfs)


def cursor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lead change as accepted or rejected by the cursor, with the reason."""
    leads, changes = read_tables(spark, data_dir, "crm_leads", "lead_changes")
    versions = changes.select("seq", "id", "updated_at", "poll_no")
    return incremental.classify_changes_by_cursor(
        leads, versions, "id", "updated_at"
    ).drop("poll_no")


def build_merged_leads_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the exported leads into a scratch warehouse and upsert each poll's changes."""
    leads, changes = read_tables(spark, data_dir, "crm_leads", "lead_changes")
    warehouse = scratch.new_warehouse(spark)
    target = warehouse.dataset("leads", ["id"], "updated_at").widened(
        {"leads": changes.schema}
    )
    warehouse.commit(target.write(leads))
    for _, batch in batches.split_by_poll(changes):
        warehouse.commit(
            batches.merge_batch(warehouse.dataset("leads"), batch, ["seq"])
        )
    return warehouse


def write_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each poll's changes and return the stored leads."""
    return (
        build_merged_leads_warehouse(spark, data_dir)
        .read("leads")
        .select(*MERGED_LEAD_COLUMNS)
    )


def write_merge_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each poll's lead changes and return the stored tags child table."""
    leads, changes = read_tables(spark, data_dir, "crm_leads", "lead_changes")
    warehouse = scratch.new_warehouse(spark)
    target = warehouse.dataset("leads", ["id"], "updated_at")
    warehouse.commit(batches.write_with_children(target, leads, "backfill"))
    for poll_no, batch in batches.split_by_poll(changes):
        dataset = warehouse.dataset("leads")
        load_id = scratch.run_id(poll_no)
        warehouse.commit(
            batches.merge_batch_with_children(dataset, batch, ["seq"], load_id)
        )
    return warehouse.read(_TAGS_TABLE).selectExpr(
        f"{nested.ROOT_ID} AS lead_id",
        f"{nested.LIST_IDX} AS list_idx",
        "id AS tag_id",
        "name AS tag_name",
    )


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each poll's events, partitioned by day, and return the stored events."""
    events = read_table(spark, data_dir, "crm_events")
    warehouse = scratch.new_warehouse(spark)
    target = warehouse.dataset("events", cursor="created_at", day_column="event_day")
    warehouse.commit(replace(target, is_archive=True).write(events.limit(0)))
    for _, batch in batches.split_by_poll(events):
        warehouse.commit(batches.append_batch(warehouse.dataset("events"), batch, "id"))
    return warehouse.read("events").select(
        "id", "type", "entity_id", "created_at", "poll_no", "event_day"
    )


def sort_by_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the changes to files sorted oldest first and return each change's position."""
    changes = read_table(spark, data_dir, "lead_changes")
    output_dir = f"{create_scratch_dir(spark, 'sorted')}/lead_changes"
    sorted_df = write_sorted(changes, ["updated_at", "id", "seq"], output_dir)
    return sorted_df.select("seq", "id", "updated_at", "position")


def unnest_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads' custom field values, read back from their second-level child table."""
    warehouse = scratch.new_warehouse(spark)
    leads = read_table(spark, data_dir, "crm_leads")
    target = warehouse.dataset("leads", ["id"])
    warehouse.commit(batches.write_with_children(target, leads, "backfill"))
    fields = warehouse.read("leads__custom_fields_values").selectExpr(
        f"{nested.ROW_ID} AS {nested.PARENT_ROW_ID}",
        f"{nested.LIST_IDX} AS field_idx",
        "field_id",
    )
    values = warehouse.read("leads__custom_fields_values__values")
    return values.join(fields, nested.PARENT_ROW_ID).selectExpr(
        f"{nested.ROOT_ID} AS lead_id",
        "field_idx",
        f"{nested.LIST_IDX} AS value_idx",
        "field_id",
        "value",
        "enum_code",
    )


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load, row and parent ids of every change and its tags, with one load per poll."""
    changes = read_table(spark, data_dir, "lead_changes")
    load_id = format_string("poll_%d", "poll_no")
    tables = nested.split_typed_records(changes, "leads", load_id, "id", ["seq"])
    parents = tables["leads"].selectExpr(
        f"{nested.ROW_ID} AS {nested.PARENT_ROW_ID}", "seq", "poll_no"
    )
    roots = tables["leads"].withColumnRenamed("id", nested.ROOT_ID)
    tags = tables[_TAGS_TABLE].join(parents, nested.PARENT_ROW_ID)
    labelled_dfs = [
        df.withColumn("table_name", lit(table))
        for table, df in {"leads": roots, _TAGS_TABLE: tags}.items()
    ]
    return union_all(labelled_dfs).selectExpr(
        "table_name",
        "seq",
        f"{nested.LIST_IDX} AS list_idx",
        "poll_no",
        f"{nested.ROOT_ID} AS lead_id",
        f"{nested.LOAD_ID} AS load_id",
        f"{nested.ROW_ID} AS row_id",
        f"{nested.PARENT_ROW_ID} AS parent_row_id",
    )


def lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each lead's manager, stage and deletion flag."""
    versions = union_all(read_tables(spark, data_dir, "crm_leads", "lead_changes"))
    tracked_columns = ["responsible_user_id", "pipeline_id", "status_id", "is_deleted"]
    history_df = history.build_scd2_history(
        versions, "id", "updated_at", "seq", tracked_columns
    )
    return history_df.withColumnRenamed("id", "lead_id")
