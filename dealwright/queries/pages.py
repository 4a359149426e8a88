"""Inspect archived API pages without loading them: records, validation, pagination and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwright.entities import INCREMENTAL_ENTITIES, TASKS
from dealwright.operators import shapes
from dealwright.operators.evolution import values_of_type
from dealwright.operators.nested import LIST_IDX
from dealwright.plans.raw_tables import RESPONSE_ID, normalize_records
from dealwright.queries import scratch
from dealwright.sources import pages
from dealwright.sources.tables import read_table


def scan_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a landing zone as JSON and return one row per record in the valid pages."""
    landing = scratch.create_landing(spark)
    landing.land(read_table(spark, data_dir, "api_pages"))
    records = pages.extract_valid_records(landing.responses(), INCREMENTAL_ENTITIES)
    return records.select(
        "response_id", "list_idx", "entity", "record_id", "cursor_value"
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's validation status and whether its fetch attempt can be loaded."""
    return pages.build_validation_report(
        read_table(spark, data_dir, "api_pages"), INCREMENTAL_ENTITIES
    )


def next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the next-page link from each page."""
    return pages.extract_next_links(read_table(spark, data_dir, "api_pages"))


def page_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose next page is missing from the archive."""
    return pages.find_pagination_gaps(read_table(spark, data_dir, "api_pages"))


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the raw tables, columns and data types from the records."""
    return shapes.infer_columns(_read_valid_records(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each top-level field's JSON types and the range of polls in which they appeared."""
    return shapes.field_drift(_read_valid_records(spark, data_dir))


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivered task record into a single row."""
    responses = pages.filter_by_entities(
        read_table(spark, data_dir, "api_pages"), [TASKS]
    )
    tasks = normalize_records(pages.extract_valid_records(responses, [TASKS]), TASKS)[
        TASKS.name
    ]
    return tasks.select(
        tasks[RESPONSE_ID].alias("response_id"),
        tasks[LIST_IDX].alias("list_idx"),
        "id",
        "text",
        "is_completed",
        "updated_at",
        "result__text",
        values_of_type(tasks, "_links__self__href", "string").alias(
            "_links__self__href"
        ),
    )


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_valid_records(
        read_table(spark, data_dir, "api_pages"), INCREMENTAL_ENTITIES
    )
