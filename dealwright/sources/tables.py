"""Parquet exports of a CRM account: archived API responses and parsed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwright.files import Folder
from dealwright.session import create_local_df
from dealwright.sources.landing import RESPONSE_SCHEMA

_CUSTOM_FIELDS_SCHEMA = """custom_fields_values array<struct<field_id bigint, field_code string,
    values array<struct<value string, enum_code string>>>>"""

_LEAD_SCHEMA = f"""id bigint, name string, price bigint, responsible_user_id bigint, status_id bigint,
    pipeline_id bigint, company_id bigint, created_at bigint, updated_at bigint, closed_at bigint,
    is_deleted boolean, {_CUSTOM_FIELDS_SCHEMA},
    _embedded struct<tags array<struct<id bigint, name string>>>"""

SCHEMAS = {
    "api_pages": RESPONSE_SCHEMA,
    "api_snapshots": RESPONSE_SCHEMA,
    "crm_leads": _LEAD_SCHEMA,
    "lead_changes": f"seq bigint, {_LEAD_SCHEMA}, poll_no int",
    "crm_events": """id string, type string, entity_type string, entity_id bigint,
        created_by bigint, created_at bigint, value_before string, value_after string,
        poll_no int""",
    "crm_contacts": f"""id bigint, name string, responsible_user_id bigint, company_id bigint,
        created_at bigint, updated_at bigint, is_deleted boolean, {_CUSTOM_FIELDS_SCHEMA}""",
    "crm_companies": f"""id bigint, name string, responsible_user_id bigint, created_at bigint,
        updated_at bigint, is_deleted boolean, {_CUSTOM_FIELDS_SCHEMA}""",
    "crm_tasks": """id bigint, entity_type string, entity_id bigint, responsible_user_id bigint,
        task_type string, text string, is_completed boolean, complete_till bigint,
        created_at bigint, updated_at bigint, result struct<text string>""",
    "crm_users": "id bigint, name string, email string, role_name string, group_name string",
    "crm_statuses": "id bigint, name string, sort bigint, pipeline_id bigint, type bigint",
    "crm_fields": """id bigint, entity_type string, name string, code string, type string,
        sort bigint""",
    "etl_run_log": """id bigint, dag_run_id string, table_name string, status string,
        rows_loaded bigint, load_id string, error string, logged_at timestamp""",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an export's fully qualified path, as required by a catalog."""
    return f"{Folder(spark, data_dir).path}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table does not exist."""
    if Folder(spark, data_dir).exists(f"{name}.parquet"):
        return read_table(spark, data_dir, name)
    return create_local_df(spark, [], SCHEMAS[name])
