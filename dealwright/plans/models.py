"""The eight models: three staging views, a star schema and two reports.

leads    -> stg_leads    -> fct_leads    -+-> mart_leads_monthly
users    -> stg_users    -> dim_managers -+-> mart_leads_by_stage
statuses -> stg_statuses -> dim_stages   -+
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    rank,
    row_number,
    timestamp_seconds,
    unix_seconds,
)

from dealwright.functions import crm
from dealwright.functions.times import utc_midnight, utc_month
from dealwright.operators.checks import TALLIED, row_count
from dealwright.session import broadcast_if_small
from dealwright.sources.events import deduplicate_events


@dataclass(frozen=True)
class StagingView:
    """Renames, casts and filters one raw table. Defined in SQL so a catalog can store the view."""

    name: str
    raw_table: str
    columns: tuple[str, ...]
    condition: str = "true"

    def over(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(self.condition).selectExpr(*self.columns)

    def query(self, raw_table_name: str) -> str:
        return f"SELECT {', '.join(self.columns)} FROM {raw_table_name} WHERE {self.condition}"


@dataclass(frozen=True)
class TableModel:
    """A table that is fully rebuilt from its upstream models."""

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]

    def over(self, models: Mapping[str, DataFrame]) -> DataFrame:
        return self.transform(*(models[name] for name in self.inputs))


STG_LEADS = StagingView(
    "stg_leads",
    "leads",
    (
        "id AS lead_id",
        "name AS lead_name",
        "price",
        "responsible_user_id AS manager_id",
        "status_id",
        "pipeline_id",
        "timestamp_seconds(created_at) AS created_at",
        "timestamp_seconds(updated_at) AS updated_at",
        "is_deleted",
    ),
    condition="NOT is_deleted",
)

STG_USERS = StagingView(
    "stg_users", "users", ("id AS user_id", "name AS manager_name", "email")
)

STG_STATUSES = StagingView(
    "stg_statuses",
    "pipelines___embedded__statuses",
    (
        "id AS status_id",
        "name AS status_name",
        "sort AS status_sort",
        "pipeline_id",
        "type AS status_type",
    ),
)


def fct_leads(staged_leads: DataFrame) -> DataFrame:
    """Build a factless fact table with one row per non-deleted lead. Reports count its rows."""
    return staged_leads.select(
        "lead_id", "manager_id", *crm.STAGE_KEY, "lead_name", "created_at", "updated_at"
    )


def dim_managers(staged_users: DataFrame) -> DataFrame:
    """Build the manager dimension: one current row per manager, with no unknown member row."""
    return staged_users.withColumnRenamed("user_id", "manager_id")


def dim_stages(staged_statuses: DataFrame) -> DataFrame:
    """Build the stage dimension: one row per sales pipeline and stage."""
    return staged_statuses.select(
        crm.stage_key().alias("stage_key"),
        *crm.STAGE_KEY,
        *(
            col(f"status_{attr}").alias(f"stage_{attr}")
            for attr in ("name", "sort", "type")
        ),
        crm.is_won().alias("is_won"),
        crm.is_lost().alias("is_lost"),
    )


def with_manager(df: DataFrame, managers: DataFrame) -> DataFrame:
    """Left join ``manager_name``, falling back to the unknown label when there is no name."""
    names_df = broadcast_if_small(managers.select("manager_id", "manager_name"))
    return df.join(names_df, "manager_id", "left").withColumn(
        "manager_name", crm.manager_label()
    )


def with_stage(df: DataFrame, stages: DataFrame) -> DataFrame:
    """Left join the stage columns, which are null if the row's pipeline has no such stage."""
    return df.join(broadcast_if_small(stages), crm.STAGE_KEY, "left")


def enrich_leads(
    fact_df: DataFrame, managers: DataFrame, stages: DataFrame
) -> DataFrame:
    """Join each non-deleted lead to its manager and stage, for drilling down from the reports."""
    stage_columns = ["stage_key", "stage_name", "stage_sort", "is_won", "is_lost"]
    return with_stage(with_manager(fact_df, managers), stages).select(
        "lead_id", "manager_id", "manager_name", *stage_columns
    )


def preaggregate_leads(fact_df: DataFrame) -> DataFrame:
    """Count leads by manager, stage and month. Can replace the fact table in both reports."""
    month = created_month().alias("created_at")
    return fact_df.groupBy("manager_id", *crm.STAGE_KEY, month).agg(
        count("*").alias(TALLIED)
    )


def count_leads_by_key(fact_df: DataFrame) -> DataFrame:
    """Count leads by manager and stage key, in the only fact table scan the stage reports need."""
    return fact_df.groupBy("manager_id", *crm.STAGE_KEY).agg(
        row_count(fact_df).alias("lead_count")
    )


def mart_leads_by_stage(
    fact_df: DataFrame, managers: DataFrame, stages: DataFrame
) -> DataFrame:
    """Count non-deleted leads by manager name and stage, with each row's report ``position``.

    The fact table is aggregated by its keys first, so the joins and the ranking process at most
    one row per manager and stage, regardless of data volume or skew.
    """
    enriched_df = with_stage(
        with_manager(count_leads_by_key(fact_df), managers), stages
    )
    rank_window = Window.orderBy("manager_name", asc_nulls_last("stage_sort"))
    return (
        enriched_df.groupBy("manager_name", "stage_name", "stage_sort")
        .agg(F.sum("lead_count").alias("lead_count"))
        .withColumn("position", rank().over(rank_window).cast("bigint"))
    )


def created_month() -> Column:
    """Truncate a staged lead's ``created_at`` to the start of its UTC month."""
    return utc_midnight(utc_month(unix_seconds("created_at"))).alias("created_month")


def count_leads_by_month(fact_df: DataFrame) -> DataFrame:
    """Count leads by creation month. Months without leads are omitted."""
    return fact_df.groupBy(created_month()).agg(row_count(fact_df).alias("lead_count"))


def mart_leads_monthly(fact_df: DataFrame) -> DataFrame:
    """Return monthly counts and a running total, windowed over one row per month, nulls last."""
    month_window = Window.orderBy(asc_nulls_last("created_month"))
    return count_leads_by_month(fact_df).withColumns(
        {
            "cumulative_count": F.sum("lead_count").over(month_window),
            "position": row_number().over(month_window).cast("bigint"),
        }
    )


def fct_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate events and extract stages, managers and call duration from their JSON values."""
    passthrough_columns = ["type", "entity_type", "entity_id", "created_by"]
    return deduplicate_events(raw_events, passthrough_columns).select(
        "event_id",
        *passthrough_columns,
        timestamp_seconds("created_at").alias("created_at"),
        *(
            crm.stage_key(prefix).alias(f"{prefix}stage_key")
            for prefix in ("from_", "to_")
        ),
        "from_manager_id",
        "to_manager_id",
        "call_seconds",
    )


STAGING_VIEWS = (STG_LEADS, STG_USERS, STG_STATUSES)

STAR_SCHEMA = (
    TableModel("fct_leads", ("stg_leads",), fct_leads),
    TableModel("dim_managers", ("stg_users",), dim_managers),
    TableModel("dim_stages", ("stg_statuses",), dim_stages),
)

REPORTS = (
    TableModel("mart_leads_monthly", ("fct_leads",), mart_leads_monthly),
    TableModel(
        "mart_leads_by_stage",
        ("fct_leads", "dim_managers", "dim_stages"),
        mart_leads_by_stage,
    ),
)

TABLE_MODELS = STAR_SCHEMA + REPORTS
MODEL_NAMES = tuple(model.name for model in STAGING_VIEWS + TABLE_MODELS)

# The event fact table is much larger than the rest and has no dependents, so it is built separately.
EVENT_FACT = "fct_events"
MART_NAMES = (*(model.name for model in TABLE_MODELS), EVENT_FACT)


def resolve_dependencies(names: Iterable[str]) -> set[str]:
    """Return the given model names and all of their upstream dependencies."""
    required = set(names)
    for model in reversed(TABLE_MODELS):
        if model.name in required:
            required.update(model.inputs)
    return required


def define_models(
    read_raw: Callable[[str], DataFrame], names: Iterable[str] = MODEL_NAMES
) -> dict[str, DataFrame]:
    """Define models and their dependencies as lazy DataFrames, without writing or checking them."""
    required = resolve_dependencies(names)
    models = {
        v.name: v.over(read_raw(v.raw_table))
        for v in STAGING_VIEWS
        if v.name in required
    }
    for model in TABLE_MODELS:
        if model.name in required:
            models[model.name] = model.over(models)
    return models
