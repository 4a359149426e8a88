"""Build, validate, query and deliver the models from exports of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealwright.plans import build, delivery, models
from dealwright.plans.dashboard import Dashboard
from dealwright.queries import scratch
from dealwright.session import create_local_df, materialize, union_all
from dealwright.sinks import catalog
from dealwright.sinks.catalog import Namespaces
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.tables import SCHEMAS, read_table, table_path

# Maps each raw table that the models read to its export.
_RAW_EXPORTS = {
    "leads": "crm_leads",
    "users": "crm_users",
    "pipelines___embedded__statuses": "crm_statuses",
    "events": "crm_events",
}

# Example ad hoc analyst query: each manager's share of the won amount per funnel.
WON_AMOUNT_SHARES = """
    WITH won AS (
        SELECT s.pipeline_id, l.manager_id, count(*) AS won_count,
               CAST(coalesce(sum(l.price), 0) AS bigint) AS won_amount
        FROM stg_leads l
        JOIN dim_stages s ON s.pipeline_id = l.pipeline_id AND s.status_id = l.status_id
        WHERE s.is_won
        GROUP BY s.pipeline_id, l.manager_id
    )
    SELECT w.pipeline_id, w.manager_id, m.manager_name, w.won_count, w.won_amount,
           w.won_amount / nullif(sum(w.won_amount) OVER (PARTITION BY w.pipeline_id), 0) AS share
    FROM won w
    LEFT JOIN dim_managers m ON m.manager_id = w.manager_id
"""


def define_export_models(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Define the named models and their inputs over the exports without writing or validating."""
    return models.define_models(
        lambda raw: read_table(spark, data_dir, _RAW_EXPORTS[raw]), names
    )


def stg_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the staging view of non-deleted leads."""
    return _build_model(spark, data_dir, "stg_leads")


def fct_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the lead fact table."""
    return _build_model(spark, data_dir, "fct_leads")


def fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the event fact table with typed columns for dashboards."""
    warehouse = scratch.new_warehouse(spark)
    namespaces = scratch.create_namespaces()
    catalog.create_namespaces(warehouse, namespaces.raw)
    raw_events = _register_export(spark, data_dir, namespaces, "events")
    return build.build_event_fact(warehouse, spark.table(raw_events), namespaces)


def dim_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the manager dimension."""
    return _build_model(spark, data_dir, "dim_managers")


def dim_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the stage dimension."""
    return _build_model(spark, data_dir, "dim_stages")


def mart_leads_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the report of non-deleted leads per manager and stage."""
    return _build_model(spark, data_dir, "mart_leads_by_stage")


def mart_leads_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the report of leads created per month."""
    return _build_model(spark, data_dir, "mart_leads_monthly")


def leads_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each non-deleted lead to the manager and stage dimensions."""
    tables = define_export_models(
        spark, data_dir, "fct_leads", "dim_managers", "dim_stages"
    )
    return models.enrich_leads(
        tables["fct_leads"], tables["dim_managers"], tables["dim_stages"]
    )


def build_models_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with data quality checks and report each model as passed, failed or skipped."""
    results = build.build_models(*_create_raw_warehouse(spark, data_dir))
    schema = "model string, status string, failed_checks bigint, row_count bigint"
    return create_local_df(spark, results, schema)


def dashboard_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `WON_AMOUNT_SHARES` through the read-only dashboard interface."""
    warehouse, namespaces = _create_raw_warehouse(spark, data_dir)
    build.build_unchecked(warehouse, namespaces)
    return Dashboard(spark, namespaces).sql(WON_AMOUNT_SHARES)


def write_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the five tables over JDBC twice, then return stats per database table."""
    database = scratch.database(spark)
    warehouse, namespaces = _create_raw_warehouse(spark, data_dir)
    for _ in range(2):
        build.build_unchecked(warehouse, namespaces)
        written_tables = delivery.deliver(warehouse, database)

    def compute_table_stats(table: str) -> DataFrame:
        df = database.read(
            spark, table, split_by="lead_id" if table == "fct_leads" else None
        )
        null_counts = [f"count_if({name} IS NULL)" for name in df.columns]
        text_lengths = [
            f"coalesce(sum(length({c})), 0)"
            for c, dtype in df.dtypes
            if dtype == "string"
        ]
        return df.selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"{' + '.join(null_counts)} AS null_cells",
            f"{' + '.join(['0L', *text_lengths])} AS text_chars",
        )

    return materialize(union_all(map(compute_table_stats, written_tables)))


def _create_raw_warehouse(
    spark: SparkSession, data_dir: str, target_model: str | None = None
) -> tuple[Warehouse, Namespaces]:
    """Create a scratch warehouse and register the exports as raw tables without copying them."""
    warehouse = scratch.new_warehouse(spark)
    namespaces = scratch.create_namespaces()
    catalog.create_namespaces(warehouse, namespaces.raw)
    for view in models.STAGING_VIEWS:
        if target_model is None or view.name in models.resolve_dependencies(
            [target_model]
        ):
            _register_export(spark, data_dir, namespaces, view.raw_table)
    return warehouse, namespaces


def _register_export(
    spark: SparkSession, data_dir: str, namespaces: Namespaces, raw_table: str
) -> str:
    export = _RAW_EXPORTS[raw_table]
    qualified_name = catalog.qualified(namespaces.raw, raw_table)
    columns = StructType.fromDDL(SCHEMAS[export]).fields
    catalog.publish_folder(
        spark, qualified_name, table_path(spark, data_dir, export), columns
    )
    return qualified_name


def _build_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return build.build_unchecked(
        *_create_raw_warehouse(spark, data_dir, model), [model]
    )[model]
