"""Run individual loader and model steps to inspect their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwright.entities import COMPANIES, CONTACTS, EVENTS, LEADS, TASKS, Entity
from dealwright.functions import crm
from dealwright.operators import checks
from dealwright.operators.incremental import classify_changes_by_cursor
from dealwright.plans import batches, models
from dealwright.plans.inspection import preview_loads
from dealwright.queries import scratch
from dealwright.queries.changes import MERGED_LEAD_COLUMNS, build_merged_leads_warehouse
from dealwright.queries.models import define_export_models
from dealwright.sinks import catalog
from dealwright.sources.tables import read_table


def scan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads that pass each poll's incremental cursor filter."""
    return _get_changed_records(spark, data_dir, LEADS)


def scan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that pass each poll's incremental cursor filter."""
    return _get_changed_records(spark, data_dir, CONTACTS)


def scan_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that pass each poll's incremental cursor filter."""
    return _get_changed_records(spark, data_dir, COMPANIES)


def scan_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that pass each poll's incremental cursor filter."""
    return _get_changed_records(spark, data_dir, TASKS)


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass each poll's incremental cursor filter."""
    return _get_changed_records(spark, data_dir, EVENTS)


def events_on_the_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose timestamp equals the cursor, flagged as accepted unless redelivered."""
    events = read_table(spark, data_dir, "crm_events").select(
        "poll_no", "id", "created_at"
    )
    classified_events = classify_changes_by_cursor(
        events.limit(0), events, "id", "created_at"
    )
    return classified_events.filter("created_at = cursor_value").select(
        *events.columns, "accepted"
    )


def raw_leads_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the upserted leads to the raw namespace and read them back through the catalog."""
    warehouse = build_merged_leads_warehouse(spark, data_dir)
    namespace = scratch.create_namespaces().raw
    catalog.create_namespaces(warehouse, namespace)
    catalog.publish_current_rows(warehouse.dataset("leads"), namespace)
    return spark.table(catalog.qualified(namespace, "leads")).select(
        *MERGED_LEAD_COLUMNS
    )


def last_replacing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with each poll's changes in order and return its final contents."""
    changes = read_table(spark, data_dir, "lead_changes")
    warehouse = scratch.new_warehouse(spark)
    warehouse.commit(warehouse.dataset("changes").widened({"changes": changes.schema}))
    for _, batch in batches.split_by_poll(changes):
        warehouse.commit(warehouse.dataset("changes").replace(batch))
    return warehouse.read("changes").select(*MERGED_LEAD_COLUMNS)


def live_lead_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and deletion flag of each lead in the staging model."""
    return _read_staged_leads(spark, data_dir).select("lead_id", "is_deleted")


def lead_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation and update timestamps of each non-deleted lead."""
    return _read_staged_leads(spark, data_dir).select(
        "lead_id", "created_at", "updated_at"
    )


def lead_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation month of each non-deleted lead."""
    return _read_staged_leads(spark, data_dir).select("lead_id", models.created_month())


def lead_stage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage surrogate key of each non-deleted lead."""
    return _read_staged_leads(spark, data_dir).select(
        "lead_id", crm.stage_key().alias("stage_key")
    )


def lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won and lost flags for each non-deleted lead; both are null if it has no stage."""
    flags = [crm.is_won().alias("is_won"), crm.is_lost().alias("is_lost")]
    return _read_staged_leads(spark, data_dir).select("lead_id", *flags)


def leads_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join non-deleted leads to their managers, using a placeholder name when unmatched."""
    model_dfs = define_export_models(spark, data_dir, "fct_leads", "dim_managers")
    enriched_leads = models.with_manager(
        model_dfs["fct_leads"], model_dfs["dim_managers"]
    )
    return enriched_leads.select("lead_id", "manager_id", "manager_name")


def leads_with_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join non-deleted leads to their stages on `pipeline_id` and `status_id`."""
    model_dfs = define_export_models(spark, data_dir, "fct_leads", "dim_stages")
    enriched_leads = models.with_stage(model_dfs["fct_leads"], model_dfs["dim_stages"])
    return enriched_leads.select("lead_id", *crm.STAGE_KEY, "stage_name", "stage_sort")


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted leads by creation month."""
    return models.count_leads_by_month(_read_staged_leads(spark, data_dir))


def report_and_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage report's total lead count and the fact table's row count."""
    model_dfs = define_export_models(spark, data_dir, "mart_leads_by_stage")
    return checks.compute_reconciliation_totals(
        model_dfs["mart_leads_by_stage"], "lead_count", model_dfs["fct_leads"]
    )


def _read_staged_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return define_export_models(spark, data_dir, "stg_leads")["stg_leads"]


def _get_changed_records(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    preview = preview_loads(read_table(spark, data_dir, "api_pages"), entity)
    return preview.filter("accepted").drop("accepted", "verdict", "cursor_value")
