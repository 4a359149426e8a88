"""Data quality checks and load monitoring over an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealwright.functions import crm
from dealwright.operators import checks, sketches
from dealwright.plans import models, quality
from dealwright.queries.models import define_export_models
from dealwright.reports import monitoring, movement
from dealwright.session import materialize, union_all
from dealwright.sources.tables import read_table, read_tables


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 32 data quality checks, skipping no models, and return the failures per check."""
    model_dfs = define_export_models(
        spark, data_dir, *(model.name for model in models.STAR_SCHEMA)
    )
    lead_counts = materialize(models.preaggregate_leads(model_dfs[quality.FACT_TABLE]))
    model_dfs |= {
        report.name: report.over(model_dfs | {quality.FACT_TABLE: lead_counts})
        for report in models.REPORTS
    }
    return quality.run_checks(model_dfs, lead_counts)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the fact table's key and required columns."""
    fact = define_export_models(spark, data_dir, "fct_leads")["fct_leads"]
    expectations = quality.EXPECTATIONS["fct_leads"]
    return checks.find_null_values(
        fact, "lead_id", [expectations.key, *expectations.required]
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the lead, lead change, event and stage tables."""
    return union_all(
        checks.find_duplicate_keys(read_table(spark, data_dir, table), "id").selectExpr(
            f"'{table}' AS table_name", "string(id) AS key_value", "occurrences"
        )
        for table in ("crm_leads", "lead_changes", "crm_events", "crm_statuses")
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys: non-deleted lead to manager or company, and task to lead."""
    leads, users, companies, tasks = read_tables(
        spark, data_dir, "crm_leads", "crm_users", "crm_companies", "crm_tasks"
    )
    relations = {
        "lead_manager": (leads.filter(crm.is_live()), "responsible_user_id", users),
        "lead_company": (leads.filter(crm.is_live()), "company_id", companies),
        "task_lead": (tasks.filter("entity_type = 'leads'"), "entity_id", leads),
    }
    return union_all(
        checks.find_orphan_rows(
            child_df, "id", foreign_key, parent_df.select("id")
        ).selectExpr(
            f"'{relation}' AS relation",
            "id AS child_id",
            f"{foreign_key} AS missing_id",
        )
        for relation, (child_df, foreign_key, parent_df) in relations.items()
    )


def dq_count_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stage report, and a variant joined on `status_id` only, with the fact table."""
    model_dfs = define_export_models(spark, data_dir, "mart_leads_by_stage")
    lead_counts = models.count_leads_by_key(model_dfs["fct_leads"])
    variants = {
        "both_keys": model_dfs["mart_leads_by_stage"],
        "status_only": lead_counts.join(model_dfs["dim_stages"], "status_id", "left"),
    }
    return union_all(
        checks.find_count_mismatch(report, "lead_count", model_dfs["fct_leads"]).select(
            lit(variant).alias("variant"), "*"
        )
        for variant, report in variants.items()
    )


def dq_stage_vs_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose stored stage does not match their event log."""
    return movement.stage_contradictions(
        *read_tables(spark, data_dir, "crm_leads", "crm_events")
    )


def custom_field_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each custom field on leads, contacts and companies."""
    entities = ("leads", "contacts", "companies")
    entity_dfs = {
        entity: read_table(spark, data_dir, f"crm_{entity}") for entity in entities
    }
    return monitoring.custom_field_fill_rate(
        entity_dfs, read_table(spark, data_dir, "crm_fields")
    )


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load attempts by table and day."""
    return monitoring.run_log_health(read_table(spark, data_dir, "etl_run_log"))


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a table's consecutive load failures exhausted its retries."""
    return monitoring.load_outages(read_table(spark, data_dir, "etl_run_log"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lateness of the events dropped by each poll's cursor."""
    return monitoring.late_events(read_table(spark, data_dir, "crm_events"))


def approx_busiest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: entities with more than 0.1% of the event log's rows."""
    return monitoring.busiest_entities(read_table(spark, data_dir, "crm_events"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for the large tables' scalar columns."""
    return union_all(
        sketches.profile_columns(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in (
            "crm_leads",
            "crm_contacts",
            "crm_companies",
            "crm_tasks",
            "crm_events",
        )
    )
