"""Sales, stage movement and activity reports over an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwright.reports import activity, movement, sales
from dealwright.sources.tables import read_table, read_tables


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by the number of leads won."""
    return sales.manager_scorecard(
        *read_tables(spark, data_dir, "crm_leads", "crm_users")
    )


def funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads with subtotals by pipeline, stage and manager."""
    return sales.funnel_rollup(read_table(spark, data_dir, "crm_leads"))


def monthly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new leads by manager and month, filling missing months with zero."""
    return sales.monthly_series(read_table(spark, data_dir, "crm_leads"))


def lead_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative won and lost counts by pipeline, monthly cohort and cohort age."""
    return sales.cohort_outcomes(read_table(spark, data_dir, "crm_leads"))


def leads_custom_fields_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot lead custom fields into typed columns."""
    return sales.custom_fields_wide(read_table(spark, data_dir, "crm_leads"))


def tag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates by pipeline and tag."""
    return sales.tag_outcomes(read_table(spark, data_dir, "crm_leads"))


def approx_sales_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-close quantiles by pipeline and outcome."""
    return sales.sales_cycle(read_table(spark, data_dir, "crm_leads"))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between stages."""
    return movement.stage_transitions(read_table(spark, data_dir, "crm_events"))


def stage_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time leads spend in each stage."""
    return movement.stage_dwell_time(read_table(spark, data_dir, "crm_events"))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each pipeline's leads that reached or passed each stage."""
    tables = read_tables(spark, data_dir, "crm_leads", "crm_statuses", "crm_events")
    return movement.funnel_conversion(*tables)


def stage_counts_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in each stage at the end of every month."""
    return movement.stage_counts_month_end(read_table(spark, data_dir, "crm_events"))


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a lead in each stage is eventually won."""
    return movement.stage_win_probability(read_table(spark, data_dir, "crm_events"))


def message_reply_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reply time for each incoming message."""
    return activity.message_reply_time(read_table(spark, data_dir, "crm_events"))


def calls_by_owner_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls by month and by the lead's owner at the time of the call."""
    return activity.calls_by_owner_at_time(
        *read_tables(spark, data_dir, "crm_events", "crm_leads")
    )


def task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manager's open and overdue tasks."""
    return activity.task_backlog(read_table(spark, data_dir, "crm_tasks"))


def neglected_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open leads with no open tasks and no recent events."""
    tables = read_tables(spark, data_dir, "crm_leads", "crm_tasks", "crm_events")
    return activity.neglected_leads(*tables)


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contacts, leads, tasks and events in one row per company."""
    table_names = (
        "crm_companies",
        "crm_contacts",
        "crm_leads",
        "crm_tasks",
        "crm_events",
    )
    return activity.company_overview(*read_tables(spark, data_dir, *table_names))


def approx_active_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct leads with activity by month and event type."""
    return activity.active_leads(read_table(spark, data_dir, "crm_events"))
