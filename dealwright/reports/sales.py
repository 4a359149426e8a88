"""Reports on the current state of leads. Inputs are raw tables; deleted records are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    lag,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    rank,
    struct,
    trim,
    try_element_at,
    try_subtract,
    when,
)

from dealwright.functions import crm
from dealwright.functions.times import month_range, utc_midnight, utc_month
from dealwright.functions.variant import digits_as_bigint
from dealwright.plans import models
from dealwright.session import materialize

# Maximum rank error of Spark's approximate percentiles, as a fraction of the row count.
CYCLE_RANK_ERROR = 0.001


def manager_scorecard(leads: DataFrame, users: DataFrame) -> DataFrame:
    """Report open, won and lost lead counts, won amount, win rate and rank by wins per manager."""
    manager_stats = (
        models.STG_LEADS.over(leads)
        .groupBy("manager_id")
        .agg(
            count_if(crm.is_open()).alias("open_count"),
            *_outcome_counts(),
            won_amount(),
        )
    )
    # This unpartitioned window only processes one row per manager.
    rank_window = Window.orderBy(desc("won_count"))
    return models.with_manager(
        manager_stats, models.dim_managers(models.STG_USERS.over(users))
    ).select(
        "manager_id",
        "manager_name",
        *manager_stats.columns[1:],
        crm.win_rate().alias("win_rate"),
        rank().over(rank_window).cast("bigint").alias("won_rank"),
    )


def funnel_rollup(leads: DataFrame) -> DataFrame:
    """Roll up lead counts, with each group's share of its parent.

    ``depth`` is 0 for the grand total, 1 for a pipeline, 2 for a stage and 3 for a manager.
    """
    rollup_columns = [*crm.STAGE_KEY, "manager_id"]
    depth = (len(rollup_columns) - bit_count(grouping_id())).alias("depth")
    rollup_counts = (
        models.count_leads_by_key(models.STG_LEADS.over(leads))
        .rollup(*rollup_columns)
        .agg(depth, F.sum("lead_count").alias("lead_count"))
    )
    parent_key = [
        when(col("depth") > level, col(name))
        for level, name in enumerate(crm.STAGE_KEY, 1)
    ]
    parent_count = F.sum("lead_count").over(Window.partitionBy("depth", *parent_key))
    share = when(col("depth") > 0, col("lead_count") / parent_count)
    return rollup_counts.select(
        "depth", *rollup_columns, "lead_count", share.alias("share_of_parent")
    )


def monthly_series(leads: DataFrame) -> DataFrame:
    """Count new leads per manager and month, zero-filled over the date range of all leads."""
    dated_leads = leads.filter(crm.is_live() & col("created_at").isNotNull())
    month_spine = dated_leads.agg(
        month_range(utc_month(F.min("created_at")), utc_month(F.max("created_at")))
    )
    month = utc_month(col("created_at")).alias("month")
    monthly_counts = (
        dated_leads.groupBy(col("responsible_user_id").alias("manager_id"), month)
        .count()
        .groupBy("manager_id")
        .agg(
            map_from_entries(collect_list(struct("month", "count"))).alias("per_month")
        )
        .withColumn("axis", month_spine.scalar())
        .withColumn("month", explode("axis"))
        .withColumn(
            "lead_count", coalesce(try_element_at("per_month", "month"), lit(0))
        )
    )
    manager_window = Window.partitionBy("manager_id").orderBy("month")
    return monthly_counts.select(
        "manager_id",
        utc_midnight(col("month")).alias("created_month"),
        "lead_count",
        F.sum("lead_count").over(manager_window).alias("cumulative_count"),
        (col("lead_count") - lag("lead_count").over(manager_window)).alias(
            "month_change"
        ),
    )


def cohort_outcomes(leads: DataFrame) -> DataFrame:
    """Compute cumulative wins and losses by month for each pipeline and creation-month cohort.

    A lead only counts as closed if ``closed_at`` is at or after ``created_at``. Leads are
    pre-aggregated, so later steps process one row per pipeline, cohort month and closing month.
    """
    is_closed = ~crm.is_open() & (col("closed_at") >= col("created_at"))
    cohort_key = ["pipeline_id", "cohort_month"]
    counts = materialize(
        leads.filter(crm.is_live() & col("created_at").isNotNull())
        .withColumn("cohort_month", utc_month(col("created_at")))
        .groupBy(
            *cohort_key, when(is_closed, utc_month(col("closed_at"))).alias("closed")
        )
        .agg(count("*").alias("leads"), *_outcome_counts())
    )
    last_month = counts.agg(F.max(greatest("cohort_month", "closed")))

    def cumulative_sum(name: str) -> Column:
        closed_to_date = F.filter(
            "closings", lambda closing: closing["closed"] <= col("month")
        )
        return aggregate(
            closed_to_date[name], lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias(name)

    months = posexplode(month_range(col("cohort_month"), col("last_month")))
    closings = collect_list(struct("closed", "won_count", "lost_count"))
    return (
        counts.groupBy(*cohort_key)
        .agg(F.sum("leads").alias("cohort_size"), closings.alias("closings"))
        .withColumn("last_month", last_month.scalar())
        .select("*", months.alias("age_months", "month"))
        .select(
            *cohort_key,
            "age_months",
            "cohort_size",
            cumulative_sum("won_count"),
            cumulative_sum("lost_count"),
        )
        .withColumn("won_share", col("won_count") / col("cohort_size"))
    )


def custom_fields_wide(leads: DataFrame) -> DataFrame:
    """Extract each lead's source, region, products and quantity into typed columns."""
    fields = leads.filter(crm.is_live()).select(
        col("id").alias("lead_id"),
        crm.first_field_value("SOURCE").alias("source"),
        crm.first_field_value("REGION").alias("region"),
        crm.field_values("PRODUCTS").alias("products"),
        trim(crm.first_field_value("QUANTITY")).alias("quantity"),
    )
    return fields.withColumn("quantity", expr(digits_as_bigint("quantity")))


def tag_outcomes(leads: DataFrame) -> DataFrame:
    """Compute lead count, wins, losses and win rate per pipeline and tag."""
    return (
        leads.filter(crm.is_live())
        .select(*crm.STAGE_KEY, explode(crm.tag_names()).alias("tag"))
        .groupBy("pipeline_id", "tag")
        .agg(count("*").alias("lead_count"), *_outcome_counts())
        .withColumn("win_rate", crm.win_rate())
    )


def sales_cycle(leads: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile seconds to close a lead, per pipeline and outcome."""
    cycle_seconds = try_subtract("closed_at", "created_at")
    outcome = when(crm.is_won(), "won").otherwise("lost").alias("outcome")
    quantiles = percentile_approx(cycle_seconds, [0.5, 0.9], int(1 / CYCLE_RANK_ERROR))
    return (
        leads.filter(
            crm.is_live() & (crm.is_won() | crm.is_lost()) & (cycle_seconds >= 0)
        )
        .groupBy("pipeline_id", outcome)
        .agg(
            count("*").alias("lead_count"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
        )
    )


def won_amount() -> Column:
    """Return an aggregate expression for the total price of won leads, or 0 if there are none."""
    return coalesce(F.sum(when(crm.is_won(), col("price"))), lit(0)).alias("won_amount")


def _outcome_counts() -> list[Column]:
    return [
        count_if(crm.is_won()).alias("won_count"),
        count_if(crm.is_lost()).alias("lost_count"),
    ]
