"""Forecast each funnel's daily new deals from its recent level and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    get,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from dealwright.functions import crm
from dealwright.functions.times import utc_day
from dealwright.session import materialize

TEST_DAYS = 28

# Half-life of the exponential decay used to weight historical weeks.
HALF_LIFE_WEEKS = 3


def backtest_lead_volume(leads: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Hold out the last ``test_days`` complete days and return their forecast and actual counts."""
    daily_counts = materialize(
        leads.filter(crm.is_live())
        .dropna(subset=["pipeline_id", "created_at"])
        .groupBy("pipeline_id", utc_day(col("created_at")).alias("day"))
        .agg(F.count("*").alias("leads"))
    )
    latest_day = lit(daily_counts.agg(F.max("day")).first()[0]).cast("date")
    actuals = daily_counts.selectExpr("pipeline_id", "day AS forecast_day", "leads")
    return (
        forecast_days(daily_counts, date_sub(latest_day, test_days), test_days)
        .join(actuals, ["pipeline_id", "forecast_day"], "left")
        .selectExpr(
            "pipeline_id",
            "forecast_day",
            "coalesce(leads, 0) AS actual_count",
            "forecast_count",
        )
    )


def forecast_days(
    daily_counts: DataFrame, start_date: Column, horizon_days: int
) -> DataFrame:
    """Compute ``forecast_count`` per funnel and day using only ``leads`` before ``start_date``.

    A funnel's level is the exponentially weighted median of all its weekly totals. It is split
    across weekdays by their median share of a week, pooled over all funnels because small funnels
    have too little data on their own. Medians are robust to outliers such as imports and outages.
    """
    age_days = datediff(start_date, "day") - 1
    history = daily_counts.filter(col("day") < start_date).withColumn(
        "week", floor(age_days / 7)
    )
    levels = _weekly_levels(history)
    seasonality = _weekday_weights(history)
    total_weight = aggregate("rhythm", lit(0.0), lambda acc, weight: acc + weight)
    share = try_divide(get("rhythm", weekday("forecast_day")), total_weight)
    share = coalesce(share, lit(1 / 7))
    return (
        levels.withColumn("rhythm", seasonality.scalar())
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("forecast_day", date_add(start_date, "ahead"))
        .select(
            "pipeline_id",
            "forecast_day",
            (col("per_week") * share).alias("forecast_count"),
        )
    )


def _weekly_levels(history: DataFrame) -> DataFrame:
    """Compute the exponentially weighted upper median of each funnel's weekly totals."""
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    funnel_window = Window.partitionBy("pipeline_id")
    # Weeks without deals have no rows, so compute the total weight as a geometric series.
    total_weight = (1 - F.pow(decay, F.max("week").over(funnel_window) + 1)) / (
        1 - decay
    )
    cum_weight = F.sum(F.pow(decay, "week")).over(funnel_window.orderBy(desc("leads")))
    return (
        history.groupBy("pipeline_id", "week")
        .agg(F.sum("leads").alias("leads"))
        .withColumn(
            "reached", when(2 * cum_weight >= total_weight, col("leads")).otherwise(0)
        )
        .groupBy("pipeline_id")
        .agg(F.max("reached").alias("per_week"))
    )


def _weekday_weights(history: DataFrame) -> DataFrame:
    """Return a single row with each weekday's median share of weekly deals, starting on Monday."""
    day_counts = [
        when(weekday("day") == day, col("leads")).otherwise(0) for day in range(7)
    ]
    shares = array(*(try_divide(F.sum(count), F.sum("leads")) for count in day_counts))
    weekly_shares = history.groupBy("week").agg(shares.alias("shares"))
    return weekly_shares.agg(array(*(median(col("shares")[day]) for day in range(7))))
