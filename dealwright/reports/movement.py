"""Reports on lead stage transitions, reconstructed from the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from dealwright.functions import crm
from dealwright.functions.times import month_range, utc_month
from dealwright.operators.absorption import compute_absorption_probabilities
from dealwright.operators.median import exact_medians
from dealwright.operators.ordered import forward_fill, with_lag
from dealwright.session import broadcast_if_small, materialize, union_all
from dealwright.sources.events import moves, extract_stage_changes

_TRANSITION_COLUMNS = [
    "from_pipeline_id",
    "from_status_id",
    "to_pipeline_id",
    "to_status_id",
]


def stage_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and distinct leads for each pair of source and target stages."""
    return (
        extract_stage_changes(events)
        .filter(col("to_status_id").isNotNull())
        .groupBy(*_TRANSITION_COLUMNS)
        .agg(
            count("*").alias("move_count"),
            count_distinct("lead_id").alias("lead_count"),
        )
    )


def stage_dwell_time(events: DataFrame) -> DataFrame:
    """Count finished and open visits per stage, with the exact mean and median dwell time."""
    newest_first = [desc("created_at"), desc("event_id")]
    stage_visits = with_lag(
        moves(events), "lead_id", newest_first, "created_at", "left_at"
    )
    duration = (col("left_at") - col("created_at")).alias("seconds")
    histogram = materialize(
        stage_visits.groupBy(*crm.STAGE_KEY, duration).agg(count("*").alias("stays"))
    )

    is_finished = col("seconds").isNotNull()
    totals = histogram.groupBy(*crm.STAGE_KEY).agg(
        F.sum(when(is_finished, col("stays")).otherwise(0)).alias("finished_stays"),
        F.sum(when(is_finished, 0).otherwise(col("stays"))).alias("open_stays"),
        F.sum(col("seconds").cast("decimal(19)") * col("stays")).alias("total"),
    )
    medians = exact_medians(
        histogram.filter(is_finished), crm.STAGE_KEY, "seconds", "stays"
    )
    return totals.join(medians, crm.STAGE_KEY, "left").select(
        *crm.STAGE_KEY,
        "finished_stays",
        "open_stays",
        try_divide(col("total").cast("double"), "finished_stays").alias("mean_seconds"),
        col("median").alias("median_seconds"),
    )


def funnel_conversion(
    leads: DataFrame, statuses: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the non-deleted leads in each pipeline that ever reached or passed each stage.

    Moving to the lost stage does not count as progress.
    """
    stages = statuses.selectExpr(
        "pipeline_id", "id AS status_id", "sort AS stage_sort"
    ).filter(~crm.is_lost() & col("stage_sort").isNotNull())
    current_stages = leads.filter(crm.is_live()).selectExpr(
        "id AS lead_id", *crm.STAGE_KEY, "true AS is_stored"
    )
    stage_pair = array(_stage_struct("from"), _stage_struct("to"))
    visited_stages = extract_stage_changes(events).select("lead_id", inline(stage_pair))

    # The is_stored flag marks the pipeline each lead counts toward, avoiding a join on lead_id.
    furthest_stage_counts = (
        union_all([current_stages, visited_stages])
        .join(broadcast_if_small(stages), crm.STAGE_KEY, "left")
        .groupBy("lead_id", "pipeline_id")
        .agg(
            F.max("stage_sort").alias("stage_sort"),
            bool_or("is_stored").alias("is_stored"),
        )
        .filter("is_stored")
        .groupBy("pipeline_id", "stage_sort")
        .agg(count("*").alias("leads"))
    )
    pipeline_window = Window.partitionBy("pipeline_id")
    reached_count = F.sum("leads").over(
        pipeline_window.orderBy(desc_nulls_last("stage_sort"))
    )
    return (
        union_all([stages.withColumn("leads", lit(0)), furthest_stage_counts])
        .withColumn("reached_count", reached_count)
        .withColumn(
            "reach_rate",
            try_divide("reached_count", F.sum("leads").over(pipeline_window)),
        )
        .filter(col("status_id").isNotNull())
        .drop("leads")
    )


def stage_counts_month_end(events: DataFrame) -> DataFrame:
    """Count the leads in each stage at the end of every month.

    A lead's last transition in a month contributes +1 to its new stage and -1 to its previous
    month-end stage. Only per-stage running totals are exploded across months, not individual leads.
    """
    month_end_stages = (
        moves(events)
        .groupBy("lead_id", utc_month(col("created_at")).alias("month"))
        .agg(
            max_by(struct(*crm.STAGE_KEY), struct("created_at", "event_id")).alias(
                "entered"
            )
        )
    )
    previous_stage = lag("entered").over(Window.partitionBy("lead_id").orderBy("month"))
    deltas = materialize(
        month_end_stages.withColumn("left", previous_stage)
        .selectExpr("month", "stack(2, entered, 1, `left`, -1) AS (stage, change)")
        .filter(col("stage").isNotNull())
        .groupBy("stage", "month")
        .agg(F.sum("change").alias("change"))
    )
    stage_window = Window.partitionBy("stage").orderBy("month")
    valid_until = coalesce(
        add_months(lead("month").over(stage_window), -1),
        deltas.agg(F.max("month")).scalar(),
    )
    return (
        deltas.withColumn("lead_count", F.sum("change").over(stage_window))
        .withColumn("until", valid_until)
        .filter("lead_count > 0")
        .withColumn("report_month", explode(month_range(col("month"), col("until"))))
        .select("report_month", "stage.*", "lead_count")
    )


def stage_win_probability(events: DataFrame) -> DataFrame:
    """Compute each stage's win probability, modeling observed transitions as a Markov chain."""
    transitions = materialize(
        stage_transitions(events)
        .filter(col("from_status_id").isNotNull())
        .select(
            _stage_struct("from").alias("source"),
            _stage_struct("to").alias("target"),
            "lead_count",
        )
    )
    stages = (
        transitions.select(explode(array("source", "target")).alias("state"))
        .distinct()
        .withColumn("is_goal", col("state.status_id") == crm.WON_STATUS_ID)
    )
    open_stage_transitions = transitions.filter(
        ~col("source.status_id").isin(crm.WON_STATUS_ID, crm.LOST_STATUS_ID)
    )
    probabilities = compute_absorption_probabilities(
        stages, open_stage_transitions.withColumnRenamed("lead_count", "weight")
    )
    return probabilities.select("state.*", col("chance").alias("win_probability"))


def stage_contradictions(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Return non-deleted leads whose stage disagrees with the event log as of their last update."""
    current_stages = leads.filter(crm.is_live()).selectExpr(
        "id AS lead_id", "updated_at AS created_at", *crm.STAGE_KEY
    )
    transitions = moves(events).select(
        "lead_id",
        "created_at",
        "event_id",
        struct("event_id", *crm.STAGE_KEY).alias("move"),
    )
    # The lead's own row has a null event id, so it sorts after transitions in the same second.
    order_by = ["created_at", asc_nulls_last("event_id")]
    timeline = forward_fill(
        union_all([current_stages, transitions]), "lead_id", order_by, "move"
    )
    stage_matches = "pipeline_id <=> move.pipeline_id AND status_id <=> move.status_id"
    return timeline.filter(
        f"event_id IS NULL AND move IS NOT NULL AND NOT ({stage_matches})"
    ).selectExpr(
        "lead_id",
        *crm.STAGE_KEY,
        "move.event_id",
        "move.pipeline_id AS event_pipeline_id",
        "move.status_id AS event_status_id",
    )


def _stage_struct(prefix: str) -> Column:
    return struct(*(col(f"{prefix}_{name}").alias(name) for name in crm.STAGE_KEY))
