"""Define and run the 32 data quality checks on the eight models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from dealwright.operators import checks
from dealwright.session import materialize, union_all

FACT_TABLE = "fct_leads"


@dataclass(frozen=True)
class Expectations:
    """Data quality constraints for one model.

    Attributes:
        key: A column that must be unique and non-null.
        key_within: Columns that form a composite unique key together with ``key``.
        required: Additional columns that must be non-null.
        parent: A foreign key column and the model it references by the same column name.
        counts_deals: A column whose sum must equal the fact table's row count.
    """

    key: str | None = None
    key_within: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None
    counts_deals: str | None = None


EXPECTATIONS = {
    "stg_leads": Expectations(key="lead_id"),
    "stg_users": Expectations(key="user_id"),
    "stg_statuses": Expectations(key="status_id", key_within=("pipeline_id",)),
    "fct_leads": Expectations(
        key="lead_id",
        required=("manager_id", "pipeline_id", "status_id", "created_at"),
        parent=("manager_id", "dim_managers"),
    ),
    "dim_managers": Expectations(key="manager_id", required=("manager_name",)),
    "dim_stages": Expectations(
        key="stage_key",
        required=("pipeline_id", "status_id", "stage_name", "is_won", "is_lost"),
    ),
    "mart_leads_monthly": Expectations(
        key="created_month", required=("lead_count", "cumulative_count")
    ),
    "mart_leads_by_stage": Expectations(
        required=("manager_name", "stage_name", "stage_sort", "lead_count"),
        counts_deals="lead_count",
    ),
}


def run_checks(
    models: Mapping[str, DataFrame], tally: DataFrame | None = None
) -> DataFrame:
    """Check all eight models and return one row per check with its ``failures`` count."""
    fact_metrics = materialize(compute_model_metrics(models, FACT_TABLE, tally=tally))
    fact_row_count = fact_metrics.first().row_count
    other_metrics = [
        compute_model_metrics(models, name, fact_row_count)
        for name in EXPECTATIONS
        if name != FACT_TABLE
    ]
    return union_all([fact_metrics, *other_metrics]).drop("row_count")


def compute_model_metrics(
    models: Mapping[str, DataFrame],
    name: str,
    fact_row_count: int | None = None,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return one model's `run_checks` results, each with the model's ``row_count``.

    The checks share a single scan that aggregates by key and then sums the counts. A report's total
    is reconciled against ``fact_row_count``, computed by the fact table's checks. Only foreign key
    checks need a second scan, of either the model or its pre-aggregated counts in ``tally``.
    """
    expectations = EXPECTATIONS[name]
    df = models[name]
    required = [
        column for column in (expectations.key, *expectations.required) if column
    ]
    key_counts_df = df.groupBy(
        *filter(None, [expectations.key, *expectations.key_within])
    ).agg(
        F.count("*").alias("copies"),
        F.sum(expectations.counts_deals or lit(0)).alias("deals"),
        *(expr(f"count_if({column} IS NULL) AS null_{column}") for column in required),
    )
    failures = {(c, "not_null"): expr(f"coalesce(sum(null_{c}), 0)") for c in required}
    if expectations.key:
        duplicate_count_sql = f"count_if(copies > 1 AND {expectations.key} IS NOT NULL)"
        failures[expectations.key, "unique"] = expr(duplicate_count_sql)
    if expectations.counts_deals:
        count_mismatch = zeroifnull(F.sum("deals")) != fact_row_count
        failures[expectations.counts_deals, "count_preserved"] = count_mismatch.cast(
            "bigint"
        )
    metrics_df = key_counts_df.agg(
        expr("coalesce(sum(copies), 0) AS row_count"),
        *(
            count.alias(f"{column}_{check}")
            for (column, check), count in failures.items()
        ),
    )
    check_keys = list(failures)

    if expectations.parent:
        column, parent = expectations.parent
        missing_keys_df = checks.find_missing_parent_keys(
            tally or df, column, models[parent].select(column)
        )
        orphan_count = missing_keys_df.selectExpr(
            "coalesce(sum(occurrences), 0)"
        ).scalar()
        metrics_df = metrics_df.withColumn(f"{column}_relationships", orphan_count)
        check_keys.append((column, "relationships"))

    stack_args = ", ".join(
        f"'{column}', '{check}', {column}_{check}" for column, check in check_keys
    )
    return metrics_df.selectExpr(
        f"'{name}' AS model",
        f"stack({len(check_keys)}, {stack_args}) AS (column_name, check_name, failures)",
        "row_count",
    )
