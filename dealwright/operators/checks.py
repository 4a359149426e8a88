"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from dealwright.operators.salted import salted_join

# In a pre-aggregated table, the column holding the number of source rows each row represents.
TALLIED = "tallied_rows"


def row_count(df: DataFrame) -> Column:
    """Return an aggregate that counts rows, or sums the counts of a pre-aggregated table."""
    return F.sum(TALLIED) if TALLIED in df.columns else count("*")


def find_null_values(
    df: DataFrame, key: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return the row key and ``column_name`` for each null in a required column."""
    null_cols = array(*(when(col(name).isNull(), name) for name in required_cols))
    return df.select(key, explode(array_compact(null_cols)).alias("column_name"))


def find_duplicate_keys(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicated non-null values with their number of ``occurrences``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*group_cols, column)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_orphan_rows(
    df: DataFrame, key: str, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return rows whose non-null foreign key is missing from the single-column ``parent_keys``."""
    non_null_df = df.filter(col(column).isNotNull())
    return salted_join(
        non_null_df, parent_keys.toDF(column), column, member=key, how="left_anti"
    )


def find_missing_parent_keys(
    df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return orphaned foreign keys with their ``occurrences``; cheaper than `find_orphan_rows`."""
    counts = df.filter(col(column).isNotNull()).groupBy(column).agg(row_count(df))
    return counts.toDF(column, "occurrences").join(
        parent_keys.toDF(column), column, "left_anti"
    )


def compute_reconciliation_totals(
    report: DataFrame, count_column: str, fact: DataFrame
) -> DataFrame:
    """Return one row with the summed counts (``mart_total``) and fact row count (``fact_total``)."""
    mart_total = report.agg(coalesce(F.sum(count_column), lit(0)).alias("mart_total"))
    return mart_total.withColumn("fact_total", fact.agg(count("*")).scalar())


def find_count_mismatch(
    report: DataFrame, count_column: str, fact: DataFrame
) -> DataFrame:
    """Return the reconciliation totals if they differ, meaning a join lost or duplicated rows."""
    mismatch = when(col("mart_total") != col("fact_total"), array(struct("*")))
    # Use a generator: a filter would be pushed down into the subquery, making it run twice.
    return compute_reconciliation_totals(report, count_column, fact).select(
        inline(mismatch)
    )
