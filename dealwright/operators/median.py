"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor

from dealwright.session import broadcast_if_small, materialize

# Values are first binned into bands of this width. Two years in seconds is about 8,000 bands.
BAND_WIDTH = 8192


def exact_medians(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` per group from one row per integer value and its frequency.

    Spark's ``percentile`` collects a group's distinct values in one task. This instead finds the
    bands that contain the middle ranks, then sorts only the values in those bands. For an even
    count, the median is the mean of the two middle values. Group columns must not be null.
    """
    banded_df = histogram.select(
        *group_cols,
        col(value_col).alias("value"),
        col(weight_col).alias("weight"),
        floor(col(value_col) / BAND_WIDTH).alias("band"),
    )
    group_window = Window.partitionBy(*group_cols)
    contains_median_rank = (
        "through >= (total + 1) div 2 AND through - weight <= total div 2"
    )
    median_bands_df = materialize(
        banded_df.groupBy(*group_cols, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("through", F.sum("weight").over(group_window.orderBy("band")))
        .withColumn("total", F.sum("weight").over(group_window))
        .filter(contains_median_rank)
        .selectExpr(*group_cols, "band", "total", "through - weight AS before_band")
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy("value")
    return (
        banded_df.join(broadcast_if_small(median_bands_df), [*group_cols, "band"])
        .withColumn("through", col("before_band") + F.sum("weight").over(band_window))
        .filter(contains_median_rank)
        .groupBy(*group_cols)
        .agg(avg("value").alias("median"))
    )
