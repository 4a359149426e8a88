"""Ordered window functions for skewed keys with too many rows for one task.

A regular window sends all rows of a key to one task. Here the rows are first range-partitioned into
slices of roughly equal size, and the window runs within each slice. Only a slice's last key can
continue into later slices, so they need just one boundary row from it, which is replicated to each.
This costs two shuffles, and each task holds its slice plus at most one row per earlier slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` starts each partition at a multiple of this.
IDS_PER_PARTITION = 2**33


def with_lag(
    df: DataFrame, key: str, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value_col`` per key, like ``lag``; null for a key's first row.

    Pass a descending order to get ``lead`` instead. The order must have no ties within a key.
    """
    return _apply_lookback_window(
        df, key, order_by, output_col, lag(value_col), matters=lit(True)
    )


def forward_fill(
    df: DataFrame, key: str, order_by: SortOrder, value_col: str
) -> DataFrame:
    """Fill nulls in ``value_col`` with the last preceding non-null value for the same key.

    Over a union of two tables this is an as-of join. The order must have no ties within a key.
    """
    last_non_null = last(value_col, ignorenulls=True)
    return _apply_lookback_window(
        df, key, order_by, value_col, last_non_null, matters=col(value_col).isNotNull()
    )


def _apply_lookback_window(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    output_col: str,
    window_expr: Column,
    matters: Column,
) -> DataFrame:
    """Apply a window function that needs only the last preceding row where ``matters`` is true."""
    slice_window = Window.partitionBy("_slice", key).orderBy("_position")
    return (
        _build_overlapping_slices(df, key, order_by, matters)
        .withColumn(output_col, window_expr.over(slice_window))
        .filter("_slice = _own_slice")
        .drop("_slice", "_own_slice", "_position")
    )


def _build_overlapping_slices(
    df: DataFrame, key: str, order_by: SortOrder, matters: Column
) -> DataFrame:
    """Range-partition rows into slices and replicate each boundary row to all later slices.

    A slice's boundary row is its last row where ``matters`` is true.
    """
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_target_slice = when(col("_is_last"), num_slices - 1).otherwise(
        col("_own_slice")
    )
    return (
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumn("_own_slice", spark_partition_id())
        .withColumn("_position", monotonically_increasing_id())
        .sortWithinPartitions(when(matters, col("_position")).desc_nulls_last())
        .withColumn("_is_last", monotonically_increasing_id() % IDS_PER_PARTITION == 0)
        .withColumn("_slice", explode(sequence("_own_slice", last_target_slice)))
        .drop("_is_last")
        # Hash partitioning on the slice ID would give some tasks several slices and others none.
        .repartitionById(num_slices, "_slice")
    )
