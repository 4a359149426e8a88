"""Write globally sorted Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from dealwright.session import broadcast_if_small, materialize


def write_sorted(df: DataFrame, sort_columns: Sequence[str], path: str) -> DataFrame:
    """Write sorted, range-partitioned Parquet files and read them back.

    File ranges overlap only at their boundaries. The last sort column should be unique, so that
    rows with the same leading value can still be spread across files. The result includes each
    row's 1-based ``position`` in the global sort order.
    """
    df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    indexed_df = stored_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )

    # A row's position is its index within its file plus the row count of all preceding files,
    # so the only unpartitioned window processes just one row per file.
    file_stats_df = indexed_df.groupBy("_file").agg(
        count("*").alias("rows"), F.min(struct(*sort_columns)).alias("first")
    )
    preceding_files = Window.orderBy("first", "_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_offset = coalesce(F.sum("rows").over(preceding_files), lit(0))
    offsets_df = materialize(
        file_stats_df.select("_file", row_offset.alias("_rows_before"))
    )
    position = (col("_rows_before") + col("_row") + 1).alias("position")
    return indexed_df.join(broadcast_if_small(offsets_df), "_file").select(
        *df.columns, position
    )
