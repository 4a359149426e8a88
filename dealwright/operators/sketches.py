"""Single-pass approximate aggregations that shuffle only small, fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from dealwright.functions.variant import quoted

# A distinct-count sketch has 2**13 registers, for a standard error of about 1.1%.
DISTINCT_SKETCH_BITS = 13

# A frequent-items sketch that tracks n keys overcounts by less than 3/n of all rows.
_FREQUENT_ITEMS_ERROR = 3

# Per-task sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any type."""
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count and approximate distinct count of each atomic column."""
    profiles = []
    for field in df.schema:
        if isinstance(field.dataType, AtomicType):
            column = col(quoted(field.name))
            profiles.append(
                struct(
                    lit(field.name).alias("column_name"),
                    count("*").alias("row_count"),
                    count_if(column.isNull()).alias("null_count"),
                    hll_sketch_estimate(distinct_sketch(column)).alias(
                        "distinct_estimate"
                    ),
                )
            )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_heavy_hitters(
    df: DataFrame, key_cols: Sequence[str], share: float
) -> DataFrame:
    """Return the keys that account for more than ``share`` of all rows, with a ``row_estimate``.

    There are no false negatives. Estimates never undercount, and overcount by less than a quarter
    of the threshold, so keys as low as three quarters of the threshold may also be returned.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    top_k = math.ceil(2 / share)
    items_df = df.select(to_json(struct(*key_cols)).alias("item"))
    # Merging zero sketches raises an error, so add a null placeholder in case the input is empty.
    items_df = items_df.union(df.sparkSession.sql("SELECT CAST(NULL AS string)"))
    merged_df = (
        items_df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
            count("item").alias("total"),
        )
        .selectExpr(
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            "sum(total) AS total",
        )
    )
    return (
        merged_df.selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("item").isNotNull() & (col("count") > col("total") * share))
        .withColumn("key", from_json("item", df.select(*key_cols).schema))
        .select("key.*", col("count").alias("row_estimate"))
    )
