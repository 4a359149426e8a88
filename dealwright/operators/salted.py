"""Salted joins and group aggregates that avoid shuffling a skewed key to one partition.

Rows are salted by a ``member`` column that varies within a group. A group's value is replicated
only to the salts that the group uses, so hot keys are spread out without inflating small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod

# Maximum number of salt buckets per key.
NUM_SALTS = 1024


def with_group_aggregate(
    df: DataFrame, key: str, member: str, agg_expr: Column
) -> DataFrame:
    """Add an aliased aggregate over the rows that share a non-null key."""
    salted_df = _add_salt(df, member)
    salted_agg_df = (
        salted_df.groupBy(key)
        .agg(agg_expr, collect_set("_salt").alias("_salt"))
        .withColumn("_salt", explode("_salt"))
    )
    return salted_df.join(salted_agg_df, [key, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, member: str, how: str = "inner"
) -> DataFrame:
    """Join on a non-null key, salting it to avoid skew. Supports inner and all left join types."""
    salted_df = _add_salt(df, member)
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key, how)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"]).drop("_salt")


def _add_salt(df: DataFrame, member: str) -> DataFrame:
    return df.withColumn("_salt", pmod(F.hash(member), lit(NUM_SALTS)))
