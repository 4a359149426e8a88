"""Infer the schema of JSON records: their paths, value types and occurrence counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count,
    every,
    expr,
    lit,
    struct,
    when,
)

from dealwright.functions import variant
from dealwright.operators.nested import SCALAR_ITEM_COLUMN, SEPARATOR
from dealwright.session import materialize

# Initial traversal depth. It is doubled until every leaf is reached.
INITIAL_DEPTH = 5

# Type labels used in the schema drift report.
_JSON_KINDS = {"bigint": "number", "double": "number", "string": "text"}


class Leaf(NamedTuple):
    """A summary of the leaf values at one path: scalars, nulls and empty objects or arrays.

    Attributes:
        path: The key path to the values, with None for each array level.
        kind: See `variant.kind`.
        first_from: The minimum path depth at which these values are the first leaf of their
            subtree. Every record and array element has exactly one first leaf, so leaf counts
            also give row counts.
        occurrences: The number of values.
    """

    path: tuple[str | None, ...]
    kind: str
    first_from: int
    occurrences: int

    @classmethod
    def of(cls, row: Row) -> Leaf:
        return cls(tuple(row.path), row.kind, row.first_from, row.occurrences)


def collect_leaves(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    agg_exprs: Sequence[Column] = (),
    filter_leaves: Callable[[DataFrame], DataFrame] = lambda leaves_df: leaves_df,
) -> list[Row]:
    """Collect one row per group and `Leaf` of the variant column ``record``.

    The result size depends on the schema, not the record count. Null records have a null kind.
    ``filter_leaves`` can drop rows before they are collected to the driver.
    """
    depth = INITIAL_DEPTH
    while True:
        rows = filter_leaves(
            _count_leaves_to_depth(df, depth, group_cols, agg_exprs)
        ).collect()
        if not any(row.goes_deeper for row in rows):
            return rows
        depth *= 2


def infer_columns(df: DataFrame) -> DataFrame:
    """Infer the tables, columns and data types needed to store each entity's records."""
    depth = INITIAL_DEPTH
    leaves_df = materialize(_count_leaves_to_depth(df, depth, ["entity"]))
    while not leaves_df.filter("goes_deeper").isEmpty():
        depth *= 2
        leaves_df = materialize(_count_leaves_to_depth(df, depth, ["entity"]))

    def all_kinds_in(*kinds: str) -> Column:
        return every(col("kind").isin(*kinds))

    data_type = (
        when(all_kinds_in("boolean"), "boolean")
        .when(all_kinds_in("bigint"), "bigint")
        .when(all_kinds_in("bigint", "double"), "double")
        .otherwise("string")
    )
    return (
        leaves_df.filter(col("kind").isin(*variant.SCALAR_TYPES))
        .withColumn("place", _resolve_table_and_column(col("entity"), col("path")))
        .groupBy("place.table_name", "place.column_name")
        .agg(data_type.alias("data_type"), F.sum("occurrences").alias("value_count"))
    )


def field_drift(df: DataFrame) -> DataFrame:
    """Report the record count and first and last poll per entity, top-level field and JSON type."""
    fields_df = df.lateralJoin(
        df.sparkSession.tvf.variant_explode(col("record").outer())
    )
    return (
        fields_df.selectExpr(
            "entity",
            "poll_no",
            "key AS field_name",
            f"{variant.kind('value')} AS json_kind",
        )
        .groupBy("entity", "field_name", "json_kind", "poll_no")
        .count()
        .replace(_JSON_KINDS, subset="json_kind")
        .groupBy("entity", "field_name", "json_kind")
        .agg(
            F.sum("count").alias("record_count"),
            F.min("poll_no").alias("first_poll_no"),
            F.max("poll_no").alias("last_poll_no"),
        )
    )


def _count_leaves_to_depth(
    df: DataFrame,
    depth: int,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Explode every record to ``depth`` levels in one stage and count the resulting nodes."""
    children_df = df.sparkSession.tvf.variant_explode_outer(col("node").outer())
    passthrough_cols = [name for name in df.columns if name != "record"]
    nodes_df = df.selectExpr(
        *passthrough_cols, "record AS node", "0 AS steps", "0 AS first_from"
    )
    key_cols: list[str] = []
    for level in range(1, depth + 1):
        # A leaf has no children, so it passes through the remaining levels unchanged.
        nodes_df = nodes_df.lateralJoin(children_df).selectExpr(
            *passthrough_cols,
            *key_cols,
            f"key AS key_{level}",
            "coalesce(value, node) AS node",
            f"if(pos IS NULL, steps, {level}) AS steps",
            f"if(pos > 0, {level}, first_from) AS first_from",
        )
        key_cols.append(f"key_{level}")
    kind = expr(variant.kind("node")).alias("kind")
    return (
        nodes_df.groupBy(*group_cols, *key_cols, "steps", "first_from", kind)
        .agg(count("*").alias("occurrences"), *agg_exprs)
        .selectExpr(
            f"* EXCEPT ({', '.join(key_cols)}, steps)",
            f"slice(array({', '.join(key_cols)}), 1, steps) AS path",
            f"steps = {depth} AND kind IN ('object', 'list') AS goes_deeper",
        )
    )


def _resolve_table_and_column(root_table: Column, path: Column) -> Column:
    """Map a path to its table and column: keys extend the column name, arrays start a child table."""

    def make_location(table: Column, column: Column) -> Column:
        return struct(table.alias("table_name"), column.alias("column_name"))

    def get_column_name(location: Column) -> Column:
        return coalesce(location["column_name"], lit(SCALAR_ITEM_COLUMN))

    def append_key(acc: Column, key: Column) -> Column:
        array_location = make_location(
            concat_ws(SEPARATOR, acc["table_name"], get_column_name(acc)), key
        )
        field_location = make_location(
            acc["table_name"], concat_ws(SEPARATOR, acc["column_name"], key)
        )
        return when(key.isNull(), array_location).otherwise(field_location)

    initial = make_location(root_table, lit(None).cast("string"))
    return aggregate(
        path,
        initial,
        append_key,
        lambda acc: make_location(acc["table_name"], get_column_name(acc)),
    )
