"""Normalize nested records into relational tables.

Object fields are flattened into columns named by their path, joined with ``__``. Each array becomes
a child table named by its parent table and path, with one row per element. Lineage columns are the
join keys between the tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from dealwright.functions.variant import quoted, string_literal

SEPARATOR = "__"
SCALAR_ITEM_COLUMN = "value"

LOAD_ID = "_load_id"
ROW_ID = "_row_id"
PARENT_ROW_ID = "_parent_row_id"
ROOT_ID = "_root_id"
LIST_IDX = "_list_idx"

CHILD_LINEAGE = (ROOT_ID, PARENT_ROW_ID, LIST_IDX, LOAD_ID, ROW_ID)


class LayoutError(ValueError):
    """Raised when records cannot be normalized into tables without collisions or data loss."""


@dataclass
class TableLayout:
    """The SQL expressions that build one table from an ``item`` column.

    Attributes:
        table: The table name.
        columns: The SQL expression for each column.
        children: The name, SQL expression and element layout of each array.
        origins: The source key path of each flattened name in this table or its descendants.
            Different paths can flatten to the same name.
    """

    table: str
    columns: dict[str, str] = field(default_factory=dict)
    children: list[tuple[str, str, TableLayout]] = field(default_factory=list)
    origins: dict[str, list[str]] = field(default_factory=dict)

    def add_column(self, name: str, expression: str) -> None:
        if name in self.columns:
            raise LayoutError(
                f"Two fields of {self.table} both give the column {name!r}."
            )
        self.columns[name] = expression


def path_name(keys: Sequence[str]) -> str:
    """Return the flattened name for a key path, or ``value`` for an array element itself."""
    return SEPARATOR.join(keys) if keys else SCALAR_ITEM_COLUMN


def layout_from_schema(table: str, item_type: DataType) -> TableLayout:
    """Build a table layout from a known Spark data type."""
    layout = TableLayout(table)
    for keys, leaf_type in _iter_leaf_fields(item_type):
        name = path_name(keys)
        expression = ".".join(["item", *map(quoted, keys)])
        if isinstance(leaf_type, ArrayType):
            child_layout = layout_from_schema(
                table + SEPARATOR + name, leaf_type.elementType
            )
            layout.children.append((name, expression, child_layout))
        else:
            layout.add_column(name, expression)
    return layout


def lineage_columns(
    load_id: Column, key: Column, position_cols: Sequence[str]
) -> list[Column]:
    """Build the lineage columns for root rows. ``position_cols`` must be unique within a load.

    The row ID encodes the row's source position. That makes it deterministic and unique without
    hashing, so parent and child rows still match after a task retry.
    """
    row_id = concat_ws(
        "/", load_id, *(col(name).cast("string") for name in position_cols)
    )
    return [key.alias(ROOT_ID), load_id.alias(LOAD_ID), row_id.alias(ROW_ID)]


def split_tables(df: DataFrame, layout: TableLayout) -> dict[str, DataFrame]:
    """Split rows with ``item`` and the `lineage_columns` into tables, without a shuffle.

    Any other input columns are kept in the root table.
    """
    tables: dict[str, DataFrame] = {}

    def add_table(
        items_df: DataFrame, table_layout: TableLayout, passthrough: dict[str, str]
    ) -> None:
        if table_layout.table in tables:
            raise LayoutError(f"Two lists both give the table {table_layout.table!r}.")
        flat_df = items_df.selectExpr(
            *table_layout.columns.values(), *passthrough.values()
        )
        tables[table_layout.table] = flat_df.toDF(*table_layout.columns, *passthrough)
        for name, expression, child_layout in table_layout.children:
            child_df = items_df.selectExpr(
                ROOT_ID,
                LOAD_ID,
                f"{passthrough[ROW_ID]} AS {PARENT_ROW_ID}",
                f"posexplode({expression}) AS ({LIST_IDX}, item)",
            )
            row_id = f"concat_ws('/', {PARENT_ROW_ID}, {string_literal(name)}, string({LIST_IDX}))"
            add_table(
                child_df,
                child_layout,
                {column: column for column in CHILD_LINEAGE} | {ROW_ID: row_id},
            )

    add_table(
        df, layout, {name: name for name in df.columns if name not in ("item", ROOT_ID)}
    )
    return tables


def split_typed_records(
    df: DataFrame, table: str, load_id: Column, key: str, position_cols: Sequence[str]
) -> dict[str, DataFrame]:
    """Split a DataFrame with struct and array columns into its root and child tables."""
    lineage = lineage_columns(load_id, col(key), position_cols)
    items_df = df.select(struct("*").alias("item"), *lineage)
    return split_tables(items_df, layout_from_schema(table, df.schema))


def with_child_array(
    parent_df: DataFrame, child_df: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add each parent's child values as an array in their original order, empty if it has none.

    Collecting is safe because each group is one array of one source record, so it already fit in
    a single row before the split.
    """
    sorted_items = sort_array(collect_list(struct(LIST_IDX, value.alias("value"))))
    arrays_df = child_df.groupBy(col(PARENT_ROW_ID).alias(ROW_ID)).agg(
        sorted_items["value"].alias(output_col)
    )
    joined_df = parent_df.drop(output_col).join(arrays_df, ROW_ID, "left")
    return joined_df.withColumn(output_col, coalesce(output_col, array()))


def _iter_leaf_fields(
    data_type: DataType, keys: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    if isinstance(data_type, StructType):
        for struct_field in data_type.fields:
            yield from _iter_leaf_fields(
                struct_field.dataType, (*keys, struct_field.name)
            )
    else:
        yield keys, data_type
