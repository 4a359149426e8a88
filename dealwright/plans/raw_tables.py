"""How an entity's records become rows of its raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dealwright.entities import Entity, WriteRule
from dealwright.functions.variant import quoted, text_literal
from dealwright.operators import nested
from dealwright.operators.evolution import evolved_layout
from dealwright.operators.incremental import Cursor
from dealwright.operators.nested import Layout, LayoutError
from dealwright.operators.shapes import Leaf, collect_leaves
from dealwright.session import computed_once, local_table, union_all
from dealwright.sinks.dataset import DAY, PART, Dataset
from dealwright.sinks.warehouse import Warehouse

# Where a root row was delivered; `_list_idx` is its position in that response.
POLL_NO = "_poll_no"
RESPONSE_ID = "_response_id"

# SQL for the id of a row's root row: its load, response and position, with which every id begins.
ROOT_ROW_ID = f"substring_index({nested.ROW_ID}, '/', 3)"

_ROOT_LINEAGE = {POLL_NO: "int", RESPONSE_ID: "bigint"}
_COMMON_LINEAGE = {
    nested.LIST_IDX: "int",
    nested.LOAD_ID: "string",
    nested.ROW_ID: "string",
}
LINEAGE = (*_ROOT_LINEAGE, *nested.CHILD_LINEAGE, PART, DAY)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


class Target(NamedTuple):
    """An entity, and the version of its dataset that a load builds on."""

    entity: Entity
    dataset: Dataset


def empty_dataset(warehouse: Warehouse, entity: Entity) -> Dataset:
    """An entity's dataset before its first load: the declared tables, without rows."""
    key = [entity.key] if entity.write_rule is WriteRule.MERGE else []
    schemas = declared_schemas(entity)
    day = DAY if entity.by_day and entity.write_rule is WriteRule.APPEND else None
    return Dataset(
        warehouse.folder, entity.name, key, entity.cursor, day, schemas=schemas
    )


def stored_dataset(warehouse: Warehouse, entity: Entity) -> Dataset:
    """An entity's published dataset. A new destination has no cursor, so it is backfilled."""
    declared = empty_dataset(warehouse, entity)
    stored = warehouse.datasets.get(entity.name, declared)
    if (list(stored.key), stored.cursor) != (declared.key, declared.cursor):
        raise ValueError(
            f"{entity.name} was stored by another rule, and needs a full refresh."
        )
    return stored.widened(declared.schemas)


def declared_schemas(entity: Entity) -> dict[str, StructType]:
    """The tables and columns that exist whatever the records hold."""
    identity = {entity.key: entity.key_type} | (
        {entity.cursor: "bigint"} if entity.cursor else {}
    )
    parentage = {nested.ROOT_ID: entity.key_type, nested.PARENT_ROW_ID: "string"}
    tables = {
        table: {**columns, **parentage} for table, columns in entity.declared.items()
    }
    tables[entity.name] = {
        **identity,
        **entity.declared.get(entity.name, {}),
        **_ROOT_LINEAGE,
    }
    return {
        table: StructType(
            [
                StructField(name, _TYPES[kind])
                for name, kind in (types | _COMMON_LINEAGE).items()
            ]
        )
        for table, types in tables.items()
    }


def cursor_of(targets: Sequence[Target]) -> Cursor:
    """One cursor for the unpacked records of several entities, each with its own mark."""
    marks, boundaries = [], []
    for entity, dataset in targets:
        if entity.incremental and dataset.high_water is not None:
            name = text_literal(entity.name)
            marks.append(f"WHEN {name} THEN {dataset.high_water}L")
            record_id = f"string({quoted(entity.key)}) AS record_id"
            boundary = dataset.boundary_keys(entity.key)
            boundaries.append(boundary.selectExpr(f"{name} AS entity", record_id))
    if not marks:
        return Cursor("cursor_value")
    high_water = expr(f"CASE entity {' '.join(marks)} END")
    return Cursor("cursor_value", high_water, union_all(boundaries))


def lay_out(target: Target, leaves: Sequence[Leaf]) -> tuple[Layout, dict[str, int]]:
    """The tables for records with these leaves, and how many rows they hold for each."""
    entity, dataset = target
    layout, counts = evolved_layout(
        entity.name, leaves, dataset.schemas, entity.converted, LINEAGE
    )
    for name, keys in layout.origins.items():
        if (stored := dataset.origins.get(name, keys)) != keys:
            raise LayoutError(
                f"{name} holds the field {stored}, and {keys} gives that name too."
            )
    return layout, counts


def write_records(
    target: Target,
    records: DataFrame,
    layout: Layout,
    high_water: int | None,
    load_id: str,
) -> Dataset:
    """Write an attempt's accepted records; under the merge rule only each key's newest one."""
    cursor = cursor_of([target])
    if target.entity.write_rule is WriteRule.MERGE:
        kept = cursor.newest_accepted(records, "record_id", ["response_id", "list_idx"])
    else:
        kept = cursor.accepted(records)
    rows = _with_lineage(kept, target.entity, load_id)
    dataset = replace(
        target.dataset, origins={**target.dataset.origins, **layout.origins}
    )
    # A base is read twice: to choose its number of buckets, and to write them.
    is_base = bool(dataset.key) and not dataset.parts
    with computed_once(rows) if layout.children or is_base else nullcontext():
        return dataset.write(nested.split_tables(rows, layout), high_water)


def as_tables(records: DataFrame, entity: Entity) -> dict[str, DataFrame]:
    """Any unpacked records of an entity as its root and child tables, without storing them."""
    declared = declared_schemas(entity)
    leaves = [Leaf.of(row) for row in collect_leaves(records)]
    layout, _ = evolved_layout(entity.name, leaves, declared, entity.converted, LINEAGE)
    tables = nested.split_tables(_with_lineage(records, entity, "unstored"), layout)
    for table, schema in declared.items():
        always_there = local_table(records.sparkSession, [], schema)
        tables[table] = union_all([always_there, tables.get(table, always_there)])
    return tables


def _with_lineage(records: DataFrame, entity: Entity, load_id: str) -> DataFrame:
    key = col("record_id").cast(entity.key_type)
    return records.select(
        col("record").alias("item"),
        col("poll_no").alias(POLL_NO),
        col("response_id").alias(RESPONSE_ID),
        col("list_idx").alias(nested.LIST_IDX),
        *nested.lineage_columns(lit(load_id), key, ["response_id", "list_idx"]),
    )
