"""Schema evolution: map JSON records with an unknown schema onto the existing tables.

A new field becomes a nullable column with its most frequent value type. An existing column never
changes type: incompatible values go to a sibling column such as ``price__v_text``.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dealwright.functions import variant
from dealwright.operators.nested import (
    SCALAR_ITEM_COLUMN,
    SEPARATOR,
    TableLayout,
    path_name,
)
from dealwright.operators.shapes import Leaf

KeyPath = tuple[str, ...]

# Sibling column name suffix for each value type.
SIBLING_SUFFIX = {
    "string": "__v_text",
    "bigint": "__v_bigint",
    "double": "__v_double",
    "boolean": "__v_bool",
}


def evolve_layout(
    table: str,
    leaves: Sequence[Leaf],
    existing_schemas: Mapping[str, StructType],
    coerced_cols: Collection[str] = (),
    reserved: Collection[str] = (),
) -> tuple[TableLayout, dict[str, int]]:
    """Return the table layout for records with these leaves, and their row count per table.

    Args:
        table: The root table's name.
        leaves: The output of `collect_leaves` for the records.
        existing_schemas: The schemas of the existing tables, by table name.
        coerced_cols: The ``table.column`` names that accept values coerced from another JSON type.
        reserved: Column names that source fields must not use.
    """
    table_names = _NameAllocator(existing_schemas)
    row_counts: dict[str, int] = {}

    def build_layout(name: str, table_leaves: Sequence[Leaf]) -> TableLayout:
        row_counts[name] = sum(
            leaf.occurrences for leaf in table_leaves if leaf.first_from <= 0
        )
        layout = _scalar_columns(
            name,
            table_leaves,
            existing_schemas.get(name, StructType()),
            coerced_cols,
            reserved,
        )
        for keys, item_leaves in sorted(_group_leaves_by_list(table_leaves).items()):
            child = build_layout(
                table_names.claim(name + SEPARATOR + path_name(keys)), item_leaves
            )
            layout.origins[child.table] = [name, *keys]
            layout.origins |= child.origins
            layout.children.append((path_name(keys), _list_expression(keys), child))
        return layout

    return build_layout(table, leaves), row_counts


def values_of_type(df: DataFrame, name: str, data_type: str) -> Column:
    """Return the field's base or sibling column with the given data type.

    Returns a typed null literal if no value of that type was ever loaded.
    """
    types = dict(df.dtypes)
    for candidate in (name, *(name + suffix for suffix in SIBLING_SUFFIX.values())):
        if types.get(candidate) == data_type:
            return col(variant.quoted(candidate))
    return lit(None).cast(data_type)


class _NameAllocator:
    """Allocates names that are unique under Spark's case-insensitive name resolution."""

    def __init__(self, existing: Collection[str], reserved: Collection[str] = ()):
        self._spelling = {name.lower(): name for name in existing}
        self._reserved = {"", *reserved}

    def claim(self, name: str) -> str:
        """Return the name, adding a deterministic hash suffix if it is reserved or collides."""
        lowercase = name.lower()
        if (
            lowercase not in self._reserved
            and self._spelling.setdefault(lowercase, name) == name
        ):
            return name
        return f"{name}{SEPARATOR}{zlib.crc32(name.encode()):08x}"


def _group_leaves_by_list(leaves: Sequence[Leaf]) -> dict[KeyPath, list[Leaf]]:
    """Group leaves by their outermost enclosing list, with paths relative to the list's items."""
    leaves_by_list = defaultdict(list)
    for leaf in leaves:
        if None in leaf.path:
            idx = leaf.path.index(None)
            item_leaf = leaf._replace(
                path=leaf.path[idx + 1 :], first_from=leaf.first_from - idx - 1
            )
            leaves_by_list[leaf.path[:idx] or (SCALAR_ITEM_COLUMN,)].append(item_leaf)
    return leaves_by_list


def _list_expression(keys: KeyPath) -> str:
    """Build the SQL expression that extracts the list at a key path.

    An item that is itself a list shares its child table with an object item's ``value`` list.
    """
    paths = [keys, ()] if keys == (SCALAR_ITEM_COLUMN,) else [keys]
    return f"coalesce({', '.join(variant.items('item', path) for path in paths)})"


def _scalar_columns(
    table: str,
    leaves: Sequence[Leaf],
    existing_schema: StructType,
    coerced_cols: Collection[str],
    reserved: Collection[str],
) -> TableLayout:
    existing_types = {
        column.name: column.dataType.simpleString() for column in existing_schema
    }
    column_names = _NameAllocator(existing_types, reserved)
    types_by_path = _types_by_path(leaves)

    # A scalar item and an object item's `value` never occur in the same row, so they share a column.
    fields: dict[KeyPath, list[Leaf]] = defaultdict(list)
    for leaf in leaves:
        if None not in leaf.path and leaf.kind in variant.SCALAR_TYPES:
            fields[leaf.path or (SCALAR_ITEM_COLUMN,)].append(leaf)

    layout = TableLayout(table)
    for keys, field_leaves in sorted(fields.items()):
        name = column_names.claim(path_name(keys))
        target_type = existing_types.get(name) or _most_frequent_type(field_leaves)
        coerce = f"{table}.{name}" in coerced_cols
        expressions_by_suffix = defaultdict(list)
        for path, source_type in sorted(
            {(leaf.path, leaf.kind) for leaf in field_leaves}
        ):
            is_only_type = types_by_path[path] <= {source_type, "null"}
            for suffix, sql in _route_to_columns(
                path, source_type, is_only_type, target_type, coerce
            ).items():
                expressions_by_suffix[suffix].append(sql)
        for suffix, expressions in expressions_by_suffix.items():
            column = column_names.claim(name + suffix)
            layout.add_column(column, f"coalesce({', '.join(expressions)})")
            if SEPARATOR in column:
                layout.origins[f"{table}.{column}"] = list(keys)
    return layout


def _route_to_columns(
    path: KeyPath, source_type: str, is_only_type: bool, target_type: str, coerce: bool
) -> dict[str, str]:
    """Return the SQL that extracts values of one type at a path, keyed by target column suffix."""

    def extract(as_type: str) -> str:
        if is_only_type:
            return variant.get("item", path, as_type)
        return variant.get_typed_scalar("item", path, source_type, as_type)

    if source_type == target_type or (coerce and target_type == "string"):
        return {"": extract(target_type)}
    if coerce and (source_type, target_type) == ("string", "bigint"):
        number = variant.digits_as_bigint(extract(source_type))
        return {
            "": number,
            SIBLING_SUFFIX[
                source_type
            ]: f"if({number} IS NULL, {extract(source_type)}, NULL)",
        }
    return {SIBLING_SUFFIX[source_type]: extract(source_type)}


def _types_by_path(leaves: Sequence[Leaf]) -> dict[tuple, set[str]]:
    """Return the value types seen at each path, including the enclosing objects and lists."""
    types = defaultdict(set)
    for leaf in leaves:
        types[leaf.path].add(leaf.kind)
        for depth, key in enumerate(leaf.path):
            types[leaf.path[:depth]].add("list" if key is None else "object")
    return types


def _most_frequent_type(leaves: Sequence[Leaf]) -> str:
    counts: Counter[str] = Counter()
    for leaf in leaves:
        counts[leaf.kind] += leaf.occurrences
    return max(variant.SCALAR_TYPES, key=counts.__getitem__)
