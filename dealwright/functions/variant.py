"""Strictly typed JSON parsing with Spark's VARIANT type.

Spark's built-in casts are lenient: ``"12"``, ``12.5`` and ``true`` all become integers. These
expressions distinguish between JSON types. They are built as SQL strings because a load generates
hundreds of them, and Spark accepts a whole select list of strings in a single call.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

Path = Sequence[str | int]

SCALAR_TYPES = ("string", "double", "bigint", "boolean")

# Path to the document within the result of `parse`.
DOCUMENT_PATH = (0,)

# JSON allows duplicate object keys. Spark rejects them by default; this keeps the last value.
ALLOW_DUPLICATE_KEYS = ("spark.sql.variant.allowDuplicateKeys", "true")

# Maps the prefix of each Spark variant type name to the type name used in this module.
_TYPE_BY_PREFIX = (
    "map('STR', 'string', 'BIG', 'bigint', 'VOI', 'null', 'BOO', 'boolean',"
    " 'DEC', 'double', 'DOU', 'double', 'OBJ', 'object', 'ARR', 'list')"
)
# Randomized so that input text cannot accidentally end with the sentinel.
_END_SENTINEL = uuid.uuid4().hex
_PLAIN_KEY = re.compile(r"\w+", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column or table name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_string(text: str) -> str:
    """Quote and escape a string for SQL contexts that do not accept an expression."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literal(text: str) -> str:
    """Encode any string as a SQL literal that is unaffected by parser settings."""
    if _PLAIN_KEY.fullmatch(text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def parse(json_expr: str) -> str:
    """Parse JSON text into a two-element array: the document and an end sentinel.

    Spark ignores anything after the first JSON value, so a valid body followed by an error page
    would be accepted. Wrapping it in an array prevents this; `is_valid` checks for the sentinel.
    """
    return f"""try_parse_json(concat('[', {json_expr}, ',"{_END_SENTINEL}"]'))"""


def is_valid(parsed_expr: str) -> str:
    """Check that the input to `parse` was exactly one JSON value. The result is never null."""
    return f"({get(parsed_expr, (1,), 'string')} <=> '{_END_SENTINEL}')"


def get(expr: str, path: Path = (), as_type: str = "variant") -> str:
    """Extract and leniently cast the value at a path of keys and indexes; null if it is missing."""
    json_path = ""
    for segment in path:
        if isinstance(segment, int):
            json_path += f"[{segment}]"
        elif _PLAIN_KEY.fullmatch(segment):
            json_path += f".{segment}"
        else:
            map_expr = (
                f"try_variant_get({expr}, '${json_path}', 'map<string, variant>')"
            )
            expr = f"{map_expr}[{string_literal(segment)}]"
            json_path = ""
    if not json_path and as_type == "variant":
        return expr
    return f"try_variant_get({expr}, '${json_path}', '{as_type}')"


def items(expr: str, path: Path = ()) -> str:
    """Extract the JSON array at a path as an array of variants; null for any other type."""
    return get(expr, path, "array<variant>")


def is_object(expr: str, path: Path = ()) -> str:
    return f"({get(expr, path, 'struct<>')} IS NOT NULL)"


def kind(expr: str, path: Path = ()) -> str:
    """Get the JSON type: one of `SCALAR_TYPES`, 'null', 'object' or 'list'; SQL null if missing.

    A number is a 'bigint' only if it has no fraction or exponent and fits in 64 bits.
    """
    return f"{_TYPE_BY_PREFIX}[left(schema_of_variant({get(expr, path)}), 3)]"


def has_scalar_type(expr: str, path: Path, scalar_type: str) -> str:
    """Check that the value at a path has the given type without casting. Never null."""
    if scalar_type == "double":
        return f"({kind(expr, path)} <=> 'double')"
    return f"(schema_of_variant({get(expr, path)}) <=> '{scalar_type.upper()}')"


def get_typed_scalar(
    expr: str, path: Path, scalar_type: str, as_type: str | None = None
) -> str:
    """Extract a scalar that passes `has_scalar_type`, else null. Cast to ``as_type`` if given."""
    scalar = get(expr, path, as_type or scalar_type)
    return f"if({has_scalar_type(expr, path, scalar_type)}, {scalar}, NULL)"


def digits_as_bigint(expr: str) -> str:
    """Cast a string of 1 to 18 ASCII digits, which cannot overflow, to bigint; otherwise null."""
    condition = f"length({expr}) BETWEEN 1 AND 18 AND {expr} NOT RLIKE '[^0-9]'"
    return f"if({condition}, try_cast({expr} AS bigint), NULL)"
