"""Column expressions for CRM business rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    transform,
    trim,
    try_divide,
)

# The closing stages shared by every funnel, and the report label for an unknown manager.
WON_STATUS_ID = 142
LOST_STATUS_ID = 143
UNKNOWN_MANAGER = "Noma'lum"

# Stages need a composite key because every funnel reuses the closing stage ids.
STAGE_KEY = ["pipeline_id", "status_id"]


def is_live() -> Column:
    """Return a predicate for non-deleted records. Rows with a null ``is_deleted`` are excluded."""
    return ~col("is_deleted")


def is_won() -> Column:
    return col("status_id") == WON_STATUS_ID


def is_lost() -> Column:
    return col("status_id") == LOST_STATUS_ID


def is_open() -> Column:
    """Return a predicate for deals that are neither won nor lost. A null stage counts as open."""
    return ~coalesce(is_won() | is_lost(), lit(False))


def stage_key(prefix: str = "") -> Column:
    """Concatenate the funnel and stage ids with a hyphen.

    The key is null if either id is null, so data quality checks can detect it.
    """
    pipeline_id, status_id = (col(prefix + name).cast("string") for name in STAGE_KEY)
    return concat(pipeline_id, lit("-"), status_id)


def manager_label() -> Column:
    return coalesce("manager_name", lit(UNKNOWN_MANAGER))


def win_rate() -> Column:
    """Return the fraction of closed deals that were won, or null if none are closed."""
    return try_divide("won_count", col("won_count") + col("lost_count"))


def field_values(field_code: str) -> Column:
    """Return a custom field's non-null values in their original order. The array is never null."""
    fields = F.filter(
        "custom_fields_values",
        lambda field: (field["field_code"] == field_code) & field["values"].isNotNull(),
    )
    values = flatten(transform(fields, lambda field: field["values"]["value"]))
    return coalesce(F.filter(values, lambda value: value.isNotNull()), array())


def first_field_value(field_code: str) -> Column:
    return get(field_values(field_code), 0)


def tag_names() -> Column:
    """Return a deal's distinct non-blank tags, lowercased and trimmed."""
    normalized = transform("_embedded.tags.name", lambda name: lower(trim(name)))
    return coalesce(
        array_distinct(F.filter(normalized, lambda name: name != "")), array()
    )
