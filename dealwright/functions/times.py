"""UTC date arithmetic on Unix timestamps in seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    lit,
    month,
    sequence,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds: Column) -> Column:
    """Return the UTC date of a Unix timestamp."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """Return the first day of the UTC month containing a Unix timestamp."""
    return trunc(utc_day(epoch_seconds), "month")


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def month_range(start: Column, end: Column) -> Column:
    """Return the first day of every month between two month-start dates, inclusive."""
    month_diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    return transform(
        sequence(lit(0), month_diff), lambda offset: add_months(start, offset)
    )
