"""Apply batches of parsed records to a stored dataset using the loader's incremental cursor."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dealwright.operators.incremental import IncrementalCursor
from dealwright.operators.nested import split_typed_records
from dealwright.session import cached
from dealwright.sinks.buckets import estimate_bucket_count
from dealwright.sinks.dataset import Dataset


def poll_numbers(df: DataFrame) -> list[int]:
    """Return the distinct poll numbers in an archive, in ascending order."""
    return sorted(row.poll_no for row in df.select("poll_no").distinct().collect())


def split_by_poll(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each poll number in an archive with its batch of rows, in ascending order."""
    for poll_no in poll_numbers(df):
        yield poll_no, df.filter(col("poll_no") == poll_no)


def get_cursor(dataset: Dataset, key: str) -> IncrementalCursor:
    if dataset.high_water is None:
        return IncrementalCursor(dataset.cursor)
    return IncrementalCursor(
        dataset.cursor, lit(dataset.high_water), dataset.boundary_keys(key)
    )


def append_batch(dataset: Dataset, batch_df: DataFrame, key: str) -> Dataset:
    """Append the accepted rows. The key is only used to skip re-sent rows at the high-water mark."""
    return dataset.write(get_cursor(dataset, key).accepted(batch_df))


def merge_batch(
    dataset: Dataset, batch_df: DataFrame, arrival_order: Sequence[str]
) -> Dataset:
    """Upsert the latest accepted row for each key, breaking ties by latest arrival."""
    return dataset.write(_get_latest_accepted(dataset, batch_df, arrival_order))


def merge_batch_with_children(
    dataset: Dataset, batch_df: DataFrame, arrival_order: Sequence[str], load_id: str
) -> Dataset:
    """Upsert like `merge_batch` into a dataset that stores its arrays as child tables."""
    with cached(_get_latest_accepted(dataset, batch_df, arrival_order)) as latest_df:
        return write_with_children(dataset, latest_df, load_id)


def write_with_children(dataset: Dataset, df: DataFrame, load_id: str) -> Dataset:
    """Write records as a flat root table and one child table per array. Keys must be unique."""
    (key,) = dataset.key
    return dataset.write(
        split_typed_records(df, dataset.name, lit(load_id), key, [key])
    )


def _get_latest_accepted(
    dataset: Dataset, batch_df: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    (key,) = dataset.key
    return get_cursor(dataset, key).newest_accepted(
        batch_df, key, arrival_order, estimate_bucket_count([batch_df])
    )
