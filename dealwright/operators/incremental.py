"""Incremental loading: cursor-based filtering and deduplication to the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from dealwright.session import broadcast_if_small, materialize, union_all


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    min_tasks: int = 1,
) -> DataFrame:
    """Return the row with the highest version for each key; nulls rank lowest.

    A task sorts all the rows of its input split, which can be many times their compressed size.
    With ``min_tasks`` above one, rows are first repartitioned evenly, costing an extra shuffle.
    """
    order = [desc(name) for name in version_cols]
    if min_tasks > 1:
        num_tasks = max(min_tasks, df.sparkSession.sparkContext.defaultParallelism)
        # Salting spreads a hot key across all tasks, each of which emits only one row for it.
        salt = pmod(
            F.hash(*key_cols, *version_cols, spark_partition_id()), lit(num_tasks)
        )
        salted_df = df.withColumn("_task", salt).repartitionById(num_tasks, "_task")
        df = (
            first_per_key(salted_df, [*key_cols, "_task"], order)
            .drop("_task")
            .repartition(num_tasks, *key_cols)
        )
    return first_per_key(df, key_cols, order)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the rank filter before the shuffle as well, so a hot key sends one row per task.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class IncrementalCursor:
    """Filters a batch to the rows that are new to the target table.

    Cursors have one-second resolution. A strict comparison would lose changes made within the last
    loaded second, and an inclusive one would load that second twice. Rows below the high-water mark
    are therefore dropped, as are rows at the mark whose key is already stored with that value.

    Attributes:
        column: The batch's cursor column.
        high_water: The maximum stored cursor value. If there is none, every row is new.
        boundary_keys: The keys stored with that value, using the batch's key column names.
    """

    column: str
    high_water: Column | None = None
    boundary_keys: DataFrame | None = None

    def accepted(self, batch: DataFrame) -> DataFrame:
        return self._unseen(self._not_late(batch))

    def newest_accepted(
        self,
        batch: DataFrame,
        key: str,
        sequence_cols: Sequence[str],
        min_tasks: int = 1,
    ) -> DataFrame:
        """Return the latest accepted row per key; ties go to the last by ``sequence_cols``.

        Deduplicating before the boundary check gives the same result and avoids skew in that join.
        """
        version_cols = [self.column, *sequence_cols]
        return self._unseen(
            latest_per_key(self._not_late(batch), [key], version_cols, min_tasks)
        )

    def _not_late(self, batch: DataFrame) -> DataFrame:
        if self.high_water is None:
            return batch
        value = col(self.column)
        return batch.filter(
            (value >= self.high_water) | self.high_water.isNull() | value.isNull()
        )

    def _unseen(self, batch: DataFrame) -> DataFrame:
        if self.high_water is None:
            return batch
        key_cols = self.boundary_keys.columns
        seen = broadcast_if_small(
            self.boundary_keys.toDF(*(f"_seen_{name}" for name in key_cols))
        )
        keys_match = [col(name) == col(f"_seen_{name}") for name in key_cols]
        return batch.join(
            seen, [*keys_match, col(self.column) == self.high_water], "left_anti"
        )


def rows_with_keys_of(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key appears in a cached batch.

    The batch's key range is pushed down to the Parquet scan, which skips files outside it. Spark
    knows the size of a cached batch and broadcasts its keys if it is small, which avoids
    shuffling the target table.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    in_range = target.filter(col(key).between(lit(min_key), lit(max_key)))
    return in_range.join(batch.select(key), key, "left_semi")


def high_water_mark(df: DataFrame, key: str, cursor_col: str) -> DataFrame:
    """Return one row with the maximum cursor value and the distinct key count at that value."""
    boundary_rows = df.filter(col(cursor_col) == df.agg(F.max(cursor_col)).scalar())
    return boundary_rows.agg(
        F.max(cursor_col).alias("high_water"), count_distinct(key).alias("boundary_ids")
    )


def cursors_by_poll(df: DataFrame, cursor_col: str) -> DataFrame:
    """Return the starting ``cursor_value`` per ``poll_no``. Rows with no poll precede all polls."""
    # The window is unpartitioned, but its input has only one row per poll.
    prior_polls = Window.orderBy("poll_no").rowsBetween(Window.unboundedPreceding, -1)
    max_per_poll = df.groupBy("poll_no").agg(F.max(cursor_col).alias("newest"))
    cursors = max_per_poll.select(
        "poll_no", F.max("newest").over(prior_polls).alias("cursor_value")
    )
    return broadcast_if_small(materialize(cursors))


def classify_changes_by_cursor(
    target: DataFrame, changes: DataFrame, key: str, cursor_col: str
) -> DataFrame:
    """Classify changes from multiple polls as `IncrementalCursor` would, without loading them.

    Adds ``cursor_value``, ``accepted`` and a ``verdict``: 'new', 'late', 'boundary_seen' or
    'boundary_new'.
    """
    history = union_all(
        [target.select(key, cursor_col), changes.select(key, cursor_col, "poll_no")]
    )
    cursors = cursors_by_poll(history, cursor_col)
    boundary_rows = history.join(
        cursors.select(col("cursor_value").alias(cursor_col)), cursor_col, "left_semi"
    )
    first_seen = materialize(
        boundary_rows.groupBy(key, cursor_col).agg(
            bool_or(col("poll_no").isNull()).alias("was_stored"),
            F.min("poll_no").alias("first_poll_no"),
        )
    )
    high_water = col("cursor_value")
    verdict = (
        when(high_water.isNull() | (col(cursor_col) > high_water), "new")
        .when(col(cursor_col) < high_water, "late")
        .when(
            col("was_stored") | (col("first_poll_no") < col("poll_no")), "boundary_seen"
        )
        .otherwise("boundary_new")
    )
    return (
        changes.join(cursors, "poll_no")
        .join(broadcast_if_small(first_seen), [key, cursor_col], "left")
        .select(*changes.columns, "cursor_value", verdict.alias("verdict"))
        .withColumn("accepted", col("verdict").isin("new", "boundary_new"))
    )
