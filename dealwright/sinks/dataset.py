"""A root table and its child tables, stored as immutable Parquet directories.

Plain Parquet has no upsert, and rewriting a large table for every small batch would dominate the
cost of a load. Instead, each write adds one *part* containing only that batch, and keyed datasets
use merge-on-read to drop rows superseded by a later part. The first part, the *base*, is bucketed
by key, so the merge only shuffles the later (delta) parts.
"""

from __future__ import annotations

import dataclasses
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cache

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, greatest, least, lit, spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

from dealwright.files import Folder
from dealwright.functions.times import SECONDS_PER_DAY, utc_day
from dealwright.functions.variant import quoted
from dealwright.operators.nested import ROOT_ID, LayoutError
from dealwright.session import (
    map_concurrently,
    is_small,
    create_local_df,
    materialize,
    union_all,
)
from dealwright.sinks import buckets
from dealwright.sinks.buckets import BucketSpec

# Partition columns. A Hive metastore cannot filter on names that start with an underscore.
PART_COLUMN = "stored_part"
DAY_COLUMN = "stored_day"

# Part counts above which the newest parts are compacted. The keyed limit is lower because reads
# join against the parts, whereas append-only parts only grow the file listing and the commit file.
MAX_KEYED_PARTS = 16
MAX_APPENDED_PARTS = 256

# When partitioning by day, this many input tasks share one output file per day.
TASKS_PER_DAY_FILE = 16

# Cursor values are clamped to the years 1900 to 9999 when deriving the day partition.
DATE_RANGE_EPOCH_SECONDS = (-2_208_988_800, 253_402_300_799)


@dataclass(frozen=True)
class Part:
    """The output of one write, with a directory per table written. IDs sort in write order.

    Attributes:
        size: Size of the root table's files, in bytes.
        memory_size: In-memory size of the part's largest table, in bytes. Only measured for
            parts that follow a bucketed base.
    """

    id: str
    tables: Sequence[str] = field(hash=False)
    size: int
    high_water: int | None
    buckets: int = 0
    memory_size: int = 0


type Parts = tuple[Part, ...]


def fits_in_one_bucket(parts: Parts) -> bool:
    """Return whether the parts fit in one bucket, making their keys safe to broadcast.

    Spark's own estimate uses the compressed file size and could broadcast millions of keys.
    """
    size = sum(part.memory_size or part.size for part in parts)
    return size <= buckets.BUCKET_BYTES and all(part.buckets <= 1 for part in parts)


@dataclass(frozen=True)
class Dataset:
    """An immutable snapshot of a root table and its child tables.

    Writing returns a new snapshot and leaves this one readable. The new snapshot is not visible
    to other readers until `Warehouse.commit` publishes it.

    Attributes:
        folder: Root directory of the destination.
        name: Name of the root table.
        key: Upsert key columns. A new row replaces the matching stored row and all its child
            rows. Only composite keys may contain nulls. Without a key, writes append.
        cursor: Integer column whose maximum stored value is the `high_water` mark.
        day_column: If set, the root table is partitioned by the cursor's UTC day in this column.
        version: If set, the row with the highest values in these columns is kept for each key,
            regardless of write order. Versioned datasets have no child tables.
        is_archive: Whether files are rewritten only by an explicit call to `compacted`.
        origins: Source field of each flattened table or column name, used by the loader.
    """

    folder: Folder
    name: str
    key: Sequence[str] = ()
    cursor: str | None = None
    day_column: str | None = None
    version: Sequence[str] = ()
    is_archive: bool = False
    schemas: Mapping[str, StructType] = field(default_factory=dict)
    parts: Sequence[Part] = ()
    origins: Mapping[str, list[str]] = field(default_factory=dict)

    @property
    def high_water(self) -> int | None:
        return max(
            (p.high_water for p in self.parts if p.high_water is not None), default=None
        )

    def read(self, table: str | None = None) -> DataFrame:
        """Return the current rows of the root table or the given child table."""
        table = table or self.name
        scan = cache(self._scan_parts)

        def read_layer(
            stored_parts: Parts, superseding_groups: list[Parts]
        ) -> DataFrame:
            df = scan(table, stored_parts).alias("stored")
            is_replaced = self.replaced_condition(table)
            for parts in superseding_groups:
                superseding_df = scan(self.name, parts).alias("rival")
                if not fits_in_one_bucket(parts):
                    superseding_df = superseding_df.hint("merge")
                df = df.join(superseding_df, expr(is_replaced), "left_anti")
            return df.drop(PART_COLUMN)

        return union_all(read_layer(*layer) for layer in self.layers(table))

    def layers(self, table: str) -> list[tuple[Parts, list[Parts]]]:
        """Pair each group of parts scanned together with the groups that can supersede its rows.

        A bucketed base forms its own group. It can only supersede rows if `version` is set.
        """
        base = tuple(self.parts[:1])
        deltas = tuple(self.parts[1:])
        if not (self.key and deltas):
            return [(tuple(self.parts_of(table)), [])]
        # Join the base first so that its buckets determine the partitioning of both joins.
        superseding_groups = [base] * bool(self.version) + [deltas] * (len(deltas) > 1)
        layers = [(base, [deltas]), (deltas, superseding_groups)]
        table_layers = [
            (tuple(p for p in parts if table in p.tables), groups)
            for parts, groups in layers
        ]
        return [layer for layer in table_layers if layer[0]] or [((), [])]

    def rows_with_keys_of(self, batch_df: DataFrame) -> DataFrame:
        """Semi-join the current root rows to the batch's keys, partitioned to match any buckets."""
        keys_df = batch_df.select(*map(quoted, self.key))
        if bucket_spec := self.buckets_of(self.name, self.parts):
            keys_df = bucket_spec.arranged(keys_df)
        return self.read().join(keys_df, list(self.key), "left_semi")

    def boundary_keys(self, key: str) -> DataFrame:
        """Return the keys at the high-water mark, scanning only partitions that can contain them.

        There are usually only a few. Keys from large partitions are materialized so that their
        actual size is known and a batch can be joined to them without a shuffle.
        """
        high_water = self.high_water
        folders = [
            self.part_folder(self.name, p)
            for p in self.parts
            if p.high_water == high_water
        ]
        if self.day_column:
            clamped_seconds = sorted([*DATE_RANGE_EPOCH_SECONDS, high_water])[1]
            day = date(1970, 1, 1) + timedelta(days=clamped_seconds // SECONDS_PER_DAY)
            folders = [f"{folder}/{self.day_column}={day}" for folder in folders]
        boundary_df = self._scan(self.name, folders).filter(
            f"{quoted(self.cursor)} = {high_water}"
        )
        keys_df = boundary_df.select(quoted(key))
        return keys_df if is_small(keys_df) else materialize(keys_df.distinct())

    def write(
        self, tables: Mapping[str, DataFrame] | DataFrame, high_water: int | None = None
    ) -> Dataset:
        """Write a batch, given as the root DataFrame or as root and child tables by name.

        For a keyed dataset this is an upsert, and keys must be unique within the batch. Pass the
        batch's maximum cursor value as ``high_water``, if known, to skip computing it on write.
        """
        tables = {self.name: tables} if isinstance(tables, DataFrame) else dict(tables)
        updated = self._add_part(tables, high_water, after=self.parts)
        if updated._outgrew_buckets():
            return updated._folded_from(0)
        max_parts = MAX_KEYED_PARTS if self.key else MAX_APPENDED_PARTS
        needs_compaction = len(updated.parts) > max_parts and not self.is_archive
        return updated.compacted() if needs_compaction else updated

    def emptied(self) -> Dataset:
        """Return a copy with no rows, tables or high-water mark."""
        return dataclasses.replace(self, schemas={}, parts=(), origins={})

    def replace(self, tables: Mapping[str, DataFrame] | DataFrame) -> Dataset:
        """Overwrite the dataset's contents with a batch."""
        return self.emptied().write(tables)

    def widened(self, schemas: Mapping[str, StructType]) -> Dataset:
        """Return a copy with new tables and nullable columns merged into its schemas."""
        merged = dict(self.schemas)
        for table, schema in schemas.items():
            columns = {column.name: column for column in merged.get(table, ())}
            for column in schema.toNullable():
                if columns.setdefault(column.name, column).dataType != column.dataType:
                    raise LayoutError(
                        f"The stored column {table}.{column.name} has another type."
                    )
            merged[table] = StructType(list(columns.values()))
        return dataclasses.replace(self, schemas=merged)

    def compacted(self) -> Dataset:
        """Return a snapshot with the newest parts compacted into one.

        An older part is included only once the newer parts total at least half its size, which
        avoids rewriting a large backfill for a few small batches.
        """
        start, newer_size = None, 0
        for index in reversed(range(len(self.parts))):
            if newer_size and 2 * newer_size >= self.parts[index].size:
                start = index
            newer_size += self.parts[index].size
        return self if start is None else self._folded_from(start)

    def parts_of(self, table: str) -> list[Part]:
        return [part for part in self.parts if table in part.tables]

    def table_folder(self, table: str) -> str:
        """Return the directory containing a table's parts, relative to the destination."""
        return f"data/{_encode_folder_name(self.name)}/{_encode_folder_name(table)}"

    def part_folder(self, table: str, part: Part) -> str:
        return f"{self.table_folder(table)}/{PART_COLUMN}={part.id}"

    def buckets_of(self, table: str, parts: Sequence[Part]) -> BucketSpec | None:
        """Return the table's bucket spec in the first of the given parts, or None if unbucketed."""
        if parts and parts[0].buckets:
            return BucketSpec(
                self.key[0] if table == self.name else ROOT_ID, parts[0].buckets
            )
        return None

    def replaced_condition(self, table: str) -> str:
        """Build the SQL predicate for when root row ``rival`` supersedes table row ``stored``."""
        join_keys = self.key if table == self.name else [ROOT_ID]
        equality_op = "=" if len(self.key) == 1 else "<=>"
        key_conditions = [
            f"stored.{quoted(table_key)} {equality_op} rival.{quoted(root_key)}"
            for table_key, root_key in zip(join_keys, self.key)
        ]
        older, newer = (
            ", ".join(
                f"{alias}.{quoted(name)}" for name in (*self.version, PART_COLUMN)
            )
            for alias in ("stored", "rival")
        )
        return " AND ".join([*key_conditions, f"({older}) < ({newer})"])

    def _folded_from(self, start: int) -> Dataset:
        to_compact = dataclasses.replace(self, parts=self.parts[start:])
        tables = {
            table: to_compact.read(table)
            for table in self.schemas
            if to_compact.parts_of(table)
        }
        return self._add_part(tables, to_compact.high_water, after=self.parts[:start])

    def _add_part(
        self,
        tables: dict[str, DataFrame],
        high_water: int | None,
        after: Sequence[Part],
    ) -> Dataset:
        if self.day_column:
            tables[self.name] = self._arranged_by_day(tables[self.name])
        evolved = self.widened({table: df.schema for table, df in tables.items()})
        part_number = int(self.parts[-1].id.partition("-")[0]) + 1 if self.parts else 1
        num_buckets = (
            buckets.estimate_bucket_count(tables.values())
            if len(self.key) == 1 and not after
            else 0
        )
        part = Part(
            f"{part_number:08d}-{uuid.uuid4().hex[:12]}",
            list(tables),
            0,
            None,
            num_buckets,
        )
        cursor_observation = (
            Observation() if self.cursor and high_water is None else None
        )
        size_observations = {
            table: Observation() for table in tables if self.buckets_of(table, after)
        }

        def write_table(table: str) -> None:
            df = tables[table]
            path = f"{self.folder.path}/{self.part_folder(table, part)}"
            bucket_spec = self.buckets_of(table, [part])
            is_root = table == self.name
            df = bucket_spec.arranged(df) if bucket_spec else df
            if cursor_observation and is_root:
                df = df.observe(
                    cursor_observation, F.max(quoted(self.cursor)).alias("high_water")
                )
            if table in size_observations:
                df = df.observe(
                    size_observations[table], buckets.memory_size(df.schema)
                )
            if bucket_spec:
                bucket_spec.write(df, path)
            else:
                df.write.parquet(path, partitionBy=self.day_column if is_root else None)

        map_concurrently(self.folder.spark, write_table, tables)
        if (
            cursor_observation
            and (high_water := cursor_observation.get["high_water"]) is None
        ):
            return dataclasses.replace(evolved, parts=after)
        size = self.folder.size(self.part_folder(self.name, part))
        memory_size = max(
            (obs.get["memory_size"] for obs in size_observations.values()), default=0
        )
        part = dataclasses.replace(
            part, size=size, high_water=high_water, memory_size=memory_size
        )
        return dataclasses.replace(evolved, parts=(*after, part))

    def _arranged_by_day(self, df: DataFrame) -> DataFrame:
        """Add the day column and repartition to limit small files while splitting large days."""
        min_seconds, max_seconds = map(lit, DATE_RANGE_EPOCH_SECONDS)
        day = utc_day(least(greatest(quoted(self.cursor), min_seconds), max_seconds))
        task_group = floor(spark_partition_id() / TASKS_PER_DAY_FILE)
        num_partitions = self.folder.spark.sparkContext.defaultParallelism
        return df.withColumn(self.day_column, day).repartition(
            num_partitions, self.day_column, task_group
        )

    def _outgrew_buckets(self) -> bool:
        """Return whether the delta parts are too large to process with one task per base bucket."""
        capacity_bytes = (
            sum(part.buckets for part in self.parts[:1]) * buckets.BUCKET_BYTES
        )
        return (
            0
            < capacity_bytes
            < sum(part.memory_size or part.size for part in self.parts[1:])
        )

    def _scan_parts(self, table: str, parts: Parts) -> DataFrame:
        folders = [self.part_folder(table, part) for part in parts]
        if bucket_spec := self.buckets_of(table, parts):
            path = f"{self.folder.path}/{folders[0]}"
            df = bucket_spec.read(self.folder.spark, path, self.schemas[table].fields)
            return df.withColumn(PART_COLUMN, lit(parts[0].id))
        return self._scan(table, folders)

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        spark, root = self.folder.spark, self.folder.path
        schema = StructType(
            [*self.schemas[table].fields, StructField(PART_COLUMN, StringType())]
        )
        if not folders:
            return create_local_df(spark, [], schema)
        reader = spark.read.schema(schema).option(
            "basePath", f"{root}/{self.table_folder(table)}"
        )
        return reader.parquet(*(f"{root}/{folder}" for folder in folders))


def _encode_folder_name(table: str) -> str:
    """Hex-escape all but ASCII letters, digits and ``_``, since table names come from JSON keys."""
    return re.sub(
        r"\W", lambda match: f"-{ord(match.group()):x}-", table, flags=re.ASCII
    )
