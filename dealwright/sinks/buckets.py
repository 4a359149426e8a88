"""Parquet tables bucketed and sorted by one column, so joins on that column avoid a shuffle.

Spark only supports bucketing through its catalog, so each directory is temporarily registered as a
table in the current schema while it is written or opened. The table is external, so dropping it
leaves the files in place.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, octet_length, to_json
from pyspark.sql.types import StructField, StructType

from dealwright.functions.variant import quoted, quote_string
from dealwright.session import union_all

# Target in-memory bucket size, since one task sorts a whole bucket. The file is much smaller.
BUCKET_BYTES = 256 * 2**20

# Approximate sort memory per row and per column, excluding string and nested values.
ROW_BYTES = 32
COLUMN_BYTES = 16


class BucketSpec(NamedTuple):
    column: str
    count: int

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition the DataFrame into one partition per bucket."""
        return df.repartition(self.count, quoted(self.column))

    def write(self, repartitioned_df: DataFrame, path: str) -> None:
        writer = repartitioned_df.write.bucketBy(self.count, self.column).sortBy(
            self.column
        )
        with _temp_table_name(repartitioned_df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=path)

    def read(
        self, spark: SparkSession, path: str, columns: Sequence[StructField]
    ) -> DataFrame:
        with _temp_table_name(spark) as name:
            create_external_table(spark, name, path, columns, self.layout)
            return spark.table(name)

    @property
    def layout(self) -> str:
        bucket_column = quoted(self.column)
        return f"CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}) INTO {self.count} BUCKETS"


def memory_size(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the rows in bytes.

    Nested values are measured as JSON. Spark's own estimate is based on compressed file sizes,
    which are a poor proxy for memory usage.
    """

    def get_columns_of_type(*type_names: str) -> list[Column]:
        return [
            col(quoted(c.name)) for c in schema if c.dataType.typeName() in type_names
        ]

    nested_json = map(to_json, get_columns_of_type("array", "map", "struct", "variant"))
    payload_bytes = octet_length(
        concat_ws("", *get_columns_of_type("string", "binary"), *nested_json)
    )
    total_bytes = F.sum(
        payload_bytes.cast("bigint") + (ROW_BYTES + COLUMN_BYTES * len(schema))
    )
    return coalesce(total_bytes, lit(0)).alias("memory_size")


def estimate_bucket_count(tables: Iterable[DataFrame]) -> int:
    """Estimate how many buckets of `BUCKET_BYTES` the largest table needs.

    Each table is scanned once to measure its size.
    """
    sizes = union_all(df.agg(memory_size(df.schema)) for df in tables)
    max_table_bytes = max(row.memory_size for row in sizes.collect())
    max_buckets = int(
        sizes.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(max(math.ceil(max_table_bytes / BUCKET_BYTES), 1), max_buckets)


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Sequence[StructField],
    layout: str = "",
) -> None:
    columns_ddl = format_columns_ddl(columns)
    location = quote_string(path)
    run_ddl(
        spark,
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {layout} LOCATION {location}",
    )


def run_ddl(spark: SparkSession, statement: str) -> None:
    """Run DDL without variable substitution, as names from the source may contain ``${...}``."""
    if "${" in statement:
        spark.conf.set("spark.sql.variable.substitute", "false")
    spark.sql(statement)


def format_columns_ddl(columns: Sequence[StructField]) -> str:
    return ", ".join(f"{quoted(c.name)} {c.dataType.simpleString()}" for c in columns)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"dealwright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
