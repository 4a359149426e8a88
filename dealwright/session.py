"""SparkSession setup, shared scratch storage and helpers for running Spark jobs."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any, TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from dealwright.files import Folder, get_java_class

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

MAX_BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_FILES = 256

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each run compiles a few hundred small plans that the next run reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings.

    The master and resource sizing are left to ``spark-submit``.
    """
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("dealwright").config(map=settings).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).new_temporary(purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage, and the result survives executor loss. It also exposes the actual
    data size to Spark's join strategy selection and to `broadcast_if_small`.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame) -> bool:
    """Check whether the number and total size of the input files are within the broadcast limits.

    Intended for a file-backed table, or a filter or projection of one.
    """
    files = df.inputFiles()
    if not 0 < len(files) <= MAX_BROADCAST_FILES:
        return False
    sizes = (Folder(df.sparkSession, unquote(file)).size() for file in files)
    return sum(sizes) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes `is_small`.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if is_small(df) else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    # Let AQE coalesce cached shuffle partitions; otherwise each becomes a tiny output file.
    df.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    )
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but populate the cache eagerly so concurrent jobs don't each compute it."""
    # Cache lookups match on the plan, and a plan that parses JSON captures a setting from the
    # thread's active session. A new thread has none, so set it to avoid cache misses.
    spark = df.sparkSession
    get_java_class(spark, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    with cached(df):
        df.select().write.save(format="noop", mode="append")
        yield df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame from plain values without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    parsed = from_json(lit(json.dumps(records)), ArrayType(struct_type))
    df = spark.range(0, 1, numPartitions=1).select(inline(parsed))
    return df if records else df.limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to each item using `run_concurrently`."""
    return run_concurrently(spark, [partial(action, item) for item in items])
