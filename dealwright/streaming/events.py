"""Deduplicate and store streamed events, and incrementally maintain their summary tables.

An event is late if it is older than the cursor, the maximum event time of all earlier batches.
Spark's watermark cannot replace that cursor: it may take effect one batch later, and it evicts an
id from state once its event time expires, although the source may resend the id with a different
timestamp. When neither matters, use `append_with_grace_period`, which relies on the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    floor,
    greatest,
    lit,
    make_interval,
    session_window,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealwright.operators.incremental import first_per_key, rows_with_keys_of
from dealwright.session import cached, run_concurrently
from dealwright.sinks.dataset import Dataset
from dealwright.sinks.warehouse import Warehouse
from dealwright.streaming import runner

EVENTS_TABLE = "event_records"
WINDOW_SECONDS = 900
SESSION_GAP_SECONDS = 1800


@dataclass(frozen=True)
class SummaryTable:
    """A keyed table that is updated incrementally from the event stream.

    ``update`` takes the new events, the stored summary and the cursor at the start of the batch,
    and returns the rows to upsert. New events are never older than the cursor, so it only needs
    the few stored rows whose windows are still open.
    """

    table: str
    schema: str
    key: Sequence[str]
    update: Callable[[DataFrame, DataFrame, Column], DataFrame]


def _update_window_counts(
    events: DataFrame, stored: DataFrame, cursor: Column
) -> DataFrame:
    window = F.window(timestamp_seconds("created_at"), f"{WINDOW_SECONDS} seconds")
    increments = events.select(window["start"], "type", lit(1))
    open_windows = stored.filter(
        col("window_start") > timestamp_seconds(cursor - WINDOW_SECONDS)
    )
    return (
        open_windows.union(increments)
        .groupBy("window_start", "type")
        .agg(F.sum("event_count").alias("event_count"))
    )


def _update_sessions(events: DataFrame, stored: DataFrame, cursor: Column) -> DataFrame:
    # Events in the same gap-sized time bucket always share a session. Pre-aggregating them limits
    # the session window's input to 48 rows per manager per day, regardless of event volume.
    event_time = timestamp_seconds("created_at")
    partial_sessions = (
        events.filter("created_by != 0")
        .groupBy(
            "created_by", floor(col("created_at") / SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(F.min(event_time), F.max(event_time), count("*"))
        .drop("slot")
    )
    open_sessions = stored.filter(
        col("ended_at") >= timestamp_seconds(cursor - SESSION_GAP_SECONDS)
    )
    dynamic_gap = (
        unix_seconds("ended_at") - unix_seconds("started_at") + SESSION_GAP_SECONDS
    )
    return (
        open_sessions.union(partial_sessions)
        .groupBy(
            "manager_id", session_window("started_at", make_interval(secs=dynamic_gap))
        )
        .agg(F.min("started_at"), F.max("ended_at"), F.sum("event_count"))
        .drop("session_window")
        .toDF(*stored.columns)
    )


ACTIVITY_WINDOWS = SummaryTable(
    "event_activity_windows",
    "window_start timestamp, type string, event_count bigint",
    ("window_start", "type"),
    _update_window_counts,
)

MANAGER_SESSIONS = SummaryTable(
    "manager_sessions",
    "manager_id bigint, started_at timestamp, ended_at timestamp, event_count bigint",
    ("manager_id", "started_at"),
    _update_sessions,
)


def create_tables(
    warehouse: Warehouse,
    event_schema: StructType,
    summaries: Sequence[SummaryTable] = (),
) -> None:
    """Create any missing tables, backfilling new summaries from the stored events."""
    events = warehouse.dataset(EVENTS_TABLE, cursor="created_at").widened(
        {EVENTS_TABLE: event_schema}
    )
    new_tables = [] if EVENTS_TABLE in warehouse.datasets else [events]
    for summary in summaries:
        if summary.table not in warehouse.datasets:
            schemas = {summary.table: StructType.fromDDL(summary.schema)}
            table = warehouse.dataset(summary.table, summary.key).widened(schemas)
            if events.parts:
                table = table.write(summary.update(events.read(), table.read(), lit(0)))
            new_tables.append(table)
    if new_tables:
        warehouse.commit(*new_tables)


def append_events(
    events: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    summaries: Sequence[SummaryTable] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Start appending a stream of events to the warehouse, dropping duplicates and late events.

    Summaries can be added on restart. An existing summary that is omitted misses that run's events.
    """
    create_tables(warehouse, events.schema, summaries)
    return runner.start(
        events,
        lambda batch: apply_events(warehouse, batch, summaries),
        checkpoint,
        every,
    )


def apply_events(
    warehouse: Warehouse, batch: DataFrame, summaries: Sequence[SummaryTable] = ()
) -> None:
    """Append a batch's new events, update the summaries and advance the cursor in one commit."""
    warehouse.refresh()
    stored = warehouse.datasets[EVENTS_TABLE]
    cursor = lit(warehouse.progress.get("event_cursor", stored.high_water)).cast(
        "bigint"
    )
    on_time_events = batch.filter(cursor.isNull() | (col("created_at") >= cursor))

    def upsert_summary(summary: SummaryTable, new_events: DataFrame) -> Dataset:
        table = warehouse.datasets[summary.table]
        return table.write(summary.update(new_events, table.read(), cursor))

    def compute_next_cursor() -> int | None:
        return batch.agg(greatest(F.max("created_at"), cursor)).first()[0]

    with _deduplicate_new_events(
        on_time_events, stored, is_shared=bool(summaries)
    ) as new_events:
        writes = [
            partial(stored.write, new_events),
            *(partial(upsert_summary, s, new_events) for s in summaries),
        ]
        *datasets, next_cursor = run_concurrently(
            warehouse.spark, [*writes, compute_next_cursor]
        )
        warehouse.commit(*datasets, event_cursor=next_cursor)


@contextmanager
def _deduplicate_new_events(
    events: DataFrame, stored: Dataset, is_shared: bool
) -> Iterator[DataFrame]:
    """Yield events deduplicated by id, excluding stored ids. Reused DataFrames are cached."""
    deduped = first_per_key(events, ["id"], [asc("poll_no")])
    if stored.parts:
        with cached(deduped), cached(
            rows_with_keys_of(stored.read().select("id"), deduped, "id")
        ) as existing_ids:
            yield deduped.join(existing_ids, "id", "left_anti")
    else:
        with cached(deduped) if is_shared else nullcontext():
            yield deduped


def append_with_grace_period(
    events: DataFrame,
    path: str,
    checkpoint: str,
    grace_seconds: int,
    every: str | None = None,
) -> StreamingQuery:
    """Start appending events to a plain Parquet directory, with a grace period for late events.

    Intended for sources whose events have stable timestamps but arrive out of order. An event is
    dropped if it lags earlier batches by at least the grace period, or duplicates an earlier
    event's id and timestamp. Spark's state store retains events only for that period, so neither
    state size nor processing cost grows with the history.
    """
    deduped = (
        events.withColumn("event_time", timestamp_seconds("created_at"))
        .withWatermark("event_time", f"{grace_seconds} seconds")
        .dropDuplicates(["id", "event_time"])
    )
    return runner.configure_trigger(
        deduped.writeStream.format("parquet"), checkpoint, every
    ).start(path)
