"""Incrementally maintain the leads table and its stage counts from a change stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from dealwright.functions import crm
from dealwright.operators.incremental import latest_per_key
from dealwright.session import cached, create_local_df, run_concurrently, union_all
from dealwright.sinks.buckets import estimate_bucket_count
from dealwright.sinks.warehouse import Warehouse
from dealwright.streaming import runner

LEADS_TABLE = "lead_records"
STAGE_COUNTS_TABLE = "lead_stage_counts"

# A lead's highest version takes precedence. Rows from the initial snapshot have a null `seq`.
_VERSION_COLUMNS = ["updated_at", "seq"]


def store_leads(warehouse: Warehouse, leads: DataFrame) -> None:
    """Store the initial snapshot of leads that the change stream is applied to."""
    snapshot = leads.withColumn("seq", lit(None).cast("bigint"))
    warehouse.commit(
        warehouse.dataset(LEADS_TABLE, key=["id"], version=_VERSION_COLUMNS).replace(
            snapshot
        )
    )
    if STAGE_COUNTS_TABLE in warehouse.datasets:
        count_stages(warehouse)


def count_stages(warehouse: Warehouse) -> None:
    """Count the stored leads per manager and stage. The stream then maintains these counts."""
    counts = _sum_stage_counts([_stage_count_deltas(warehouse.read(LEADS_TABLE), 1)])
    warehouse.commit(warehouse.dataset(STAGE_COUNTS_TABLE).replace(counts))


def upsert_changes(
    changes: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start upserting a stream of full lead records, which may arrive out of order."""
    if LEADS_TABLE not in warehouse.datasets:
        store_leads(warehouse, create_local_df(warehouse.spark, [], changes.schema))
        count_stages(warehouse)
    return runner.start(
        changes, lambda batch: apply_changes(warehouse, batch), checkpoint, every
    )


def apply_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert the latest change for each lead and update the stage counts, if that table exists.

    Versions are merged on read, keeping the highest, so the upsert itself never reads the stored
    leads. However, a streaming aggregate cannot retract a lead from its previous group, so the
    superseded versions are looked up and subtracted from the counts. Both tables are committed
    together.
    """
    warehouse.refresh()
    leads = replace(warehouse.datasets[LEADS_TABLE], version=_VERSION_COLUMNS)
    counts = warehouse.datasets.get(STAGE_COUNTS_TABLE)
    latest = latest_per_key(
        changes, ["id"], _VERSION_COLUMNS, estimate_bucket_count([changes])
    )
    if counts is None:
        warehouse.commit(leads.write(latest))
        return
    columns = [
        "id",
        *_VERSION_COLUMNS,
        "responsible_user_id",
        *crm.STAGE_KEY,
        "is_deleted",
    ]
    with cached(latest), cached(
        leads.rows_with_keys_of(latest).select(*columns)
    ) as before:
        after = latest_per_key(
            before.union(latest.select(*columns)), ["id"], _VERSION_COLUMNS
        )
        new_counts = _sum_stage_counts(
            [
                counts.read(),
                _stage_count_deltas(after, 1),
                _stage_count_deltas(before, -1),
            ]
        )
        writes = [lambda: leads.write(latest), lambda: counts.replace(new_counts)]
        warehouse.commit(*run_concurrently(warehouse.spark, writes))


def _stage_count_deltas(leads: DataFrame, delta: int) -> DataFrame:
    return leads.filter(crm.is_live()).selectExpr(
        "responsible_user_id AS manager_id", *crm.STAGE_KEY, f"{delta} AS lead_count"
    )


def _sum_stage_counts(partial_counts: list[DataFrame]) -> DataFrame:
    return (
        union_all(partial_counts)
        .groupBy("manager_id", *crm.STAGE_KEY)
        .agg(F.sum("lead_count").alias("lead_count"))
        .filter("lead_count > 0")
    )
