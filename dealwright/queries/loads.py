"""Replay archived API responses end to end: scheduled runs, refreshes, restarts and auditing."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dealwright.entities import COMPANIES, CONTACTS, ENTITIES, EVENTS, LEADS, Entity
from dealwright.operators.nested import ROOT_ID
from dealwright.plans import loading, scheduled
from dealwright.plans.inspection import inspect_poll
from dealwright.plans.loading import InvalidDeliveryError
from dealwright.plans.raw_tables import LoadTarget, stored_dataset
from dealwright.queries import scratch
from dealwright.queries.entities import replay_polls
from dealwright.reports import monitoring
from dealwright.session import map_concurrently, create_local_df, union_all
from dealwright.sinks.dataset import Dataset
from dealwright.sinks.run_log import RUN_LOG, import_history, get_run_log
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.landing import Poll
from dealwright.sources.pages import extract_attempt_records, filter_by_entities
from dealwright.sources.tables import read_table

_STAGE_REPORT_SCHEMA = (
    "manager_name string, stage_name string, stage_sort bigint, lead_count bigint"
)


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job per poll and return the stage report visible after each run."""
    landing = scratch.create_landing(spark)
    warehouse = scratch.new_warehouse(spark)
    namespaces = scratch.create_namespaces()
    reports = [create_local_df(spark, [], f"poll_no int, {_STAGE_REPORT_SCHEMA}")]
    for poll_no in landing.replay(scratch.read_all_responses(spark, data_dir)):
        run_id = scratch.run_id(poll_no)
        scheduled.run(
            spark, landing.path, warehouse.folder.path, run_id, namespaces=namespaces
        )
        warehouse.refresh()
        if report := warehouse.datasets.get("mart_leads_by_stage"):
            reports.append(
                report.read().drop("position").withColumn("poll_no", lit(poll_no))
            )
    return union_all(reports)


def load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each poll atomically and return the number of rows loaded per poll and table."""
    warehouse = scratch.new_warehouse(spark)
    summary = []
    for poll in scratch.land_polls(scratch.read_all_responses(spark, data_dir)):
        with suppress(InvalidDeliveryError):
            row_counts = loading.load_all(
                warehouse, poll, run_id=scratch.run_id(poll.number)
            )
            summary += [
                (poll.number, table, count) for table, count in row_counts.items()
            ]
    return create_local_df(
        spark, summary, "poll_no int, table_name string, rows_loaded bigint"
    )


def audit_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every poll and return the rows appended to an existing run log."""
    warehouse = scratch.new_warehouse(spark)
    import_history(warehouse, read_table(spark, data_dir, "etl_run_log"))
    max_imported_id = get_run_log(warehouse).high_water or 0
    for poll in scratch.land_polls(scratch.read_all_responses(spark, data_dir)):
        with suppress(InvalidDeliveryError):
            prepared = loading.prepare_load(
                warehouse, poll, ENTITIES, scratch.run_id(poll.number)
            )
            prepared.publish(warehouse)
    return warehouse.read(RUN_LOG).filter(col("id") > max_imported_id).drop("logged_at")


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored row counts per record after simulated failures and retries.

    Each load is interrupted once, after writing its files but before publishing them, and then
    retried from the destination's state. Finally, the last poll is redelivered.
    """
    entities = [LEADS, EVENTS]
    polls = scratch.land_polls(
        filter_by_entities(read_table(spark, data_dir, "api_pages"), entities)
    )

    def load_with_restarts(entity: Entity) -> Dataset:
        destination = scratch.new_warehouse(spark).folder.path
        for poll in polls:
            with suppress(InterruptedError):
                _load_if_valid(
                    _FailBeforePublishWarehouse(spark, destination), poll, entity
                )
            _load_if_valid(Warehouse(spark, destination), poll, entity)
        for poll in polls[-1:]:
            _load_if_valid(Warehouse(spark, destination), poll, entity)
        return stored_dataset(Warehouse(spark, destination), entity)

    leads, events = map_concurrently(spark, load_with_restarts, entities)
    return union_all(
        [
            _count_rows_per_record(leads, "leads___embedded__tags"),
            _count_rows_per_record(events),
        ]
    )


def refresh_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load leads and contacts from the first poll, then fully refresh only leads from the last."""
    entities = [LEADS, CONTACTS]
    warehouse = scratch.new_warehouse(spark)
    first_poll, last_poll = _land_first_and_last_poll(
        read_table(spark, data_dir, "api_pages"), entities
    )
    for entity in entities:
        _load_if_valid(warehouse, first_poll, entity)
    _load_if_valid(warehouse, last_poll, LEADS, full_refresh=True)

    def read_with_field_count(entity: Entity) -> DataFrame:
        dataset = stored_dataset(warehouse, entity)
        fields = dataset.read(f"{entity.name}__custom_fields_values")
        counts = fields.groupBy(col(ROOT_ID).alias("id")).agg(
            F.count("*").alias("field_count")
        )
        records = dataset.read().select("id", "updated_at").join(counts, "id", "left")
        return records.select(lit(entity.name).alias("entity"), "*").fillna(
            {"field_count": 0}
        )

    return union_all(map(read_with_field_count, entities))


def refresh_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first poll, fully refresh from the last, and return row counts per raw table."""
    warehouse = scratch.new_warehouse(spark)
    first_poll, last_poll = _land_first_and_last_poll(
        scratch.read_all_responses(spark, data_dir), ENTITIES
    )
    for poll, full_refresh in ((first_poll, False), (last_poll, True)):
        with suppress(InvalidDeliveryError):
            loading.load_all(
                warehouse, poll, ENTITIES, scratch.run_id(poll.number), full_refresh
            )
    datasets = [stored_dataset(warehouse, entity) for entity in ENTITIES]
    rows = union_all(
        dataset.read(table).select(lit(table).alias("table_name"))
        for dataset in datasets
        for table in dataset.schemas
    )
    return rows.groupBy("table_name").agg(F.count("*").alias("row_count"))


def backfill_new_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies in an old destination and a new one backfilled from the last poll."""
    polls = _land_first_and_last_poll(
        read_table(spark, data_dir, "api_pages"), [COMPANIES]
    )
    destinations = {name: scratch.new_warehouse(spark) for name in ("old", "new")}
    for warehouse, poll in zip(destinations.values(), polls):
        _load_if_valid(warehouse, poll, COMPANIES)
    return union_all(
        stored_dataset(warehouse, COMPANIES)
        .read()
        .select(lit(name).alias("destination"), "id", "name", "updated_at")
        for name, warehouse in destinations.items()
    )


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads whose incrementally loaded state differs from the last poll's full snapshot."""
    pages = read_table(spark, data_dir, "api_pages")
    last_poll_no = pages.agg(F.max("poll_no")).first()[0] or 0
    last_poll = Poll(last_poll_no, pages.filter(col("poll_no") == last_poll_no))
    dataset = replay_polls(pages, LEADS)
    (delivery,) = inspect_poll(last_poll, [LoadTarget(LEADS, dataset)])
    snapshot = extract_attempt_records(
        last_poll.responses, LEADS, delivery.sound_attempt
    ).selectExpr("bigint(record_id) AS id", "cursor_value AS updated_at")
    return monitoring.incremental_drift(dataset.read(), snapshot)


class _FailBeforePublishWarehouse(Warehouse):
    """Warehouse that simulates a failure after all files are written but before publishing."""

    def commit(self, *datasets: Dataset, **progress: object) -> None:
        raise InterruptedError("stopped by the restart drill")


def _load_if_valid(
    warehouse: Warehouse, poll: Poll, entity: Entity, full_refresh: bool = False
) -> None:
    with suppress(InvalidDeliveryError):
        loading.load_entity(
            warehouse, poll, entity, scratch.run_id(poll.number), full_refresh
        )


def _count_rows_per_record(dataset: Dataset, *child_tables: str) -> DataFrame:
    """Return each record's cursor value and row counts in the root and given child tables.

    Root and child rows are unioned and aggregated because a join would scan the root table twice.
    """
    tables = [dataset.name, *child_tables]
    root_df = dataset.read().select("id", dataset.cursor, lit(True).alias(dataset.name))
    child_dfs = (
        dataset.read(t).selectExpr(f"{ROOT_ID} AS id", f"true AS {t}")
        for t in child_tables
    )
    return (
        union_all([root_df, *child_dfs])
        .groupBy("id")
        .agg(
            F.max(dataset.cursor).alias("cursor_value"),
            *(F.count(t).alias(t) for t in tables),
        )
        .unpivot(["id", "cursor_value"], tables, "table_name", "row_count")
        .filter("row_count > 0")
        .selectExpr(
            "table_name", "string(id) AS record_id", "row_count", "cursor_value"
        )
    )


def _land_first_and_last_poll(
    responses: DataFrame, entities: Sequence[Entity]
) -> list[Poll]:
    """Land the archive's first and last polls for the given entities. Either may be empty."""
    poll_numbers = [
        n or 0 for n in responses.agg(F.min("poll_no"), F.max("poll_no")).first()
    ]
    filtered_responses = filter_by_entities(responses, entities).filter(
        col("poll_no").isin(poll_numbers)
    )
    landed = {poll.number: poll for poll in scratch.land_polls(filtered_responses)}
    return [
        landed.get(poll_no) or Poll(poll_no, responses.limit(0))
        for poll_no in poll_numbers
    ]
