"""Replay an entity's archived API responses through the loader and read the stored tables."""

from __future__ import annotations

import dataclasses
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from dealwright import entities
from dealwright.entities import Entity, WriteMode
from dealwright.functions import crm
from dealwright.functions.variant import quoted, string_literal
from dealwright.operators.evolution import values_of_type
from dealwright.operators.nested import LIST_IDX, ROOT_ID
from dealwright.plans.export import read_records
from dealwright.plans.loading import InvalidDeliveryError, load_entity, prepare_load
from dealwright.plans.raw_tables import (
    LINEAGE_COLUMNS,
    POLL_NO,
    RESPONSE_ID,
    stored_dataset,
)
from dealwright.queries import scratch
from dealwright.session import map_concurrently, union_all
from dealwright.sinks.dataset import Dataset
from dealwright.sources.pages import filter_by_entities
from dealwright.sources.tables import read_table


def replay_polls(responses: DataFrame, entity: Entity) -> Dataset:
    """Load every poll with a valid attempt for the entity and return the stored dataset."""
    warehouse = scratch.new_warehouse(responses.sparkSession)
    for poll in scratch.land_polls(filter_by_entities(responses, [entity])):
        with suppress(InvalidDeliveryError):
            load_entity(warehouse, poll, entity, scratch.run_id(poll.number))
    return stored_dataset(warehouse, entity)


def load_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account from the latest load. Each load overwrites the table."""
    dataset = replay_polls(
        read_table(spark, data_dir, "api_snapshots"), entities.ACCOUNT
    )
    return dataset.read().select("id", "name", "is_api_filter_enabled")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted users with their role and group names."""
    users = read_records(
        replay_polls(read_table(spark, data_dir, "api_snapshots"), entities.USERS),
        """id bigint, name string, email string, rights__is_active boolean,
        _embedded struct<roles array<struct<name string>>, groups array<struct<name string>>>""",
    )
    return users.selectExpr(
        "* EXCEPT (_embedded)",
        "_embedded.roles.name AS role_names",
        "_embedded.groups.name AS group_names",
    )


def load_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted funnels, one row per stage. A funnel without stages has one row."""
    dataset = replay_polls(
        read_table(spark, data_dir, "api_snapshots"), entities.PIPELINES
    )
    stages = dataset.read("pipelines___embedded__statuses").selectExpr(
        f"{ROOT_ID} AS pipeline_id",
        f"{LIST_IDX} AS list_idx",
        "id AS status_id",
        "name AS status_name",
        "sort AS status_sort",
    )
    funnels = dataset.read().selectExpr("id AS pipeline_id", "name AS funnel_name")
    return funnels.join(stages, "pipeline_id", "left")


def load_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted lead, contact and company field definitions with their enum values."""
    snapshots = read_table(spark, data_dir, "api_snapshots")

    def load_definitions(entity: Entity) -> DataFrame:
        return read_records(
            replay_polls(snapshots, entity),
            "id bigint, name string, code string, type string, enums array<struct<value string>>",
        ).selectExpr(
            f"'{entity.name}' table_name", "* EXCEPT (enums)", "enums.value enum_values"
        )

    return union_all(map_concurrently(spark, load_definitions, entities.CUSTOM_FIELDS))


def load_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads and their tag IDs after a backfill and subsequent incremental loads."""
    leads = read_records(
        replay_polls(read_table(spark, data_dir, "api_pages"), entities.LEADS),
        """id bigint, name string, price bigint, responsible_user_id bigint, pipeline_id bigint,
        status_id bigint, created_at bigint, updated_at bigint, is_deleted boolean,
        _embedded struct<tags array<struct<id bigint>>>""",
    )
    return leads.selectExpr("* EXCEPT (_embedded)", "_embedded.tags.id AS tag_ids")


def load_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted contacts with their phone numbers and company IDs."""
    contacts = read_records(
        replay_polls(read_table(spark, data_dir, "api_pages"), entities.CONTACTS),
        """id bigint, name string, responsible_user_id bigint, updated_at bigint,
        is_deleted boolean, _embedded struct<companies array<struct<id bigint>>>,
        custom_fields_values array<struct<field_code string, values array<struct<value string>>>>
        """,
    )
    return contacts.withColumns(
        {
            "phones": crm.field_values("PHONE"),
            "company_ids": col("_embedded.companies.id"),
        }
    ).drop("custom_fields_values", "_embedded")


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted companies with their custom field IDs."""
    companies = read_records(
        replay_polls(read_table(spark, data_dir, "api_pages"), entities.COMPANIES),
        """id bigint, name string, responsible_user_id bigint, created_at bigint, updated_at bigint,
        is_deleted boolean, custom_fields_values array<struct<field_id bigint>>""",
    )
    return companies.selectExpr(
        "* EXCEPT (custom_fields_values)", "custom_fields_values.field_id AS field_ids"
    )


def load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted tasks with their watcher IDs, an array not in the declared schema."""
    return read_records(
        replay_polls(read_table(spark, data_dir, "api_pages"), entities.TASKS),
        """id bigint, entity_type string, entity_id bigint, responsible_user_id bigint,
        is_completed boolean, complete_till bigint, updated_at bigint, result__text string,
        watcher_ids array<bigint>""",
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appended events, each with the number of the poll that loaded it."""
    events = replay_polls(
        read_table(spark, data_dir, "api_pages"), entities.EVENTS
    ).read()
    columns = ["id", "type", "entity_type", "entity_id", "created_by", "created_at"]
    return events.select(*columns, col(POLL_NO).alias("poll_no"))


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all lead versions to one table, adding new and type-variant columns as needed."""
    append_only_leads = dataclasses.replace(
        entities.LEADS, write_rule=WriteMode.APPEND, incremental=False
    )
    leads = replay_polls(
        read_table(spark, data_dir, "api_pages"), append_only_leads
    ).read()
    return leads.select(
        col(RESPONSE_ID).alias("response_id"),
        col(LIST_IDX).alias("list_idx"),
        "id",
        "price",
        values_of_type(leads, "price", "string").alias("price__v_text"),
        values_of_type(leads, "labor_cost", "bigint").alias("labor_cost"),
    )


def load_any_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every entity using only its record path, key, cursor and write mode.

    Returns the data type, row count and non-null count of each column in the resulting tables.
    """
    warehouse = scratch.new_warehouse(spark)
    schemaless_entities = [
        dataclasses.replace(entity, declared={}, converted=())
        for entity in entities.ENTITIES
    ]
    for poll in scratch.land_polls(scratch.read_all_responses(spark, data_dir)):
        with suppress(InvalidDeliveryError):
            prepare_load(
                warehouse, poll, schemaless_entities, scratch.run_id(poll.number)
            ).publish(warehouse)
    datasets = [stored_dataset(warehouse, entity) for entity in schemaless_entities]
    tables = [(dataset, table) for dataset in datasets for table in dataset.schemas]
    cells = union_all(
        map_concurrently(spark, lambda pair: _unpivot_value_presence(*pair), tables)
    )
    return cells.groupBy("entity", "table_name", "column_name", "data_type").agg(
        count("*").alias("row_count"), count_if("is_set").alias("value_count")
    )


def _unpivot_value_presence(dataset: Dataset, table: str) -> DataFrame:
    """Unpivot a table to one row per stored row and source column, with a non-null flag."""
    df = dataset.read(table)
    stack_args = [
        f"{string_literal(name)}, '{data_type}', {quoted(name)} IS NOT NULL"
        for name, data_type in df.dtypes
    ]
    return df.selectExpr(
        f"{string_literal(dataset.name)} AS entity",
        f"{string_literal(table)} AS table_name",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, data_type, is_set)",
    ).filter(~col("column_name").isin(*LINEAGE_COLUMNS))
