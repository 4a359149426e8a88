"""Reconstruct the parsed records used by reports from the normalized raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from dealwright import entities
from dealwright.entities import Entity
from dealwright.functions.variant import quoted
from dealwright.operators.evolution import values_of_type
from dealwright.operators.nested import SEPARATOR, path_name, with_child_array
from dealwright.plans.raw_tables import POLL_NO, stored_dataset
from dealwright.session import map_concurrently, union_all
from dealwright.sinks.dataset import Dataset
from dealwright.sinks.run_log import RUN_LOG
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.tables import SCHEMAS

_NAMED_ITEMS_SCHEMA = "array<struct<id bigint, name string>>"
_EVENT_VALUE_SCHEMA = """array<struct<lead_status struct<id bigint, pipeline_id bigint>,
    responsible_user struct<id bigint>, call struct<duration bigint>>>"""


def read_records(dataset: Dataset, schema: StructType | str) -> DataFrame:
    """Return a dataset's current records in a nested schema, reading only the required tables.

    Fields that are missing or were loaded with a different type are null. Missing arrays are empty.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    joined_df, record_col = _join_child_tables(dataset, dataset.name, target_schema)
    return joined_df.select(record_col.alias("record")).select("record.*")


def read_parsed_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read warehouse records using the table names and schemas in `dealwright.sources.tables`."""

    def table(
        name: str, entity: Entity, source_ddl: str = "", **derived: str
    ) -> DataFrame:
        """Read an entity. ``derived`` maps columns to SQL expressions on ``source_ddl`` fields."""
        target_schema = StructType.fromDDL(SCHEMAS[name])
        source_fields = StructType.fromDDL(source_ddl) if source_ddl else []
        fields = {field.name: field for field in (*target_schema, *source_fields)}
        records_df = read_records(
            stored_dataset(warehouse, entity), StructType([*fields.values()])
        )
        return records_df.selectExpr(
            *(f"{derived.get(c, c)} AS {c}" for c in target_schema.names)
        )

    embedded_ddl = (
        f"_embedded struct<tags {_NAMED_ITEMS_SCHEMA}, companies {_NAMED_ITEMS_SCHEMA}>"
    )
    company_id_expr = "get(_embedded.companies.id, 0)"
    pipelines_df = read_records(
        stored_dataset(warehouse, entities.PIPELINES),
        f"_embedded struct<statuses array<struct<{SCHEMAS['crm_statuses']}>>>",
    )
    return {
        "crm_leads": table(
            "crm_leads",
            entities.LEADS,
            embedded_ddl,
            company_id=company_id_expr,
            _embedded="struct(_embedded.tags)",
        ),
        "crm_contacts": table(
            "crm_contacts", entities.CONTACTS, embedded_ddl, company_id=company_id_expr
        ),
        "crm_companies": table("crm_companies", entities.COMPANIES),
        "crm_tasks": table("crm_tasks", entities.TASKS),
        "crm_events": table(
            "crm_events",
            entities.EVENTS,
            f"value_before {_EVENT_VALUE_SCHEMA}, value_after {_EVENT_VALUE_SCHEMA}, {POLL_NO} int",
            value_before="to_json(value_before)",
            value_after="to_json(value_after)",
            poll_no=POLL_NO,
        ),
        "crm_users": table(
            "crm_users",
            entities.USERS,
            f"_embedded struct<roles {_NAMED_ITEMS_SCHEMA}, groups {_NAMED_ITEMS_SCHEMA}>",
            role_name="get(_embedded.roles.name, 0)",
            group_name="get(_embedded.groups.name, 0)",
        ),
        "crm_statuses": pipelines_df.select(inline("_embedded.statuses")),
        "crm_fields": union_all(
            table(
                "crm_fields", entity, entity_type=f"'{entity.name.partition('_')[0]}'"
            )
            for entity in entities.CUSTOM_FIELDS
        ),
        RUN_LOG: warehouse.read(RUN_LOG),
    }


def export(warehouse: Warehouse, output_dir: str) -> list[str]:
    """Write the tables from `read_parsed_tables` as new Parquet exports and return their names."""
    tables = read_parsed_tables(warehouse)
    map_concurrently(
        warehouse.spark,
        lambda t: tables[t].write.parquet(f"{output_dir}/{t}.parquet"),
        tables,
    )
    return list(tables)


def _join_child_tables(
    dataset: Dataset, table: str, item_type: DataType
) -> tuple[DataFrame, Column]:
    """Return a table joined with its child arrays and an expression that builds one item per row."""
    flat_df = joined_df = dataset.read(table)

    def build_column(path: tuple[str, ...], data_type: DataType) -> Column:
        nonlocal joined_df
        if isinstance(data_type, StructType):
            return struct(
                *(
                    build_column((*path, f.name), f.dataType).alias(f.name)
                    for f in data_type
                )
            )
        if not isinstance(data_type, ArrayType):
            return values_of_type(flat_df, path_name(path), data_type.simpleString())
        child_table = table + SEPARATOR + path_name(path)
        if child_table not in dataset.schemas:
            return array().cast(data_type)
        joined_df = with_child_array(
            joined_df,
            *_join_child_tables(dataset, child_table, data_type.elementType),
            child_table,
        )
        return col(quoted(child_table))

    item_col = build_column((), item_type)
    return joined_df, item_col
