"""Parsed records must round-trip through a JSON load and an export."""

import json

import pyarrow.parquet as pq

from dealwright.cli import main
from dealwright.plans.loading import load_all
from dealwright.queries import learning_sql, models_sql, quality_sql, reports_sql
from dealwright.sources.tables import SCHEMAS, read_table
from tests.awkward_exports import write_export
from tests.helpers import as_multiset, query_duckdb


def as_delivered(row: dict) -> dict:
    """Convert a parsed record to the API response format."""
    if company_id := row.pop("company_id", None):
        row["_embedded"] = (row.get("_embedded") or {}) | {
            "companies": [{"id": company_id}]
        }
    for column in {"value_before", "value_after"} & row.keys():
        try:
            row[column] = json.loads(row[column] or "")
        except json.JSONDecodeError:
            row[column] = None
    return row


def test_reports_are_unchanged_after_load_and_export(
    spark, sample_data, fetcher, warehouse, tmp_path
):
    source_dir = sample_data / "sf0.001"
    export_dir = tmp_path / "exported"

    def read_api_records(table):
        return list(
            map(
                as_delivered,
                pq.read_table(source_dir / f"crm_{table}.parquet").to_pylist(),
            )
        )

    entity_types = ("leads", "contacts", "companies")
    poll = fetcher.land(
        **{
            name: read_api_records(name)
            for name in (*entity_types, "tasks", "events", "users")
        },
        **{
            f"{entity_type}_custom_fields": [
                f for f in read_api_records("fields") if f["entity_type"] == entity_type
            ]
            for entity_type in entity_types
        },
        pipelines=[{"id": 1, "_embedded": {"statuses": read_api_records("statuses")}}],
    )
    load_all(warehouse, poll)
    assert (
        main(["export", str(export_dir), "--destination", warehouse.folder.path], spark)
        == 0
    )

    for table in SCHEMAS:
        path = export_dir / f"{table}.parquet"
        if path.exists():
            declared_schema_df = read_table(spark, str(export_dir), table)
            assert spark.read.parquet(str(path)).dtypes == declared_schema_df.dtypes
        else:
            write_export(export_dir, table, [])
    for query in (
        models_sql.LEADS_BY_STAGE,
        quality_sql.FIELD_FILL_RATES,
        reports_sql.COMPANY_OVERVIEW,
        reports_sql.WIDE_CUSTOM_FIELDS,
        reports_sql.TAG_OUTCOMES,
        reports_sql.STAGE_TRANSITIONS,
        reports_sql.CALLS_BY_OWNER,
        learning_sql.CONTACT_CLUSTERS,
    ):
        expected = as_multiset(query_duckdb(source_dir, query).fetchall())
        assert (
            expected
            and as_multiset(query_duckdb(export_dir, query).fetchall()) == expected
        )
