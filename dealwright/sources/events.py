"""Deduplicate the event log and parse its JSON payloads into typed columns."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dealwright.functions import variant

_IS_STAGE_CHANGE = "type = 'lead_status_changed'"
_IS_REASSIGNMENT = "type = 'entity_responsible_changed'"
_IS_CALL = "type IN ('incoming_call', 'outgoing_call')"


@dataclass(frozen=True)
class _PayloadSpec:
    """The integer fields to extract from a JSON payload such as ``[{"call":{"duration":60}}]``.

    Attributes:
        carriers: SQL predicate matching the events that have this payload.
        column: Column containing the payload.
        member: Key of the nested object in the first array element.
        integers: Mapping from each field of that object to its output column name.
    """

    carriers: str
    column: str
    member: str
    integers: Mapping[str, str]

    @property
    def name(self) -> str:
        return f"{self.column}_{self.member}"

    @property
    def usual_spelling(self) -> str:
        """Fast-path regex for the compact format of nearly all payloads, to skip JSON parsing."""
        fields = ",".join(f'"{key}":(0|[1-9][0-9]{{0,17}})' for key in self.integers)
        return variant.string_literal(rf'\A\[\{{"{self.member}":\{{{fields}\}}\}}\]\z')

    def parsed_if_unusual(self) -> str:
        needs_parsing = (
            f"{self.carriers} AND {self.column} NOT RLIKE {self.usual_spelling}"
        )
        return f"if({needs_parsing}, {variant.parse(self.column)}, NULL) AS {self.name}"

    def columns(self) -> Iterator[tuple[str, str]]:
        """Yield each column's name and SQL expression. Invalid JSON or missing fields give null."""
        for group, (key, name) in enumerate(self.integers.items(), 1):
            variant_expr = variant.get_typed_scalar(
                self.name, (*variant.DOCUMENT_PATH, 0, self.member, key), "bigint"
            )
            regex_expr = (
                f"regexp_extract({self.column}, {self.usual_spelling}, {group})"
            )
            sql = f"""CASE WHEN {variant.is_valid(self.name)} THEN {variant_expr}
                           WHEN {self.carriers} THEN try_cast({regex_expr} AS bigint) END"""
            yield name, sql


def _stage_field_mapping(prefix: str) -> dict[str, str]:
    return {"id": f"{prefix}_status_id", "pipeline_id": f"{prefix}_pipeline_id"}


_PAYLOAD_SPECS = (
    _PayloadSpec(
        _IS_STAGE_CHANGE, "value_before", "lead_status", _stage_field_mapping("from")
    ),
    _PayloadSpec(
        _IS_STAGE_CHANGE, "value_after", "lead_status", _stage_field_mapping("to")
    ),
    _PayloadSpec(
        _IS_REASSIGNMENT, "value_before", "responsible_user", {"id": "from_manager_id"}
    ),
    _PayloadSpec(
        _IS_REASSIGNMENT, "value_after", "responsible_user", {"id": "to_manager_id"}
    ),
    _PayloadSpec(_IS_CALL, "value_after", "call", {"duration": "call_seconds"}),
)

_COLUMN_EXPRS = {
    "created_at": "created_at",
    "lead_id": "if(entity_type = 'lead', entity_id, NULL)",
    "company_id": "if(entity_type = 'company', entity_id, NULL)",
    "is_call": _IS_CALL,
    "is_message": "type = 'incoming_chat_message'",
    "is_reply": "type IN ('outgoing_chat_message', 'outgoing_call')",
    **{name: sql for spec in _PAYLOAD_SPECS for name, sql in spec.columns()},
}


def deduplicate_events(
    raw_events_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``event_id`` from its earliest poll, with any ``passthrough_columns``.

    Duplicates of an event can differ, so the input must not be filtered before this step. Instead,
    text and JSON are reduced to flags and integers before the shuffle, and Spark prunes the
    columns that a report does not use, along with their parsing.
    """
    raw_events_df.sparkSession.conf.set(*variant.ALLOW_DUPLICATE_KEYS)
    parsed_df = raw_events_df.selectExpr(
        "*", *(spec.parsed_if_unusual() for spec in _PAYLOAD_SPECS)
    )
    columns = _COLUMN_EXPRS | {name: name for name in passthrough_columns}
    typed_df = parsed_df.selectExpr(
        "id AS event_id",
        "poll_no",
        *(f"{sql} AS {name}" for name, sql in columns.items()),
    )
    return typed_df.groupBy("event_id").agg(
        *(expr(f"min_by({name}, poll_no) AS {name}") for name in columns)
    )


def lead_events(raw_events_df: DataFrame) -> DataFrame:
    """Return the deduplicated events that belong to a deal."""
    return deduplicate_events(raw_events_df).filter("lead_id IS NOT NULL")


def extract_stage_changes(raw_events_df: DataFrame) -> DataFrame:
    """Return the `lead_events` that have a source or target stage.

    If a stage is missing its pipeline ID or status ID, both are set to null.
    """
    stage_exprs = [
        f"if({prefix}_pipeline_id IS NULL OR {prefix}_status_id IS NULL, NULL, {prefix}_{field})"
        f" AS {prefix}_{field}"
        for prefix in ("from", "to")
        for field in ("pipeline_id", "status_id")
    ]
    changes_df = lead_events(raw_events_df).selectExpr(
        "event_id", "lead_id", "created_at", *stage_exprs
    )
    return changes_df.filter("from_status_id IS NOT NULL OR to_status_id IS NOT NULL")


def moves(raw_events_df: DataFrame) -> DataFrame:
    """Return `lead_events` with a target stage, exposed as ``pipeline_id`` and ``status_id``."""
    return (
        lead_events(raw_events_df)
        .filter("to_pipeline_id IS NOT NULL AND to_status_id IS NOT NULL")
        .selectExpr(
            "event_id",
            "lead_id",
            "created_at",
            "to_pipeline_id AS pipeline_id",
            "to_status_id AS status_id",
        )
    )
