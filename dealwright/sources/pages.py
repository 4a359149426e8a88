"""Parse API response bodies, validate each page and explode its record list into rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, every, explode

from dealwright.entities import Entity, WriteMode
from dealwright.functions import variant
from dealwright.session import broadcast_if_small, materialize

ATTEMPT_KEY = ["poll_no", "entity", "attempt"]
NEXT_LINK_PATH = ("_links", "next", "href")
VALID_VERDICTS = ("ok", "empty")

_RECORDS_IF_VALID = "if(verdict = 'ok', records, array())"

# Undeclared entities are assumed to follow the API's convention: records are nested under the
# entity name in `_embedded` and have an integer id and an update timestamp.
_DEFAULT_ENTITY = Entity("", ("_embedded",), WriteMode.MERGE, cursor="updated_at")


def validate_responses(responses: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add the parsed ``records`` and a validation ``verdict`` to each response.

    The verdict is the first match among 'malformed' (the body is not a JSON object, or the record
    list is not an array), 'bad_id', 'bad_cursor', 'empty' and 'ok'. The last two count as valid.
    """

    def has_invalid_field(field: str | None, data_type: str) -> str:
        if field is None:
            return "false"
        return f"exists(records, record -> NOT {variant.has_scalar_type('record', [field], data_type)})"

    def has_record_list(entity: Entity) -> str:
        return f"{variant.get(*_locate_record_list(entity), 'string')} IS NOT NULL"

    verdict = f"""CASE
        WHEN NOT is_object OR response_id IS NULL OR attempt IS NULL THEN 'malformed'
        WHEN records IS NULL AND {_per_entity_expr(entities, has_record_list)} THEN 'malformed'
        WHEN {_per_entity_expr(entities, lambda e: has_invalid_field(e.key, e.key_type))} THEN 'bad_id'
        WHEN {_per_entity_expr(entities, lambda e: has_invalid_field(e.cursor, "bigint"))} THEN 'bad_cursor'
        WHEN array_size(records) > 0 THEN 'ok'
        ELSE 'empty' END"""
    return _with_records(responses, entities).selectExpr("*", f"{verdict} AS verdict")


def filter_by_entities(responses: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    return responses.filter(col("entity").isin(*(entity.name for entity in entities)))


def extract_valid_records(
    responses: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Return one row per ``record`` in each valid response, with its string id and cursor value."""
    return _explode_records(
        validate_responses(responses, entities), _RECORDS_IF_VALID, entities
    )


def extract_records_and_verdicts(
    responses: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Return the rows of `extract_valid_records` plus one null-record marker row per response."""
    with_marker = f"array_append({_RECORDS_IF_VALID}, CAST(NULL AS variant))"
    return _explode_records(
        validate_responses(responses, entities), with_marker, entities
    )


def extract_attempt_records(
    responses: DataFrame, entity: Entity, attempt: int | None
) -> DataFrame:
    """Like `extract_valid_records`, but for one attempt known to be valid. Skips validation."""
    attempt_responses = responses.filter(
        (col("entity") == entity.name) & (col("attempt") == attempt)
    )
    return _explode_records(
        _parse_responses(attempt_responses), _records_expr(entity), [entity]
    )


def build_validation_report(
    responses: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Return each response's verdict and record count, and whether its entire attempt is valid."""
    verdicts = materialize(
        validate_responses(responses, entities).selectExpr(
            *ATTEMPT_KEY,
            "response_id",
            "verdict",
            "if(verdict = 'malformed', NULL, coalesce(array_size(records), 0)) AS record_count",
        )
    )
    # A window function would be skewed: one backfill attempt can hold most of the responses.
    all_valid = every(col("verdict").isin(*VALID_VERDICTS)).alias("attempt_sound")
    attempts = materialize(verdicts.groupBy(*ATTEMPT_KEY).agg(all_valid))
    return verdicts.join(broadcast_if_small(attempts), ATTEMPT_KEY).drop(*ATTEMPT_KEY)


def extract_next_links(responses: DataFrame) -> DataFrame:
    """Return each response's next-page link, or null if it has none or cannot be parsed."""
    link = variant.get_typed_scalar(
        "page", (*variant.DOCUMENT_PATH, *NEXT_LINK_PATH), "string"
    )
    return _parse_responses(responses).selectExpr(
        "response_id",
        *ATTEMPT_KEY,
        f"if({variant.is_valid('page')}, {link}, NULL) AS next_href",
    )


def find_pagination_gaps(responses: DataFrame) -> DataFrame:
    """Return the responses whose next page is missing from the same attempt."""
    # Drop nulls with explode: a filter would be pushed below the projection and reparse the JSON.
    next_links = extract_next_links(responses).withColumn(
        "next_href", explode(array_compact(array("next_href")))
    )
    fetched_urls = responses.select(*ATTEMPT_KEY, col("url").alias("next_href"))
    return next_links.join(
        fetched_urls, [*ATTEMPT_KEY, "next_href"], "left_anti"
    ).select(next_links.columns)


def _parse_responses(responses: DataFrame) -> DataFrame:
    responses.sparkSession.conf.set(*variant.ALLOW_DUPLICATE_KEYS)
    return responses.selectExpr(
        *ATTEMPT_KEY, "response_id", f"{variant.parse('body')} AS page"
    )


def _with_records(responses: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    is_object = f"{variant.is_valid('page')} AND {variant.is_object('page', variant.DOCUMENT_PATH)}"
    return _parse_responses(responses).selectExpr(
        "*",
        f"{is_object} AS is_object",
        f"{_per_entity_expr(entities, _records_expr)} AS records",
    )


def _explode_records(
    pages: DataFrame, records_sql: str, entities: Sequence[Entity]
) -> DataFrame:
    exploded = pages.selectExpr("*", f"posexplode({records_sql}) AS (list_idx, record)")
    return exploded.selectExpr(
        *(
            name
            for name in exploded.columns
            if name not in ("page", "is_object", "records")
        ),
        f"{_per_entity_expr(entities, lambda e: _field_expr(e.key, 'string'))} AS record_id",
        f"{_per_entity_expr(entities, lambda e: _field_expr(e.cursor, 'bigint'))} AS cursor_value",
    )


def _locate_record_list(entity: Entity) -> tuple[str, variant.Path]:
    """Return the variant expression and path that locate an entity's record list."""
    path = (*variant.DOCUMENT_PATH, *entity.record_path)
    if entity is _DEFAULT_ENTITY:
        return f"{variant.get('page', path, 'map<string, variant>')}[entity]", ()
    return "page", path


def _records_expr(entity: Entity) -> str:
    if not entity.record_path:
        return f"array({variant.get('page', variant.DOCUMENT_PATH)})"
    return variant.items(*_locate_record_list(entity))


def _field_expr(name: str | None, as_type: str) -> str:
    return (
        variant.get("record", [name], as_type) if name else f"CAST(NULL AS {as_type})"
    )


def _per_entity_expr(
    entities: Sequence[Entity], build_expr: Callable[[Entity], str]
) -> str:
    """Combine the per-entity SQL expressions into one that branches on the ``entity`` column."""
    names_by_expr = defaultdict(list)
    for entity in entities:
        names_by_expr[build_expr(entity)].append(variant.string_literal(entity.name))
    default_expr = build_expr(_DEFAULT_ENTITY)
    names_by_expr.pop(default_expr, None)
    cases = [
        f"WHEN entity IN ({', '.join(names)}) THEN {sql}"
        for sql, names in names_by_expr.items()
    ]
    return f"CASE {' '.join(cases)} ELSE {default_expr} END" if cases else default_expr
