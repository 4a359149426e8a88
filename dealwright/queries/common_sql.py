"""DuckDB expressions and CTEs shared across queries."""


def integer(json: str, path: str) -> str:
    is_integer = f"json_type({json}, '${path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({json} ->> '${path}' AS bigint) END"


def text(json: str, path: str) -> str:
    return f"CASE WHEN json_type({json}, '${path}') = 'VARCHAR' THEN {json} ->> '${path}' END"


def boolean(json: str, path: str) -> str:
    is_boolean = f"json_type({json}, '${path}') = 'BOOLEAN'"
    return f"CASE WHEN {is_boolean} THEN ({json} ->> '${path}') = 'true' END"


def items(json: str, path: str) -> str:
    return f"coalesce(json_extract({json}, '${path}[*]'), [])"


def fields(extract, *names: str) -> str:
    """Return SQL that selects top-level fields of the record ``r`` as columns of the same name."""
    return ", ".join(f'{extract("r", "." + name)} AS "{name}"' for name in names)


def epoch_to_timestamp(seconds: str) -> str:
    return f"make_timestamp(({seconds}) * 1000000)"


def month(seconds: str) -> str:
    return f"CAST(date_trunc('month', {epoch_to_timestamp(seconds)}) AS date)"


PRICE = f"""coalesce({integer("r", ".price")},
    CASE WHEN regexp_full_match({text("r", ".price")}, '[0-9]{{1,18}}')
         THEN CAST(r ->> '$.price' AS bigint) END)"""

ALL_RESPONSES = "(FROM api_snapshots UNION ALL BY NAME FROM api_pages)"


def validated_records(responses: str) -> str:
    """Return CTEs that validate responses and unpack their records.

    ``validated`` holds each response's validation result, and ``records`` holds each record ``r``
    from the valid responses.
    """
    return f"""
    parsed AS MATERIALIZED (
        SELECT response_id, poll_no, entity, attempt, url,
               CASE WHEN json_valid(body) THEN CAST(body AS json) END AS page,
               '$._embedded.' || regexp_replace(entity, '.*_custom_fields', 'custom_fields')
                   AS path,
               CASE WHEN entity = 'events' THEN '$.created_at'
                    WHEN entity IN ('leads', 'contacts', 'companies', 'tasks') THEN '$.updated_at'
               END AS cursor_path
        FROM {responses}),
    listed AS MATERIALIZED (
        SELECT *, CASE WHEN entity = 'account' THEN [page]
                       WHEN json_type(page, path) = 'ARRAY' THEN json_extract(page -> path, '$[*]')
                       WHEN coalesce(json_type(page, path), 'NULL') = 'NULL' THEN [] END AS list
        FROM parsed),
    unpacked AS MATERIALIZED (
        SELECT *,
               CASE WHEN entity = 'events' THEN {text("r", ".id")}
                    ELSE CAST({integer("r", ".id")} AS varchar) END AS record_id,
               CASE WHEN json_type(r, cursor_path) IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(r ->> cursor_path AS bigint) END AS cursor_value
        FROM (SELECT response_id, poll_no, entity, attempt, cursor_path, unnest(list) AS r,
                     CAST(generate_subscripts(list, 1) - 1 AS int) AS list_idx
              FROM listed)),
    faults AS (
        SELECT entity, response_id, bool_or(record_id IS NULL) AS bad_id,
               bool_or(cursor_path IS NOT NULL AND cursor_value IS NULL) AS bad_cursor
        FROM unpacked GROUP BY ALL),
    validated AS MATERIALIZED (
        SELECT response_id, poll_no, entity, attempt, len(list) AS listed_records,
               CASE WHEN json_type(page) IS DISTINCT FROM 'OBJECT' OR list IS NULL THEN 'malformed'
                    WHEN bad_id THEN 'bad_id' WHEN bad_cursor THEN 'bad_cursor'
                    WHEN len(list) = 0 THEN 'empty' ELSE 'ok' END AS verdict
        FROM listed LEFT JOIN faults USING (entity, response_id)),
    records AS MATERIALIZED (
        FROM unpacked
        SEMI JOIN (FROM validated WHERE verdict = 'ok') USING (entity, response_id))"""


def accepted_records(responses: str, condition: str = "true") -> str:
    """Extend `validated_records` with the ``delivered`` and ``accepted`` CTEs.

    ``delivered`` holds the records matching ``condition`` from the first valid attempt per poll
    and entity. ``accepted`` holds the subset that passes the cursor filter.

    The condition can reference ``place``, the entity's position in the load order, and ``stop``,
    the position of the poll's first entity with no valid attempt.
    """
    return f"""{validated_records(responses)},
    load_order AS (
        SELECT unnest(names) AS entity, generate_subscripts(names, 1) AS place
        FROM (SELECT ['account', 'users', 'pipelines', 'leads_custom_fields',
                      'contacts_custom_fields', 'companies_custom_fields', 'leads', 'contacts',
                      'companies', 'tasks', 'events'] AS names)),
    attempts AS (
        SELECT poll_no, entity, attempt, bool_and(verdict IN ('ok', 'empty')) AS sound
        FROM validated GROUP BY ALL),
    chosen AS (
        SELECT poll_no, entity, place, min(attempt) FILTER (sound) AS attempt
        FROM attempts JOIN load_order USING (entity) GROUP BY ALL),
    polls AS (SELECT poll_no, min(place) FILTER (attempt IS NULL) AS stop FROM chosen GROUP BY ALL),
    delivered AS MATERIALIZED (
        SELECT records.*
        FROM records JOIN chosen USING (poll_no, entity, attempt) JOIN polls USING (poll_no)
        WHERE {condition}),
    cursors AS (
        SELECT entity, poll_no,
               max(max(cursor_value)) OVER (PARTITION BY entity ORDER BY poll_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
        FROM delivered GROUP BY entity, poll_no),
    accepted AS MATERIALIZED (
        SELECT d.* FROM delivered d JOIN cursors USING (entity, poll_no)
        QUALIFY mark IS NULL OR cursor_value > mark OR (cursor_value = mark
            AND poll_no = min(poll_no) OVER (PARTITION BY entity, record_id, cursor_value)))"""


ORDER_BY_LATEST = (
    "ORDER BY cursor_value DESC, poll_no DESC, response_id DESC, list_idx DESC"
)


def json_nodes_cte(records: str) -> str:
    """Return the ``nodes`` CTE, which maps each JSON value to its target table and column."""
    return rf"""
    nodes AS (
        SELECT poll_no, record_id, cursor_value, tree.type AS json_kind, tree.value AS json_value,
               tree.fullkey = '$' OR tree.fullkey LIKE '%]' AS is_row,
               replace(replace(replace(tree.fullkey[2:], '][', '].value['), '"', ''), '.', '__')
                   AS path,
               entity || regexp_replace(regexp_replace(path, '[^\]]*$', ''), '\[\d+\]', '', 'g')
                   AS table_name,
               coalesce(nullif(regexp_extract(path, '[^\]]*$')[3:], ''), 'value') AS column_name
        FROM {records}, (SELECT type, value, fullkey FROM json_tree(r)) tree)"""


def _extract_event_id(value: str, path: str) -> str:
    return integer(f"(CASE WHEN json_valid({value}) THEN {value} END)", f"[0].{path}")


def _extract_stage(value: str) -> str:
    pipeline_id = _extract_event_id(value, "lead_status.pipeline_id")
    status_id = _extract_event_id(value, "lead_status.id")
    return f"""CASE WHEN type = 'lead_status_changed' AND {pipeline_id} IS NOT NULL
        AND {status_id} IS NOT NULL THEN {{'pipeline_id': {pipeline_id}, 'status_id': {status_id}}} END"""


EVENTS = f"""
    first_deliveries AS (
        FROM crm_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_no) = 1),
    typed_events AS (
        SELECT id AS event_id, type, entity_type, entity_id AS lead_id, created_by, created_at,
               {_extract_stage("value_before")} AS source, {_extract_stage("value_after")} AS target,
               {_extract_event_id("value_before", "responsible_user.id")} AS old_manager,
               {_extract_event_id("value_after", "responsible_user.id")} AS new_manager,
               {_extract_event_id("value_after", "call.duration")} AS duration
        FROM first_deliveries),
    lead_events AS MATERIALIZED (
        SELECT * EXCLUDE (entity_type, created_by)
        FROM typed_events WHERE entity_type = 'lead' AND lead_id IS NOT NULL),
    moves AS (SELECT *, unnest(target) FROM lead_events WHERE target IS NOT NULL)"""

EVENTS_WITH_CURSOR = """
    with_cursor AS (
        FROM crm_events JOIN (
            SELECT poll_no, max(max(created_at)) OVER (ORDER BY poll_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_value
            FROM crm_events GROUP BY poll_no) USING (poll_no))"""

LEAD_VERSIONS = "versions AS (FROM crm_leads UNION ALL BY NAME FROM lead_changes)"

MERGED_LEAD_COLUMNS = """id, name, price, responsible_user_id, pipeline_id, status_id, updated_at,
    is_deleted, seq"""

LIVE_LEADS = "live AS (FROM crm_leads WHERE NOT is_deleted)"
