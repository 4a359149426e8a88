"""DuckDB equivalents of the queries in `dealwright.queries.changes`."""

from dealwright.queries.common_sql import (
    EVENTS_WITH_CURSOR,
    LEAD_VERSIONS,
    MERGED_LEAD_COLUMNS,
    epoch_to_timestamp,
)

HIGH_WATER_MARKS = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, '{cursor}' AS cursor_field, max({cursor}) AS high_water,
           count(DISTINCT id) AS boundary_ids
    FROM crm_{entity} WHERE {cursor} = (SELECT max({cursor}) FROM crm_{entity})"""
    for entity, cursor in [
        ("leads", "updated_at"),
        ("contacts", "updated_at"),
        ("companies", "updated_at"),
        ("tasks", "updated_at"),
        ("events", "created_at"),
    ]
)

CURSOR_VERDICTS = f"""
    WITH {LEAD_VERSIONS}
    SELECT seq, id, updated_at, cursor_value,
           CASE WHEN cursor_value IS NULL OR updated_at > cursor_value THEN 'new'
                WHEN updated_at < cursor_value THEN 'late'
                WHEN was_seen THEN 'boundary_seen' ELSE 'boundary_new' END AS verdict,
           verdict IN ('new', 'boundary_new') AS accepted
    FROM (
        SELECT *,
               (SELECT max(updated_at) FROM versions v WHERE coalesce(v.poll_no < c.poll_no, true))
                   AS cursor_value,
               EXISTS (FROM versions v WHERE coalesce(v.poll_no < c.poll_no, true)
                                         AND v.id = c.id AND v.updated_at = c.updated_at)
                   AS was_seen
        FROM lead_changes c)"""

_MERGED_CTES = f"""
    {LEAD_VERSIONS},
    merged AS (
        FROM versions
        WHERE seq IS NULL OR seq IN (SELECT seq FROM ({CURSOR_VERDICTS}) WHERE accepted)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) = 1)"""

MERGED_LEADS = f"WITH {_MERGED_CTES} SELECT {MERGED_LEAD_COLUMNS} FROM merged"

MERGED_TAGS = f"""
    WITH {_MERGED_CTES}
    SELECT lead_id, CAST(position - 1 AS int) AS list_idx, tag.id AS tag_id, tag.name AS tag_name
    FROM (SELECT id AS lead_id, unnest(_embedded.tags) AS tag,
                 generate_subscripts(_embedded.tags, 1) AS position FROM merged)"""

APPENDED_EVENTS = f"""
    WITH {EVENTS_WITH_CURSOR}
    SELECT id, type, entity_id, created_at, poll_no,
           CAST({epoch_to_timestamp("created_at")} AS date) AS event_day
    FROM with_cursor
    QUALIFY cursor_value IS NULL OR created_at > cursor_value
         OR (created_at = cursor_value
             AND poll_no = min(poll_no) OVER (PARTITION BY id, created_at))"""

CHANGES_IN_CURSOR_ORDER = """
    SELECT seq, id, updated_at, row_number() OVER (ORDER BY updated_at, id, seq) AS position
    FROM lead_changes"""

CUSTOM_FIELD_VALUES = """
    SELECT lead_id, CAST(field_no - 1 AS int) AS field_idx, CAST(value_no - 1 AS int) AS value_idx,
           field.field_id, item.value, item.enum_code
    FROM (SELECT *, unnest(field['values']) AS item,
                 generate_subscripts(field['values'], 1) AS value_no
          FROM (SELECT id AS lead_id, unnest(custom_fields_values) AS field,
                       generate_subscripts(custom_fields_values, 1) AS field_no FROM crm_leads))"""

# Omits the three lineage columns, whose format is implementation-defined.
CHANGE_AND_TAG_ROWS = """
    SELECT 'leads' AS table_name, seq, CAST(NULL AS int) AS list_idx, poll_no, id AS lead_id
    FROM lead_changes
    UNION ALL
    SELECT 'leads___embedded__tags', seq, CAST(generate_subscripts(_embedded.tags, 1) - 1 AS int),
           poll_no, id
    FROM lead_changes"""

LEAD_PERIODS = f"""
    WITH {LEAD_VERSIONS},
    settled AS (
        SELECT *, to_json([responsible_user_id, pipeline_id, status_id, is_deleted::int]) AS state
        FROM versions
        QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY seq DESC NULLS LAST) = 1),
    starts AS (
        FROM settled
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at))
    SELECT id AS lead_id, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
           responsible_user_id, pipeline_id, status_id, is_deleted
    FROM starts"""
