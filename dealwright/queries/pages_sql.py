"""DuckDB reference SQL for the queries in `dealwright.queries.pages`."""

from dealwright.queries.common_sql import (
    boolean,
    fields,
    integer,
    json_nodes_cte,
    text,
    validated_records,
)

_PAGES = validated_records("api_pages")

PAGE_RECORDS = f"""
    WITH {_PAGES} SELECT response_id, list_idx, entity, record_id, cursor_value FROM records"""

RESPONSE_VERDICTS = f"""
    WITH {_PAGES}
    SELECT response_id, verdict,
           CAST(CASE WHEN verdict != 'malformed' THEN listed_records END AS int) AS record_count,
           bool_and(verdict IN ('ok', 'empty')) OVER (PARTITION BY poll_no, entity, attempt)
               AS attempt_sound
    FROM validated"""

NEXT_LINKS = f"""
    WITH {_PAGES}
    SELECT response_id, poll_no, entity, attempt, {text("page", "._links.next.href")} AS next_href
    FROM parsed"""

MISSING_NEXT_PAGES = f"""
    SELECT * FROM ({NEXT_LINKS}) l
    WHERE next_href IS NOT NULL AND NOT EXISTS (
        FROM api_pages p WHERE p.url = l.next_href AND p.poll_no = l.poll_no
                           AND p.entity = l.entity AND p.attempt = l.attempt)"""

INFERRED_COLUMNS = f"""
    WITH {_PAGES}, {json_nodes_cte("records")}
    SELECT table_name, column_name,
           CASE WHEN bool_and(json_kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and({integer("json_value", "")} IS NOT NULL) THEN 'bigint'
                WHEN bool_and(json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                ELSE 'string' END AS data_type,
           count(*) AS value_count
    FROM nodes WHERE json_kind NOT IN ('NULL', 'OBJECT', 'ARRAY') GROUP BY ALL"""

FIELD_DRIFT = f"""
    WITH {_PAGES}
    SELECT entity, field.key AS field_name,
           CASE field.type WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
                ELSE 'number' END AS json_kind,
           count(*) AS record_count, min(poll_no) AS first_poll_no, max(poll_no) AS last_poll_no
    FROM records, json_each(r) field GROUP BY ALL"""

FLAT_TASKS = f"""
    WITH {_PAGES}
    SELECT response_id, list_idx, {fields(integer, "id")}, {fields(text, "text")},
           {fields(boolean, "is_completed")}, {fields(integer, "updated_at")},
           {text("r", ".result.text")} AS result__text,
           {text("r", "._links.self.href")} AS _links__self__href
    FROM records WHERE entity = 'tasks'"""
