"""DuckDB reference SQL for the queries in `dealwright.queries.quality`."""

from dealwright.queries.common_sql import EVENTS, EVENTS_WITH_CURSOR, LIVE_LEADS
from dealwright.queries.models_sql import CHECKS, MODELS

CHECK_FAILURES = f"WITH {CHECKS} FROM checks"

MISSING_FACT_VALUES = f"WITH {MODELS} " + " UNION ALL ".join(
    f"SELECT lead_id, '{column}' AS column_name FROM fct_leads WHERE {column} IS NULL"
    for column in ("lead_id", "manager_id", "pipeline_id", "status_id", "created_at")
)

DUPLICATE_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, CAST(id AS varchar) AS key_value, count(*) AS occurrences
    FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
    for table in ("crm_leads", "lead_changes", "crm_events", "crm_statuses")
)

ORPHANED_ROWS = f"""
    WITH {LIVE_LEADS}
    FROM (
        SELECT 'lead_manager' AS relation, l.id AS child_id, responsible_user_id AS missing_id
        FROM live l ANTI JOIN crm_users p ON p.id = l.responsible_user_id
        UNION ALL
        SELECT 'lead_company', l.id, company_id
        FROM live l ANTI JOIN crm_companies p ON p.id = l.company_id
        UNION ALL
        SELECT 'task_lead', t.id, entity_id
        FROM crm_tasks t ANTI JOIN crm_leads p ON p.id = t.entity_id WHERE entity_type = 'leads')
    WHERE missing_id IS NOT NULL"""

UNRECONCILED_VARIANTS = f"""
    WITH {LIVE_LEADS}
    SELECT *, (SELECT count(*) FROM live) AS fact_total
    FROM (
        SELECT 'both_keys' AS variant, count(*) AS mart_total
        FROM live l LEFT JOIN crm_statuses s ON s.id = l.status_id AND s.pipeline_id = l.pipeline_id
        UNION ALL
        SELECT 'status_only', count(*) FROM live l LEFT JOIN crm_statuses s ON s.id = l.status_id)
    WHERE mart_total != (SELECT count(*) FROM live)"""

STAGE_MISMATCHES = f"""
    WITH {LIVE_LEADS}, {EVENTS}
    SELECT lead_id, l.pipeline_id, l.status_id, event_id, m.pipeline_id AS event_pipeline_id,
           m.status_id AS event_status_id
    FROM live l JOIN moves m ON m.lead_id = l.id AND m.created_at <= l.updated_at
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY m.created_at DESC, event_id DESC) = 1
        AND (l.pipeline_id IS DISTINCT FROM m.pipeline_id
             OR l.status_id IS DISTINCT FROM m.status_id)"""

FIELD_FILL_RATES = """
    WITH records AS (
        SELECT 'leads' AS entity_type, id, custom_fields_values FROM crm_leads WHERE NOT is_deleted
        UNION ALL SELECT 'contacts', id, custom_fields_values FROM crm_contacts WHERE NOT is_deleted
        UNION ALL
        SELECT 'companies', id, custom_fields_values FROM crm_companies WHERE NOT is_deleted),
    used AS (
        SELECT entity_type, field.field_id,
               count(DISTINCT id) FILTER (
                   len(list_filter(field['values'], lambda v: trim(v.value, ' ') != '')) > 0
               ) AS filled
        FROM (SELECT entity_type, id, unnest(custom_fields_values) AS field FROM records)
        WHERE field.field_id IS NOT NULL GROUP BY ALL),
    defined AS (
        SELECT entity_type, id AS field_id, name, true AS is_defined FROM crm_fields
        WHERE entity_type IN ('leads', 'contacts', 'companies')),
    totals AS (SELECT entity_type, count(*) AS total FROM records GROUP BY ALL)
    SELECT entity_type, field_id, name AS field_name, coalesce(is_defined, false) AS is_defined,
           coalesce(filled, 0) AS filled_records, coalesce(filled, 0) / total AS fill_rate
    FROM defined FULL JOIN used USING (entity_type, field_id)
    LEFT JOIN totals USING (entity_type)"""

_RUN_LOG_CTE = """
    log AS (SELECT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at) FROM etl_run_log)"""

DAILY_LOAD_HEALTH = f"""
    WITH {_RUN_LOG_CTE}
    SELECT table_name, CAST(logged_at AS date) AS log_day, count(*) AS attempts,
           count(*) FILTER (status = 'failed') AS failures,
           CAST(coalesce(sum(rows_loaded) FILTER (status = 'success'), 0) AS bigint) AS rows_loaded,
           max(logged_at) FILTER (status = 'success') AS last_success_at,
           first(error ORDER BY logged_at DESC, id DESC) FILTER (status = 'failed') AS last_error
    FROM log GROUP BY ALL"""

OUTAGES = f"""
    WITH {_RUN_LOG_CTE},
    numbered AS (
        SELECT *, lead(logged_at) OVER in_order AS next_at,
               count(*) FILTER (status != 'failed') OVER in_order AS stretch
        FROM log WINDOW in_order AS (PARTITION BY table_name ORDER BY logged_at, id))
    SELECT table_name, first(id ORDER BY logged_at, id) AS first_id, min(logged_at) AS started_at,
           count(*) AS failed_attempts, last(next_at ORDER BY logged_at, id) AS recovered_at
    FROM numbered WHERE status = 'failed' GROUP BY table_name, stretch HAVING count(*) >= 3"""

LATE_EVENTS_PER_POLL = f"""
    WITH {EVENTS_WITH_CURSOR}
    SELECT poll_no, cursor_value, count(*) AS delivered_rows,
           count(*) FILTER (created_at < cursor_value) AS late_rows,
           count(DISTINCT id) FILTER (is_lost) AS lost_events,
           max(cursor_value - created_at) FILTER (is_lost) AS max_lateness_seconds
    FROM (SELECT *, created_at < cursor_value AND poll_no = min(poll_no) OVER (PARTITION BY id)
                        AS is_lost
          FROM with_cursor)
    GROUP BY ALL"""

# Exact row counts per entity, for validating the heavy-hitter estimates.
ROWS_PER_RECORD = """
    SELECT entity_type, entity_id, count(*) AS row_count FROM crm_events
    WHERE entity_type IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL"""
