"""DuckDB reference queries for `dealwright.queries.loads` and `.raw_layer`."""

from dealwright.queries.common_sql import (
    ALL_RESPONSES,
    ORDER_BY_LATEST,
    accepted_records,
    boolean,
    fields,
    integer,
    items,
    json_nodes_cte,
    text,
)
from dealwright.queries.entities_sql import STORED_EVENTS, STORED_LEADS

_RECORDS_BEFORE_FAILURE = accepted_records(
    ALL_RESPONSES, "stop IS NULL OR place < stop"
)
_COMPLETE_POLL_RECORDS = accepted_records(ALL_RESPONSES, "stop IS NULL")

_LATEST_RECORDS_PER_POLL = f"""
    {accepted_records("api_pages")},
    newest AS (
        SELECT *, poll_no = (SELECT min(poll_no) FROM polls) AS is_first,
               poll_no = (SELECT max(poll_no) FROM polls) AS is_last
        FROM delivered
        QUALIFY row_number() OVER (PARTITION BY poll_no, entity, record_id {ORDER_BY_LATEST}) = 1)"""

STAGE_REPORT_AFTER_EACH_RUN = f"""
    WITH {_RECORDS_BEFORE_FAILURE},
    builds AS (SELECT poll_no AS build FROM polls WHERE stop IS NULL),
    stored AS MATERIALIZED (
        SELECT build, entity, r FROM builds JOIN accepted ON poll_no <= build
        QUALIFY row_number() OVER (PARTITION BY build, entity, record_id {ORDER_BY_LATEST}) = 1),
    deals AS (
        SELECT build,
               {fields(integer, "responsible_user_id", "pipeline_id", "status_id", "created_at")}
        FROM stored WHERE entity = 'leads' AND NOT {boolean("r", ".is_deleted")}),
    managers AS (
        SELECT build, {integer("r", ".id")} AS responsible_user_id, {fields(text, "name")}
        FROM stored WHERE entity = 'users'),
    stages AS (
        SELECT build, {integer("r", ".id")} AS status_id, {fields(integer, "pipeline_id", "sort")},
               {text("r", ".name")} AS stage_name
        FROM (SELECT build, unnest({items("r", "._embedded.statuses")}) AS r
              FROM stored WHERE entity = 'pipelines')),
    gated AS (
        SELECT build FROM deals
        WHERE pipeline_id IS NULL OR status_id IS NULL OR created_at IS NULL
        UNION SELECT build FROM deals ANTI JOIN managers USING (build, responsible_user_id)
        UNION SELECT build FROM managers WHERE name IS NULL
        UNION SELECT build FROM stages
              WHERE pipeline_id IS NULL OR status_id IS NULL OR stage_name IS NULL
        UNION SELECT build FROM stages GROUP BY build, pipeline_id, status_id HAVING count(*) > 1),
    shown AS (
        SELECT poll_no, max(build) AS build
        FROM polls JOIN (FROM builds EXCEPT FROM gated) ON build <= poll_no GROUP BY ALL)
    SELECT poll_no, name AS manager_name, stage_name, sort AS stage_sort, count(*) AS lead_count
    FROM shown JOIN deals USING (build) JOIN managers USING (build, responsible_user_id)
    LEFT JOIN stages USING (build, pipeline_id, status_id)
    GROUP BY ALL"""

ROWS_LOADED_PER_POLL = f"""
    WITH {_COMPLETE_POLL_RECORDS}, {json_nodes_cte("accepted")}
    SELECT poll_no, table_name, count(*) AS rows_loaded FROM nodes WHERE is_row GROUP BY ALL"""

# Excludes load IDs and error messages, whose exact format is unspecified.
LOGGED_ATTEMPTS = f"""
    WITH {_RECORDS_BEFORE_FAILURE},
    tried AS (
        SELECT poll_no, entity, load_order.place, a.attempt, coalesce(sound, true) AS sound
        FROM polls JOIN load_order ON stop IS NULL OR place <= stop
        LEFT JOIN attempts a USING (poll_no, entity) LEFT JOIN chosen c USING (poll_no, entity)
        WHERE c.attempt IS NULL OR a.attempt <= c.attempt),
    counts AS (SELECT poll_no, entity, count(*) AS records FROM accepted GROUP BY ALL)
    SELECT (SELECT coalesce(max(id), 0) FROM etl_run_log)
               + row_number() OVER (ORDER BY poll_no, place, attempt) AS id,
           'poll_' || poll_no AS dag_run_id, entity AS table_name,
           CASE WHEN sound THEN 'success' ELSE 'failed' END AS status,
           CASE WHEN sound THEN coalesce(records, 0) END AS rows_loaded
    FROM tried LEFT JOIN counts USING (poll_no, entity)"""

ROWS_PER_STORED_RECORD = f"""
    WITH deals AS MATERIALIZED ({STORED_LEADS})
    SELECT 'leads' AS table_name, CAST(id AS varchar) AS record_id,
           CAST(1 AS bigint) AS row_count, updated_at AS cursor_value
    FROM deals
    UNION ALL
    SELECT 'leads___embedded__tags', CAST(id AS varchar), len(tag_ids), updated_at
    FROM deals WHERE len(tag_ids) > 0
    UNION ALL
    SELECT 'events', id, count(*), max(created_at) FROM ({STORED_EVENTS}) GROUP BY id"""

RECORDS_AFTER_REFRESHING_LEADS = f"""
    WITH {_LATEST_RECORDS_PER_POLL}
    SELECT entity, {fields(integer, "id", "updated_at")},
           len({items("r", ".custom_fields_values")}) AS field_count
    FROM newest
    WHERE CASE WHEN entity = 'leads' AND EXISTS (
                   FROM chosen c WHERE c.entity = 'leads' AND c.attempt IS NOT NULL
                                   AND c.poll_no = (SELECT max(poll_no) FROM polls))
               THEN is_last ELSE is_first AND entity IN ('leads', 'contacts') END"""

TABLE_SIZES_AFTER_REFRESH = f"""
    WITH {_COMPLETE_POLL_RECORDS},
    kept AS (
        FROM delivered
        WHERE poll_no = (
            SELECT max(poll_no) FROM polls WHERE stop IS NULL AND poll_no IN (
                (SELECT min(poll_no) FROM polls), (SELECT max(poll_no) FROM polls)))
        QUALIFY entity IN ('account', 'events')
             OR row_number() OVER (PARTITION BY entity, record_id {ORDER_BY_LATEST}) = 1),
    {json_nodes_cte("kept")}
    SELECT table_name, count(*) AS row_count FROM nodes WHERE is_row GROUP BY ALL"""

COMPANIES_PER_DESTINATION = f"""
    WITH {_LATEST_RECORDS_PER_POLL}
    SELECT destination, {fields(integer, "id")}, {fields(text, "name")},
           {fields(integer, "updated_at")}
    FROM (SELECT 'old' AS destination, * FROM newest WHERE is_first
          UNION ALL SELECT 'new', * FROM newest WHERE is_last)
    WHERE entity = 'companies'"""

DRIFTED_LEADS = f"""
    WITH {_LATEST_RECORDS_PER_POLL},
    listing AS (
        SELECT {fields(integer, "id", "updated_at")} FROM newest WHERE entity = 'leads' AND is_last)
    SELECT id,
           CASE WHEN s.updated_at IS NULL THEN 'missed' WHEN l.updated_at IS NULL THEN 'vanished'
                ELSE 'stale' END AS drift,
           s.updated_at AS stored_updated_at, l.updated_at AS listed_updated_at
    FROM ({STORED_LEADS}) s FULL JOIN listing l USING (id)
    WHERE s.updated_at IS DISTINCT FROM l.updated_at"""

# CTEs for the records stored after each poll (keyed by that poll's number) and the run log.
_RAW_LAYER = f"""
    {_RECORDS_BEFORE_FAILURE},
    stored AS MATERIALIZED (
        SELECT after AS poll_no, entity, record_id, cursor_value, r
        FROM (SELECT poll_no AS after FROM polls) JOIN accepted ON accepted.poll_no <= after
        QUALIFY CASE entity WHEN 'events' THEN true
            WHEN 'account' THEN accepted.poll_no = max(accepted.poll_no) OVER (
                PARTITION BY after, entity)
            ELSE 1 = row_number() OVER (PARTITION BY after, entity, record_id
                ORDER BY cursor_value DESC, accepted.poll_no DESC, response_id DESC, list_idx DESC)
            END),
    {json_nodes_cte("stored")},
    log AS (
        SELECT row_number() OVER (ORDER BY id) AS id, CAST(dag_run_id[6:] AS int) AS run, status
        FROM ({LOGGED_ATTEMPTS}))"""

RAW_TABLE_STATS_AFTER_EACH_POLL = f"""
    WITH {_RAW_LAYER}
    SELECT poll_no, table_name, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
           max(cursor_value) AS max_cursor
    FROM nodes WHERE is_row GROUP BY ALL
    UNION ALL
    SELECT poll_no, 'etl_run_log', count(*), count(*), NULL
    FROM polls JOIN log ON run <= poll_no GROUP BY poll_no"""

ROWS_AND_VALUES_PER_RECORD = f"""
    WITH {_RAW_LAYER}
    SELECT table_name, record_id, count(*) FILTER (is_row) AS row_count,
           count(*) FILTER (json_kind NOT IN ('OBJECT', 'ARRAY', 'NULL')) AS value_count,
           max(max(cursor_value)) OVER (PARTITION BY split_part(table_name, '__', 1), record_id)
               AS cursor_value
    FROM nodes WHERE poll_no = (SELECT max(poll_no) FROM polls) GROUP BY table_name, record_id
    UNION ALL
    SELECT 'etl_run_log', CAST(id AS varchar), 1, if(status = 'failed', 7, 8), NULL FROM log"""
