"""DuckDB queries for the final results in `dealwright.queries.streams`."""

from dealwright.queries.common_sql import (
    ALL_RESPONSES,
    EVENTS_WITH_CURSOR,
    LEAD_VERSIONS,
    MERGED_LEAD_COLUMNS,
    ORDER_BY_LATEST,
    accepted_records,
    boolean,
    fields,
    epoch_to_timestamp,
    integer,
    month,
)

LATEST_LEAD_VERSIONS = f"""
    WITH {LEAD_VERSIONS}
    SELECT {MERGED_LEAD_COLUMNS} FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC NULLS LAST) = 1"""

CURRENT_STAGE_COUNTS = f"""
    SELECT responsible_user_id AS manager_id, pipeline_id, status_id, count(*) AS lead_count
    FROM ({LATEST_LEAD_VERSIONS}) WHERE NOT is_deleted GROUP BY ALL"""

_DEDUPLICATED_EVENTS_CTES = f"""
    {EVENTS_WITH_CURSOR},
    kept AS (
        FROM with_cursor WHERE cursor_value IS NULL OR created_at >= cursor_value
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_no) = 1)"""

DEDUPLICATED_EVENTS = f"""
    WITH {_DEDUPLICATED_EVENTS_CTES} SELECT id, type, entity_type, entity_id, created_at, poll_no FROM kept"""

EVENTS_WITHIN_GRACE_PERIOD = f"""
    WITH {EVENTS_WITH_CURSOR}
    SELECT id, type, entity_type, entity_id, created_at, poll_no
    FROM with_cursor WHERE cursor_value IS NULL OR cursor_value - created_at < 7 * 86400
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY poll_no) = 1"""

EVENTS_PER_WINDOW = f"""
    WITH {_DEDUPLICATED_EVENTS_CTES}
    SELECT time_bucket(INTERVAL 15 MINUTE, {epoch_to_timestamp("created_at")}) AS window_start, type,
           count(*) AS event_count
    FROM kept GROUP BY ALL"""

WORKING_SESSIONS = f"""
    WITH {_DEDUPLICATED_EVENTS_CTES},
    gaps AS (
        SELECT created_by AS manager_id, created_at,
               created_at - lag(created_at) OVER (PARTITION BY created_by ORDER BY created_at)
                   AS gap
        FROM kept WHERE created_by != 0)
    SELECT manager_id, {epoch_to_timestamp("min(created_at)")} AS started_at,
           {epoch_to_timestamp("max(created_at)")} AS ended_at, count(*) AS event_count
    FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY manager_id ORDER BY created_at)
                        AS session
          FROM gaps)
    GROUP BY manager_id, session"""

_MODEL_RESPONSES = (
    f"(FROM {ALL_RESPONSES} WHERE entity IN ('users', 'pipelines', 'leads'))"
)

LAST_PUBLISHED_MONTHLY_REPORT = f"""
    WITH {accepted_records(_MODEL_RESPONSES, "stop IS NULL OR place < stop")},
    builds AS (
        SELECT poll_no AS build FROM {ALL_RESPONSES}
        EXCEPT SELECT poll_no FROM polls WHERE stop IS NOT NULL),
    stored AS MATERIALIZED (
        SELECT build, entity, r FROM builds JOIN accepted ON poll_no <= build
        QUALIFY row_number() OVER (PARTITION BY build, entity, record_id {ORDER_BY_LATEST}) = 1),
    deals AS (
        SELECT build,
               {fields(integer, "responsible_user_id", "pipeline_id", "status_id", "created_at")}
        FROM stored WHERE entity = 'leads' AND NOT {boolean("r", ".is_deleted")}),
    managers AS (
        SELECT build, {integer("r", ".id")} AS responsible_user_id
        FROM stored WHERE entity = 'users'),
    gated AS (
        SELECT build FROM deals
        WHERE pipeline_id IS NULL OR status_id IS NULL OR created_at IS NULL
        UNION SELECT build FROM deals ANTI JOIN managers USING (build, responsible_user_id))
    SELECT CAST({month("created_at")} AS timestamp) AS created_month, count(*) AS lead_count,
           CAST(sum(count(*)) OVER (ORDER BY created_month) AS bigint) AS cumulative_count,
           build AS built_at_poll
    FROM deals WHERE build = (SELECT max(build) FROM (FROM builds EXCEPT FROM gated))
    GROUP BY created_month, build"""
