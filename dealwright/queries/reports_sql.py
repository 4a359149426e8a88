"""DuckDB reference SQL for the queries in `dealwright.queries.reports`."""

from dealwright.queries.common_sql import EVENTS, LIVE_LEADS, month

_OUTCOMES = """count(*) FILTER (status_id = 142) AS won_count,
    count(*) FILTER (status_id = 143) AS lost_count"""
_WIN_RATE = "won_count / nullif(won_count + lost_count, 0) AS win_rate"
_WON_AMOUNT = "CAST(coalesce(sum(price) FILTER (status_id = 142), 0) AS bigint)"

MANAGER_SCORECARD = f"""
    WITH {LIVE_LEADS}
    SELECT *, {_WIN_RATE}, rank() OVER (ORDER BY won_count DESC) AS won_rank
    FROM (
        SELECT responsible_user_id AS manager_id, coalesce(u.name, 'Noma''lum') AS manager_name,
               count(*) FILTER (coalesce(status_id, 0) NOT IN (142, 143)) AS open_count,
               {_OUTCOMES}, {_WON_AMOUNT} AS won_amount
        FROM live LEFT JOIN crm_users u ON u.id = responsible_user_id GROUP BY ALL)"""

FUNNEL_SUBTOTALS = f"""
    WITH {LIVE_LEADS}
    SELECT 0 AS depth, NULL AS pipeline_id, NULL AS status_id, NULL AS manager_id,
           count(*) AS lead_count, NULL AS share_of_parent
    FROM live HAVING count(*) > 0
    UNION ALL
    SELECT 1, pipeline_id, NULL, NULL, count(*), count(*) / sum(count(*)) OVER ()
    FROM live GROUP BY pipeline_id
    UNION ALL
    SELECT 2, pipeline_id, status_id, NULL, count(*),
           count(*) / sum(count(*)) OVER (PARTITION BY pipeline_id)
    FROM live GROUP BY pipeline_id, status_id
    UNION ALL
    SELECT 3, pipeline_id, status_id, responsible_user_id, count(*),
           count(*) / sum(count(*)) OVER (PARTITION BY pipeline_id, status_id)
    FROM live GROUP BY pipeline_id, status_id, responsible_user_id"""

FILLED_MONTHLY_SERIES = f"""
    WITH {LIVE_LEADS},
    counts AS (
        SELECT responsible_user_id AS manager_id, {month("created_at")} AS month, count(*) AS leads
        FROM live WHERE created_at IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT manager_id, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
                                   FROM counts)) AS created_month
        FROM (SELECT DISTINCT manager_id FROM counts))
    SELECT g.manager_id, created_month, coalesce(leads, 0) AS lead_count,
           CAST(sum(lead_count) OVER in_order AS bigint) AS cumulative_count,
           lead_count - lag(lead_count) OVER in_order AS month_change
    FROM grid g
    LEFT JOIN counts c ON c.manager_id IS NOT DISTINCT FROM g.manager_id AND month = created_month
    WINDOW in_order AS (PARTITION BY g.manager_id ORDER BY created_month)"""


def custom_field_values(field_code: str) -> str:
    return f"""list_filter(
        flatten([[item.value FOR item IN field['values']]
                 FOR field IN coalesce(custom_fields_values, []) IF field.field_code = '{field_code}']),
        lambda text: text IS NOT NULL)"""


WIDE_CUSTOM_FIELDS = f"""
    WITH {LIVE_LEADS}
    SELECT id AS lead_id, {custom_field_values("SOURCE")}[1] AS source, {custom_field_values("REGION")}[1] AS region,
           {custom_field_values("PRODUCTS")} AS products,
           try_cast(regexp_extract({custom_field_values("QUANTITY")}[1], '^ *([0-9]{{1,18}}) *$', 1)
                    AS bigint) AS quantity
    FROM live"""

TAG_OUTCOMES = f"""
    WITH {LIVE_LEADS},
    tagged AS (
        SELECT DISTINCT id, pipeline_id, status_id, lower(trim(item.name, ' ')) AS tag
        FROM (SELECT *, unnest(_embedded.tags) AS item FROM live))
    SELECT pipeline_id, tag, count(*) AS lead_count, {_OUTCOMES}, {_WIN_RATE}
    FROM tagged WHERE tag != '' GROUP BY pipeline_id, tag"""

# Exact sorted durations, for validating the approximate quantiles.
SORTED_SALES_CYCLES = f"""
    WITH {LIVE_LEADS}
    SELECT pipeline_id, CASE status_id WHEN 142 THEN 'won' ELSE 'lost' END AS outcome,
           list_sort(list(closed_at - created_at)) AS cycles
    FROM live WHERE status_id IN (142, 143) AND closed_at >= created_at GROUP BY ALL"""

STAGE_TRANSITIONS = f"""
    WITH {EVENTS}
    SELECT source.pipeline_id AS from_pipeline_id, source.status_id AS from_status_id,
           target.pipeline_id AS to_pipeline_id, target.status_id AS to_status_id,
           count(*) AS move_count, count(DISTINCT lead_id) AS lead_count
    FROM moves GROUP BY ALL"""

STAGE_DWELL_TIMES = f"""
    WITH {EVENTS}
    SELECT pipeline_id, status_id, count(seconds) AS finished_stays,
           count(*) - count(seconds) AS open_stays, avg(seconds) AS mean_seconds,
           median(seconds) AS median_seconds
    FROM (SELECT *, lead(created_at) OVER (PARTITION BY lead_id ORDER BY created_at, event_id)
                        - created_at AS seconds
          FROM moves)
    GROUP BY ALL"""

FUNNEL_CONVERSION = f"""
    WITH {LIVE_LEADS}, {EVENTS},
    stages AS (
        SELECT pipeline_id, id AS status_id, sort AS stage_sort FROM crm_statuses
        WHERE id != 143 AND sort IS NOT NULL),
    visits AS (
        SELECT id, pipeline_id, status_id FROM live
        UNION SELECT lead_id, source.pipeline_id, source.status_id FROM lead_events
        UNION SELECT lead_id, target.pipeline_id, target.status_id FROM lead_events),
    counted AS (
        FROM visits JOIN stages USING (pipeline_id, status_id)
        SEMI JOIN live USING (id, pipeline_id)),
    reach AS (
        SELECT *, (SELECT count(DISTINCT id) FROM counted c
                   WHERE c.pipeline_id = s.pipeline_id AND c.stage_sort >= s.stage_sort)
                      AS reached_count
        FROM stages s)
    SELECT reach.*, reached_count / total AS reach_rate
    FROM reach
    LEFT JOIN (SELECT pipeline_id, count(*) AS total FROM live GROUP BY ALL) USING (pipeline_id)"""

MONTH_END_STAGE_COUNTS = f"""
    WITH {EVENTS},
    months AS (
        SELECT CAST(unnest(generate_series({month("min(created_at)")}, {month("max(created_at)")},
                                           INTERVAL 1 MONTH)) AS date) AS report_month
        FROM moves),
    standing AS (
        SELECT report_month, pipeline_id, status_id
        FROM months JOIN moves ON {month("created_at")} <= report_month
        QUALIFY row_number() OVER (
            PARTITION BY report_month, lead_id ORDER BY created_at DESC, event_id DESC) = 1)
    SELECT *, count(*) AS lead_count FROM standing GROUP BY ALL"""

MESSAGE_REPLIES = f"""
    WITH {EVENTS},
    replies AS (
        SELECT lead_id, created_at, min(event_id) AS reply_id FROM lead_events
        WHERE type IN ('outgoing_chat_message', 'outgoing_call') GROUP BY ALL)
    SELECT event_id, m.lead_id, m.created_at, reply_id, r.created_at - m.created_at AS wait_seconds
    FROM (FROM lead_events WHERE type = 'incoming_chat_message') m
    ASOF LEFT JOIN replies r ON m.lead_id = r.lead_id AND m.created_at <= r.created_at"""

CALLS_BY_OWNER = f"""
    WITH {EVENTS},
    handovers AS (
        FROM lead_events WHERE type = 'entity_responsible_changed'
                           AND old_manager IS NOT NULL AND new_manager IS NOT NULL),
    latest AS (
        SELECT lead_id, created_at, arg_max(new_manager, event_id) AS manager
        FROM handovers GROUP BY ALL),
    earliest AS (
        SELECT lead_id, first(old_manager ORDER BY created_at, event_id) AS manager
        FROM handovers GROUP BY ALL)
    SELECT coalesce(h.manager, e.manager, l.responsible_user_id) AS manager_id,
           {month("c.created_at")} AS call_month, count(*) AS call_count,
           CAST(coalesce(sum(duration), 0) AS bigint) AS call_seconds
    FROM (FROM lead_events WHERE type IN ('incoming_call', 'outgoing_call')) c
    ASOF LEFT JOIN latest h ON c.lead_id = h.lead_id AND c.created_at >= h.created_at
    LEFT JOIN earliest e ON e.lead_id = c.lead_id LEFT JOIN crm_leads l ON l.id = c.lead_id
    GROUP BY ALL"""

TASK_BACKLOG = """
    SELECT responsible_user_id AS manager_id, task_type, count(*) AS open_count,
           count(*) FILTER (complete_till < as_of) AS overdue_count,
           max(as_of - complete_till) FILTER (complete_till < as_of) AS max_overdue_seconds
    FROM (SELECT *, max(updated_at) OVER () AS as_of FROM crm_tasks)
    WHERE NOT is_completed GROUP BY ALL"""

NEGLECTED_LEADS = f"""
    WITH {LIVE_LEADS}, {EVENTS},
    as_of AS (SELECT max(updated_at) FROM crm_leads)
    FROM (
        SELECT id AS lead_id, responsible_user_id AS manager_id,
               (SELECT max(e.created_at) FROM lead_events e
                WHERE e.lead_id = l.id AND e.created_at <= (FROM as_of)) AS last_event_at
        FROM live l
        WHERE coalesce(status_id, 0) NOT IN (142, 143) AND NOT EXISTS (
            FROM crm_tasks WHERE entity_type = 'leads' AND entity_id = l.id AND NOT is_completed))
    WHERE last_event_at IS NULL OR (FROM as_of) - last_event_at > 2592000"""

COMPANY_OVERVIEW = f"""
    WITH {LIVE_LEADS}, {EVENTS},
    owned (company_id, task_type_name, event_type_name, entity_id) AS (
        SELECT id, 'companies', 'company', id FROM crm_companies
        UNION ALL SELECT company_id, 'leads', 'lead', id FROM live)
    SELECT c.id AS company_id, c.name,
           (SELECT count(*) FROM crm_contacts p WHERE p.company_id = c.id AND NOT p.is_deleted)
               AS contact_count,
           (SELECT count(*) FROM live l WHERE l.company_id = c.id) AS lead_count,
           (SELECT {_WON_AMOUNT} FROM live l WHERE l.company_id = c.id) AS won_amount,
           (SELECT count(*) FROM owned o JOIN crm_tasks t USING (entity_id)
            WHERE o.company_id = c.id AND t.entity_type = task_type_name AND NOT is_completed)
               AS open_tasks,
           (SELECT max(e.created_at) FROM owned o JOIN first_deliveries e USING (entity_id)
            WHERE o.company_id = c.id AND e.entity_type = event_type_name) AS last_event_at
    FROM crm_companies c WHERE NOT c.is_deleted"""

# Exact distinct counts, for validating the approximate active lead counts.
EXACT_ACTIVE_LEADS = f"""
    SELECT {month("created_at")} AS event_month, type, count(DISTINCT entity_id) AS active_leads
    FROM crm_events WHERE entity_type = 'lead' AND entity_id IS NOT NULL AND type IS NOT NULL
    GROUP BY event_month, ROLLUP (type)"""

COHORT_OUTCOMES = f"""
    WITH {LIVE_LEADS},
    dated AS (
        SELECT pipeline_id, status_id, {month("created_at")} AS cohort_month,
               CASE WHEN status_id IN (142, 143) AND closed_at >= created_at
                    THEN {month("closed_at")} END AS closed
        FROM live WHERE created_at IS NOT NULL),
    aged AS (
        SELECT *, CAST(unnest(range(1 + datediff('month', cohort_month,
                   (SELECT max(greatest(cohort_month, closed)) FROM dated)))) AS int) AS age_months
        FROM dated)
    SELECT pipeline_id, cohort_month, age_months, count(*) AS cohort_size, {_OUTCOMES},
           won_count / cohort_size AS won_share
    FROM (SELECT * REPLACE (CASE WHEN datediff('month', cohort_month, closed) <= age_months
                                 THEN status_id END AS status_id) FROM aged)
    GROUP BY pipeline_id, cohort_month, age_months"""
