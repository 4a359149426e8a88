"""DuckDB reference queries for `dealwright.queries.models`."""

from dealwright.queries.common_sql import EVENTS, epoch_to_timestamp
from dealwright.queries.models import WON_AMOUNT_SHARES

MODELS = f"""
    stg_leads AS (
        SELECT id AS lead_id, name AS lead_name, price, responsible_user_id AS manager_id,
               status_id, pipeline_id, {epoch_to_timestamp("created_at")} AS created_at,
               {epoch_to_timestamp("updated_at")} AS updated_at, is_deleted
        FROM crm_leads WHERE is_deleted = false),
    stg_users AS (SELECT id AS user_id, name AS manager_name, email FROM crm_users),
    stg_statuses AS (SELECT id AS status_id, pipeline_id FROM crm_statuses),
    fct_leads AS (
        SELECT lead_id, manager_id, pipeline_id, status_id, lead_name, created_at, updated_at
        FROM stg_leads),
    dim_managers AS (SELECT id AS manager_id, name AS manager_name, email FROM crm_users),
    dim_stages AS (
        SELECT format('{{}}-{{}}', pipeline_id, id) AS stage_key, pipeline_id, id AS status_id,
               name AS stage_name, sort AS stage_sort, type AS stage_type,
               id = 142 AS is_won, id = 143 AS is_lost
        FROM crm_statuses),
    enriched AS (
        SELECT lead_id, manager_id, ifnull(manager_name, 'Noma''lum') AS manager_name, stage_key,
               stage_name, stage_sort, is_won, is_lost
        FROM fct_leads LEFT JOIN dim_managers USING (manager_id)
        LEFT JOIN dim_stages USING (pipeline_id, status_id)),
    mart_leads_by_stage AS (
        SELECT manager_name, stage_name, stage_sort, count(*) AS lead_count,
               rank() OVER (ORDER BY manager_name, stage_sort NULLS LAST) AS position
        FROM enriched GROUP BY manager_name, stage_name, stage_sort),
    mart_leads_monthly AS (
        SELECT CAST(date_trunc('month', created_at) AS timestamp) AS created_month,
               count(*) AS lead_count,
               CAST(sum(count(*)) OVER in_order AS bigint) AS cumulative_count,
               row_number() OVER in_order AS position
        FROM fct_leads GROUP BY created_month
        WINDOW in_order AS (ORDER BY created_month NULLS LAST))"""

STAGED_LEADS = f"WITH {MODELS} FROM stg_leads"
LEAD_FACT = f"WITH {MODELS} FROM fct_leads"
MANAGER_DIMENSION = f"WITH {MODELS} FROM dim_managers"
STAGE_DIMENSION = f"WITH {MODELS} FROM dim_stages"
ENRICHED_LEADS = f"WITH {MODELS} FROM enriched"
LEADS_BY_STAGE = f"WITH {MODELS} FROM mart_leads_by_stage"
LEADS_BY_MONTH = f"WITH {MODELS} FROM mart_leads_monthly"
MANAGER_SHARES_OF_WINS = f"WITH {MODELS} FROM ({WON_AMOUNT_SHARES})"

_REQUIRED_COLUMNS = {
    "stg_leads": "lead_id",
    "stg_users": "user_id",
    "stg_statuses": "status_id",
    "fct_leads": "lead_id manager_id pipeline_id status_id created_at",
    "dim_managers": "manager_id manager_name",
    "dim_stages": "stage_key pipeline_id status_id stage_name is_won is_lost",
    "mart_leads_monthly": "created_month lead_count cumulative_count",
    "mart_leads_by_stage": "manager_name stage_name stage_sort lead_count",
}

_NULL_CHECKS = [
    f"SELECT '{model}', '{column}', 'not_null', count(*) - count({column}) FROM {model}"
    for model, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
]

_UNIQUE_CHECKS = [
    f"""SELECT '{model}', '{key}', 'unique', count(*) FROM (
        SELECT 1 FROM {model} WHERE {key} IS NOT NULL
        GROUP BY {key}{", pipeline_id" if model == "stg_statuses" else ""} HAVING count(*) > 1)"""
    for model, key in (
        (model, columns.split()[0]) for model, columns in _REQUIRED_COLUMNS.items()
    )
    if model != "mart_leads_by_stage"
]

CHECKS = f"""
    {MODELS},
    checks (model, column_name, check_name, failures) AS (
        {" UNION ALL ".join(_NULL_CHECKS + _UNIQUE_CHECKS)}
        UNION ALL
        SELECT 'fct_leads', 'manager_id', 'relationships', count(manager_id)
        FROM fct_leads ANTI JOIN dim_managers USING (manager_id)
        UNION ALL
        SELECT 'mart_leads_by_stage', 'lead_count', 'count_preserved',
               CAST(coalesce(sum(lead_count), 0) != (SELECT count(*) FROM fct_leads) AS bigint)
        FROM mart_leads_by_stage)"""

GATED_BUILD_OUTCOMES = f"""
    WITH {CHECKS},
    sizes (model, size) AS (
        {" UNION ALL ".join(f"SELECT '{model}', count(*) FROM {model}" for model in _REQUIRED_COLUMNS)}),
    ancestry (model, ancestors) AS (VALUES
        ('fct_leads', ['stg_leads']), ('dim_managers', ['stg_users']),
        ('dim_stages', ['stg_statuses']), ('mart_leads_monthly', ['stg_leads', 'fct_leads']),
        ('mart_leads_by_stage', ['stg_leads', 'stg_users', 'stg_statuses', 'fct_leads',
                                 'dim_managers', 'dim_stages'])),
    outcomes AS (SELECT model, count(*) FILTER (failures > 0) AS failed FROM checks GROUP BY ALL),
    gates AS (
        SELECT *, EXISTS (FROM outcomes o WHERE o.failed > 0 AND list_contains(ancestors, o.model))
                      AS skipped
        FROM outcomes JOIN sizes USING (model) LEFT JOIN ancestry USING (model))
    SELECT model,
           CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END
               AS status,
           CASE WHEN NOT skipped THEN failed END AS failed_checks,
           CASE WHEN NOT skipped THEN size END AS row_count
    FROM gates"""

_JDBC_TEXT_COLUMNS = {
    "fct_leads": "lead_name",
    "dim_managers": "manager_name, email",
    "dim_stages": "stage_key, stage_name",
    "mart_leads_monthly": "''",
    "mart_leads_by_stage": "manager_name, stage_name",
}

JDBC_TABLE_STATS = f"WITH {MODELS} " + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           CAST(coalesce(sum(len(json_keys(to_json(t)))
               - len(json_keys(json_merge_patch('{{}}', to_json(t))))), 0) AS bigint) AS null_cells,
           CAST(coalesce(sum(length(concat({text_columns}))), 0) AS bigint) AS text_chars
    FROM {table} t""" for table, text_columns in _JDBC_TEXT_COLUMNS.items())

EVENT_FACT = f"""
    WITH {EVENTS}
    SELECT event_id, type, entity_type, lead_id AS entity_id, created_by,
           {epoch_to_timestamp("created_at")} AS created_at,
           source.pipeline_id || '-' || source.status_id AS from_stage_key,
           target.pipeline_id || '-' || target.status_id AS to_stage_key,
           if(type = 'entity_responsible_changed', old_manager, NULL) AS from_manager_id,
           if(type = 'entity_responsible_changed', new_manager, NULL) AS to_manager_id,
           if(type IN ('incoming_call', 'outgoing_call'), duration, NULL) AS call_seconds
    FROM typed_events"""
