"""DuckDB reference SQL for the queries in `dealwright.queries.steps`."""

from dealwright.queries.common_sql import (
    EVENTS_WITH_CURSOR,
    MERGED_LEAD_COLUMNS,
    accepted_records,
)
from dealwright.queries.models_sql import MODELS


def _changed_records_sql(
    entity: str, key_type: str = "bigint", cursor_column: str = "updated_at"
) -> str:
    return f"""
    WITH {accepted_records("api_pages")}
    SELECT poll_no, response_id, list_idx, CAST(record_id AS {key_type}) AS id,
           cursor_value AS {cursor_column}
    FROM accepted WHERE entity = '{entity}'"""


CHANGED_LEADS = _changed_records_sql("leads")
CHANGED_CONTACTS = _changed_records_sql("contacts")
CHANGED_COMPANIES = _changed_records_sql("companies")
CHANGED_TASKS = _changed_records_sql("tasks")
NEW_EVENTS = _changed_records_sql("events", "varchar", "created_at")

CURSOR_BOUNDARY_EVENTS = f"""
    WITH {EVENTS_WITH_CURSOR}
    SELECT poll_no, id, created_at,
           poll_no = min(poll_no) OVER (PARTITION BY id, created_at) AS accepted
    FROM with_cursor QUALIFY created_at = cursor_value"""

LAST_BATCH_OF_CHANGES = f"""
    SELECT {MERGED_LEAD_COLUMNS} FROM lead_changes QUALIFY poll_no = max(poll_no) OVER ()"""

LIVE_LEAD_IDS = f"WITH {MODELS} SELECT lead_id, is_deleted FROM stg_leads"

LEAD_TIMESTAMPS = f"WITH {MODELS} SELECT lead_id, created_at, updated_at FROM stg_leads"

LEAD_MONTHS = f"""
    WITH {MODELS}
    SELECT lead_id, CAST(date_trunc('month', created_at) AS timestamp) AS created_month
    FROM stg_leads"""

LEAD_STAGE_KEYS = f"""
    WITH {MODELS} SELECT lead_id, printf('%d-%d', pipeline_id, status_id) AS stage_key
    FROM stg_leads"""

LEAD_OUTCOMES = f"""
    WITH {MODELS} SELECT lead_id, status_id = 142 AS is_won, status_id = 143 AS is_lost
    FROM stg_leads"""

LEADS_WITH_MANAGER = (
    f"WITH {MODELS} SELECT lead_id, manager_id, manager_name FROM enriched"
)

LEADS_WITH_STAGE = f"""
    WITH {MODELS}
    SELECT lead_id, pipeline_id, status_id, stage_name, stage_sort
    FROM enriched JOIN fct_leads USING (lead_id)"""

MONTHLY_COUNTS = (
    f"WITH {MODELS} SELECT created_month, lead_count FROM mart_leads_monthly"
)

REPORT_AND_FACT_TOTALS = f"""
    WITH {MODELS}
    SELECT (SELECT count(*) FROM enriched) AS mart_total,
           (SELECT count(*) FROM fct_leads) AS fact_total"""
