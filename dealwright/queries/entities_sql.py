"""DuckDB reference queries for `dealwright.queries.entities`."""

from dealwright.queries.common_sql import (
    ALL_RESPONSES,
    ORDER_BY_LATEST,
    PRICE,
    accepted_records,
    boolean,
    fields,
    integer,
    items,
    json_nodes_cte,
    text,
)


def _merged_ctes(table: str, entity_pattern: str) -> str:
    """Build CTEs ending in ``merged``, the latest accepted record per matching entity and ID."""
    return f"""{accepted_records(f"(FROM {table} WHERE entity LIKE '{entity_pattern}')")},
    merged AS (
        FROM accepted
        QUALIFY row_number() OVER (PARTITION BY entity, record_id {ORDER_BY_LATEST}) = 1)"""


def _extract_list_field(path: str, extractor, field: str) -> str:
    return (
        f"list_transform({items('r', path)}, lambda item: {extractor('item', field)})"
    )


STORED_ACCOUNT = f"""
    WITH {_merged_ctes("api_snapshots", "account")}
    SELECT {fields(integer, "id")}, {fields(text, "name")},
           {fields(boolean, "is_api_filter_enabled")}
    FROM accepted WHERE poll_no = (SELECT max(poll_no) FROM accepted)"""

STORED_USERS = f"""
    WITH {_merged_ctes("api_snapshots", "users")}
    SELECT {fields(integer, "id")}, {fields(text, "name", "email")},
           {boolean("r", ".rights.is_active")} AS rights__is_active,
           {_extract_list_field("._embedded.roles", text, ".name")} AS role_names,
           {_extract_list_field("._embedded.groups", text, ".name")} AS group_names
    FROM merged"""

STORED_FUNNEL_STAGES = f"""
    WITH {_merged_ctes("api_snapshots", "pipelines")},
    stages AS (
        SELECT record_id, unnest(list) AS stage, generate_subscripts(list, 1) - 1 AS position
        FROM (SELECT record_id, {items("r", "._embedded.statuses")} AS list FROM merged))
    SELECT {integer("r", ".id")} AS pipeline_id, {text("r", ".name")} AS funnel_name,
           CAST(position AS int) AS list_idx, {integer("stage", ".id")} AS status_id,
           {text("stage", ".name")} AS status_name, {integer("stage", ".sort")} AS status_sort
    FROM merged LEFT JOIN stages USING (record_id)"""

STORED_CUSTOM_FIELDS = f"""
    WITH {_merged_ctes("api_snapshots", "%_custom_fields")}
    SELECT entity AS table_name, {fields(integer, "id")}, {fields(text, "name", "code", "type")},
           {_extract_list_field(".enums", text, ".value")} AS enum_values
    FROM merged"""

STORED_LEADS = f"""
    WITH {_merged_ctes("api_pages", "leads")}
    SELECT {fields(integer, "id")}, {fields(text, "name")}, {PRICE} AS price,
           {fields(integer, "responsible_user_id", "pipeline_id", "status_id")},
           {fields(integer, "created_at", "updated_at")}, {fields(boolean, "is_deleted")},
           {_extract_list_field("._embedded.tags", integer, ".id")} AS tag_ids
    FROM merged"""

STORED_CONTACTS = f"""
    WITH {_merged_ctes("api_pages", "contacts")}
    SELECT {fields(integer, "id")}, {fields(text, "name")},
           {fields(integer, "responsible_user_id", "updated_at")}, {fields(boolean, "is_deleted")},
           list_filter(
               flatten(list_transform(
                   list_filter({items("r", ".custom_fields_values")},
                               lambda field: (field ->> '$.field_code') = 'PHONE'),
                   lambda field: json_extract_string(field, '$.values[*].value'))),
               lambda phone: phone IS NOT NULL) AS phones,
           {_extract_list_field("._embedded.companies", integer, ".id")} AS company_ids
    FROM merged"""

STORED_COMPANIES = f"""
    WITH {_merged_ctes("api_pages", "companies")}
    SELECT {fields(integer, "id")}, {fields(text, "name")},
           {fields(integer, "responsible_user_id", "created_at", "updated_at")},
           {fields(boolean, "is_deleted")},
           {_extract_list_field(".custom_fields_values", integer, ".field_id")} AS field_ids
    FROM merged"""

STORED_TASKS = f"""
    WITH {_merged_ctes("api_pages", "tasks")}
    SELECT {fields(integer, "id")}, {fields(text, "entity_type")},
           {fields(integer, "entity_id", "responsible_user_id")}, {fields(boolean, "is_completed")},
           {fields(integer, "complete_till", "updated_at")},
           {text("r", ".result.text")} AS result__text,
           {_extract_list_field(".watcher_ids", integer, "")} AS watcher_ids
    FROM merged"""

STORED_EVENTS = f"""
    WITH {_merged_ctes("api_pages", "events")}
    SELECT {fields(text, "id", "type", "entity_type")},
           {fields(integer, "entity_id", "created_by", "created_at")}, poll_no
    FROM accepted"""

ALL_DELIVERED_LEADS = f"""
    WITH {_merged_ctes("api_pages", "leads")}
    SELECT response_id, list_idx, {fields(integer, "id")}, {PRICE} AS price,
           CASE WHEN price IS NULL THEN {text("r", ".price")} END AS price__v_text,
           {fields(integer, "labor_cost")}
    FROM delivered"""

# Expected non-null count per field, summed over its base column and type-variant columns.
VALUES_PER_FIELD = f"""
    WITH {accepted_records(ALL_RESPONSES, "stop IS NULL OR place < stop")},
    kept AS (
        FROM accepted
        QUALIFY CASE entity WHEN 'events' THEN true
                     WHEN 'account' THEN poll_no = max(poll_no) OVER (PARTITION BY entity)
                     ELSE row_number() OVER (PARTITION BY entity, record_id {ORDER_BY_LATEST}) = 1
                END),
    {json_nodes_cte("kept")}
    SELECT table_name, column_name, count(*) AS value_count
    FROM nodes WHERE json_kind NOT IN ('NULL', 'OBJECT', 'ARRAY') GROUP BY ALL"""
