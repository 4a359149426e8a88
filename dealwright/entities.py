"""CRM entity definitions: record paths, write modes and declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum


class WriteMode(Enum):
    REPLACE = "replace"
    MERGE = "merge"
    APPEND = "append"


@dataclass(frozen=True)
class Entity:
    """Configuration for a feed of JSON records. Only the first five fields are needed to load it.

    Attributes:
        name: The entity name, used in the landing folder and as the root table name.
        record_path: The JSON path to the record list; empty if each response body is one record.
        write_rule: Whether a load overwrites the table, upserts by key or only inserts.
        key: The primary key field.
        cursor: An integer field that increases as records change, used for incremental loads.
        key_type: 'bigint' or 'string'.
        incremental: Whether to drop records below the stored cursor. If false, every record is
            loaded and the cursor field only needs to be present.
        declared: Column types by table, for columns that downstream consumers rely on. These
            columns exist from the first load. All other columns are inferred from the records.
        converted: The ``table.column`` names whose values are coerced from other JSON types:
            digit strings for a bigint column, any scalar for a string column.
        by_day: Whether to partition appended records by the UTC date of their cursor.
    """

    name: str
    record_path: tuple[str, ...]
    write_rule: WriteMode
    key: str = "id"
    cursor: str | None = None
    key_type: str = "bigint"
    incremental: bool = True
    declared: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    converted: tuple[str, ...] = ()
    by_day: bool = False

    def __post_init__(self):
        if self.key_type not in ("bigint", "string"):
            raise ValueError(
                f"{self.name}: a key is 'bigint' or 'string', not {self.key_type!r}"
            )


def _build_column_types(**columns_by_type: str) -> dict[str, str]:
    return {
        name: dtype
        for dtype, names in columns_by_type.items()
        for name in names.split()
    }


def _custom_fields(entity_name: str) -> Entity:
    name = f"{entity_name}_custom_fields"
    return Entity(
        name,
        ("_embedded", "custom_fields"),
        WriteMode.MERGE,
        declared={
            name: _build_column_types(string="name code type"),
            f"{name}__enums": _build_column_types(string="value"),
        },
    )


def _build_custom_field_schemas(entity_name: str) -> dict[str, dict[str, str]]:
    return {
        f"{entity_name}__custom_fields_values": _build_column_types(
            bigint="field_id", string="field_code"
        ),
        f"{entity_name}__custom_fields_values__values": _build_column_types(
            string="value"
        ),
    }


ACCOUNT = Entity(
    "account",
    (),
    WriteMode.REPLACE,
    declared={
        "account": _build_column_types(string="name", boolean="is_api_filter_enabled")
    },
)

USERS = Entity(
    "users",
    ("_embedded", "users"),
    WriteMode.MERGE,
    declared={
        "users": _build_column_types(string="name email", boolean="rights__is_active"),
        "users___embedded__roles": _build_column_types(string="name"),
        "users___embedded__groups": _build_column_types(string="name"),
    },
)

PIPELINES = Entity(
    "pipelines",
    ("_embedded", "pipelines"),
    WriteMode.MERGE,
    declared={
        "pipelines": _build_column_types(string="name"),
        "pipelines___embedded__statuses": _build_column_types(
            bigint="id pipeline_id sort type", string="name"
        ),
    },
)

CUSTOM_FIELDS = tuple(
    _custom_fields(name) for name in ("leads", "contacts", "companies")
)

LEADS = Entity(
    "leads",
    ("_embedded", "leads"),
    WriteMode.MERGE,
    cursor="updated_at",
    declared={
        "leads": _build_column_types(
            string="name",
            bigint="price responsible_user_id pipeline_id status_id created_at",
            boolean="is_deleted",
        ),
        "leads___embedded__tags": _build_column_types(bigint="id", string="name"),
        **_build_custom_field_schemas("leads"),
    },
    converted=("leads.price", "leads__custom_fields_values__values.value"),
)

CONTACTS = Entity(
    "contacts",
    ("_embedded", "contacts"),
    WriteMode.MERGE,
    cursor="updated_at",
    declared={
        "contacts": _build_column_types(
            string="name", bigint="responsible_user_id", boolean="is_deleted"
        ),
        "contacts___embedded__companies": _build_column_types(bigint="id"),
        **_build_custom_field_schemas("contacts"),
    },
    converted=("contacts__custom_fields_values__values.value",),
)

COMPANIES = Entity(
    "companies",
    ("_embedded", "companies"),
    WriteMode.MERGE,
    cursor="updated_at",
    declared={
        "companies": _build_column_types(
            string="name", bigint="responsible_user_id created_at", boolean="is_deleted"
        ),
        **_build_custom_field_schemas("companies"),
    },
    converted=("companies__custom_fields_values__values.value",),
)

TASKS = Entity(
    "tasks",
    ("_embedded", "tasks"),
    WriteMode.MERGE,
    cursor="updated_at",
    declared={
        "tasks": _build_column_types(
            string="entity_type text result__text",
            bigint="entity_id responsible_user_id complete_till",
            boolean="is_completed",
        )
    },
)

EVENTS = Entity(
    "events",
    ("_embedded", "events"),
    WriteMode.APPEND,
    cursor="created_at",
    key_type="string",
    declared={
        "events": _build_column_types(
            string="type entity_type", bigint="entity_id created_by"
        )
    },
    by_day=True,
)

INCREMENTAL_ENTITIES = (LEADS, CONTACTS, COMPANIES, TASKS, EVENTS)

# In load order: referenced entities come before their dependents.
ENTITIES = (ACCOUNT, USERS, PIPELINES, *CUSTOM_FIELDS, *INCREMENTAL_ENTITIES)
