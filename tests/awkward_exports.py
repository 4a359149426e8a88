"""Generate a small synthetic CRM export for tests, in which nearly every row is an edge case.

Values have low cardinality, so ties, duplicates and hot keys are common, as are nulls and JSON
type mismatches. All names, addresses and malformed response bodies are fictional.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealwright.sources.tables import SCHEMAS

# The last second of January 2025 in UTC.
START_EPOCH_SECONDS = 1_738_367_999
SECONDS_PER_DAY = 86_400
POLLS = (2, 3, 5, 10)

MANAGERS = (1, 2, 3, 4)
FUNNELS = (7, 8)
STAGES = (11, 12, 13, 142, 143)
TEXTS = ("Ali", "ali", " Ali", "", " ", "Вера", "é", "é", "🛒", "Ａ", "a\nb", "it's")
FIELD_VALUES = {
    "PHONE": (
        "+1 (555) 010-0001",
        "15550100001",
        "5550102",
        "555010",
        "٥٥٥٠١٠٢٣",
        "555-0103",
    ),
    "EMAIL": ("A@x.example", " a@x.example ", "b@x.example", "nobody", "\tb@x.example"),
    "QUANTITY": (" 12 ", "12\n", "007", "-1", "1.5", "9" * 18, "9" * 19, ""),
    "SOURCE": TEXTS,
    "REGION": TEXTS,
    "PRODUCTS": TEXTS,
    "source": TEXTS,
    None: TEXTS,
}
EVENT_TYPES = (
    *["lead_status_changed"] * 4,
    "entity_responsible_changed",
    "incoming_call",
    "outgoing_call",
    "incoming_chat_message",
    "outgoing_chat_message",
    "Incoming_Call",
)


def write_edge_case_exports(output_dir: Path, seed: int) -> None:
    generator = _ExportGenerator(seed)
    for name, rows in generator.tables().items():
        write_export(output_dir, name, rows)


def write_export(output_dir: Path, name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


class _ExportGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        changes = [
            self.lead(self.lead_id(70), self.near_cursor(poll_index))
            | {"poll_no": poll_no}
            for poll_index, poll_no in enumerate(POLLS)
            for _ in range(60 if poll_index else 0)
        ]
        return {
            "crm_leads": [
                self.lead(lead_id, self.near_cursor(0)) for lead_id in range(1, 61)
            ],
            "lead_changes": [row | {"seq": seq} for seq, row in enumerate(changes)],
            "crm_events": self.events(),
            "crm_contacts": [
                self.lead(contact_id, self.moment()) for contact_id in range(1, 31)
            ],
            "crm_companies": [
                self.lead(company_id, self.moment()) for company_id in range(1, 9)
            ],
            "crm_tasks": [self.task(task_id) for task_id in range(1, 81)],
            "crm_users": [
                {"id": n, "name": self.maybe(*TEXTS), "email": None} for n in MANAGERS
            ],
            "crm_statuses": [
                {"id": status_id, "pipeline_id": pipeline_id, "type": self.maybe(0, 1)}
                | {"name": self.maybe("New", "Won"), "sort": self.maybe(10, 20, 20, 30)}
                for pipeline_id in (*FUNNELS, 6)
                for status_id in self.sample(STAGES, 4)
            ],
            "crm_fields": [
                {"id": n, "entity_type": self.choice(("leads", "contacts", "notes"))}
                | {"name": self.maybe(*TEXTS)}
                for n in range(3, 9)
            ],
            "etl_run_log": [
                self.log_row(log_id) for log_id in self.sample(range(500), 120)
            ],
            "api_pages": self.responses(
                ("leads", "contacts", "companies", "tasks", "events")
            ),
            "api_snapshots": self.responses(
                ("account", "users", "pipelines", "leads_custom_fields")
            ),
        }

    def maybe(self, *values):
        return None if self.random() < 0.12 else self.choice(values)

    def some(self, factory, max_items=3):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_items))]
        )

    def lead_id(self, max_id):
        return 1 if self.random() < 0.33 else self.randint(1, max_id)

    def moment(self):
        return START_EPOCH_SECONDS + self.choice(
            (
                0,
                0,
                1,
                -40 * SECONDS_PER_DAY,
                -30 * SECONDS_PER_DAY,
                -200 * SECONDS_PER_DAY,
                29 * SECONDS_PER_DAY,
            )
        )

    def near_cursor(self, poll_index):
        """Return an epoch timestamp near the cursor value before or after the given poll."""
        cursor = START_EPOCH_SECONDS + 45 * SECONDS_PER_DAY * self.choice(
            (poll_index, poll_index, max(poll_index - 1, 0))
        )
        offsets = (
            0,
            0,
            0,
            1,
            899,
            900,
            1800,
            1801,
            3601,
            7 * SECONDS_PER_DAY,
            30 * SECONDS_PER_DAY,
            45 * SECONDS_PER_DAY - 1800,
        )
        return cursor - self.choice(offsets)

    def field(self, mistyped=()):
        code = self.choice(list(FIELD_VALUES))
        values = self.some(
            lambda: {"value": self.maybe(*FIELD_VALUES[code], *mistyped)}
        )
        return {
            "field_id": self.maybe(1, 2, 3, 4, 5),
            "field_code": code,
            "values": values,
        }

    def tag(self):
        return {
            "id": self.maybe(1, 2),
            "name": self.maybe("VIP", " vip ", "Опт", "ОПТ", " "),
        }

    def lead(self, number, updated_at):
        return {
            "id": number,
            "name": self.maybe(*TEXTS),
            "price": self.maybe(0, 150, 6_000_000_000),
            "responsible_user_id": self.maybe(*MANAGERS, 9),
            "status_id": self.maybe(*STAGES),
            "pipeline_id": self.maybe(*FUNNELS, 9),
            "company_id": self.maybe(1, 1, 2, 3, 4, 99),
            "created_at": self.maybe(self.moment()),
            "updated_at": updated_at,
            "closed_at": self.maybe(self.moment()),
            "is_deleted": self.maybe(False, False, False, False, True),
            "custom_fields_values": self.some(self.field, 5),
            "_embedded": self.maybe({"tags": self.some(self.tag)}),
        }

    def task(self, number):
        return {
            "id": number,
            "entity_type": self.maybe(
                "leads", "leads", "lead", "companies", "contacts"
            ),
            "entity_id": self.maybe(self.lead_id(70)),
            "responsible_user_id": self.maybe(*MANAGERS),
            "task_type": self.maybe("call", "Call"),
            "text": self.maybe(*TEXTS),
            "is_completed": self.maybe(False, True),
            "complete_till": self.maybe(self.moment()),
            "updated_at": self.moment(),
        }

    def log_row(self, number):
        return {
            "id": number,
            "table_name": self.choice(("leads", "leads", "tasks")),
            "status": self.choice(("failed",) * 5 + ("success", "FAILED")),
            "rows_loaded": self.maybe(0, 7),
            "error": self.maybe(*TEXTS),
            "logged_at": datetime.fromtimestamp(self.moment(), UTC),
        }

    def event_value(self):
        def pick_value(*values):
            return (
                self.choice(values)
                if self.random() < 0.9
                else self.maybe("11", 11.0, True)
            )

        item = {
            "lead_status": {
                "id": pick_value(*STAGES),
                "pipeline_id": pick_value(*FUNNELS),
            },
            "responsible_user": {"id": pick_value(*MANAGERS)},
            "call": {"duration": pick_value(0, 60)},
        }
        key = self.choice(["lead_status", *item])
        compact_json = json.dumps([{key: item[key]}], separators=(",", ":"))
        valid_json = self.choice([json.dumps([item]), compact_json])
        return self.maybe(
            *[valid_json] * 12,
            valid_json[:-1],
            valid_json + "]",
            json.dumps(item),
            "[]",
            "[null]",
        )

    def events(self):
        rows = []
        for poll_index, poll_no in enumerate(POLLS):
            for event_no in self.sample(range(500), 200):
                event = {
                    "id": f"{'eE'[event_no % 2]}{event_no // 2}",
                    "type": self.maybe(*EVENT_TYPES),
                    "entity_type": self.maybe(*["lead"] * 6, "company", "leads"),
                    "entity_id": self.maybe(self.lead_id(70)),
                    "created_by": self.maybe(0, *MANAGERS),
                    "created_at": self.near_cursor(poll_index),
                    "value_before": self.event_value(),
                    "value_after": self.event_value(),
                    "poll_no": poll_no,
                }
                rows += [event] * self.choice((1, 1, 1, 3))
        return self.sample(rows, len(rows))

    def responses(self, entities):
        rows = []
        for poll_index, poll_no in enumerate(POLLS):
            for entity in entities:
                for attempt, is_valid in enumerate(
                    self.attempts(poll_index, entity), 1
                ):
                    pages = [self.page(poll_index, entity, n) for n in range(1, 4)]
                    if not is_valid:
                        pages[self.randrange(3)] = self.broken_page(poll_index, entity)
                    rows += [
                        {
                            "poll_no": poll_no,
                            "entity": entity,
                            "attempt": attempt,
                            "body": body,
                        }
                        | {"url": f"https://crm.example/{entity}?page={page_no}"}
                        for page_no, body in enumerate(pages, 1)
                    ]
        fetched_at = datetime.fromtimestamp(START_EPOCH_SECONDS, UTC)
        return [
            row | {"response_id": i, "fetched_at": fetched_at}
            for i, row in enumerate(rows)
        ]

    def attempts(self, poll_index, entity):
        """Return a validity flag per attempt. The first poll succeeds; the second may fail on any entity."""
        if poll_index == 0:
            return [True]
        all_invalid = [[False, False, False]] * 2 if poll_index == 1 else []
        return self.choice(
            [[True], [True], [False, True], [True, True], [], *all_invalid]
        )

    def page(self, poll_index, entity, number):
        if entity == "account":
            return json.dumps(self.record(poll_index, entity))
        if poll_index and self.random() < 0.2:
            return self.choice(("{}", '{"_embedded": null}', '{"_embedded": []}'))
        records = [self.record(poll_index, entity) for _ in range(4)]
        if entity == "users":
            records = [record | {"id": n} for n, record in zip(MANAGERS, records)]
        next_link = self.maybe(f"https://crm.example/{entity}?page={number + 1}", 5)
        page = self.envelope(entity, records) | {
            "_links": {"next": {"href": next_link}}
        }
        body = json.dumps(
            page, ensure_ascii=self.random() < 0.5, indent=self.maybe(None, 1)
        )
        return body.replace("/", self.choice(("/", "\\/")))

    def broken_page(self, poll_index, entity):
        valid_body = self.page(0, entity, 1)
        record = self.record(poll_index, entity)
        invalid_records = [record | {"id": value} for value in (None, 1.0, 2**63, True)]
        if entity in ("leads", "contacts", "companies", "tasks", "events"):
            invalid_records.append(record | {"updated_at": "5", "created_at": "5"})
        invalid_payloads = [
            [record, self.choice(invalid_records)],
            [None],
            record,
            "none",
        ]
        invalid_bodies = [
            json.dumps(self.envelope(entity, payload)) for payload in invalid_payloads
        ]
        return self.choice(
            [
                valid_body[:-1],
                valid_body + "<p>502</p>",
                "<html>",
                "",
                "[]",
                "null",
                *invalid_bodies,
            ]
        )

    def envelope(self, entity, records):
        return {"_embedded": {entity.replace("leads_", ""): records}}

    def record(self, poll_index, entity):
        """Generate a raw JSON record. Fields required by the model checks are valid in most polls."""

        def maybe_mistyped(*values):
            return self.maybe(
                *values * 4, "15", "n/a", 15, 1.5, True, [], {"deep": [[1], {}]}
            )

        def make_named_item():
            return {"id": maybe_mistyped(1, 2), "name": maybe_mistyped(*TEXTS)}

        record = {"id": self.randint(1, 8), "name": maybe_mistyped(*TEXTS)}
        record["updated_at"] = record["created_at"] = self.near_cursor(poll_index)
        if entity == "account":
            return record | {"is_api_filter_enabled": maybe_mistyped(False)}
        if entity == "users":
            embedded = {
                "roles": self.some(make_named_item),
                "groups": maybe_mistyped(self.some(make_named_item)),
            }
            rights = maybe_mistyped({"is_active": maybe_mistyped(False)})
            return record | {
                "name": self.choice(TEXTS),
                "rights": rights,
                "_embedded": embedded,
            }
        if entity == "pipelines":
            pipeline_id = self.choice(FUNNELS)
            statuses = [
                {
                    "id": status_id,
                    "pipeline_id": pipeline_id,
                    "name": "New",
                    "sort": maybe_mistyped(10, 20),
                }
                for status_id in self.sample(STAGES, self.choice((0, 4, 5)))
            ]
            return record | {"id": pipeline_id, "_embedded": {"statuses": statuses}}
        if entity == "leads_custom_fields":
            return record | {
                "enums": self.some(lambda: {"value": maybe_mistyped(*TEXTS)})
            }
        if entity == "tasks":
            return (self.task(0) | record) | {
                "result": maybe_mistyped({"text": maybe_mistyped(*TEXTS)}),
                "_links": {
                    "self": {"href": maybe_mistyped("https://crm.example/tasks")}
                },
                "watcher_ids": (
                    self.some(lambda: self.maybe(1, 2, 3, "4")) if poll_index else None
                ),
            }
        if entity == "events":
            values = self.some(lambda: {"call": {"duration": 5}})
            return record | {"id": f"e{self.randint(1, 12)}", "value_after": values}
        pick_foreign_key = (
            self.maybe if poll_index == 2 else lambda *values: self.choice(values)
        )
        return record | {
            "price": maybe_mistyped(150, "0012", "1 000", "9" * 19),
            "labor_cost": self.maybe(1, 2, 3, 4, "5") if poll_index else None,
            "responsible_user_id": pick_foreign_key(*MANAGERS),
            "pipeline_id": pick_foreign_key(*FUNNELS),
            "status_id": pick_foreign_key(*STAGES),
            "is_deleted": self.maybe(False, False, False, True, "false"),
            "custom_fields_values": self.some(
                lambda: self.field(mistyped=(5550104, True))
            ),
            "_embedded": self.maybe(
                {"tags": self.some(self.tag), "companies": self.some(make_named_item)}
            ),
        }
