"""Test each loader behavior in isolation, using synthetic API responses."""

import dataclasses
import json

import pytest

from dealwright.entities import (
    ACCOUNT,
    CONTACTS,
    EVENTS,
    LEADS,
    TASKS,
    USERS,
    Entity,
    WriteMode,
)
from dealwright.plans import raw_tables
from dealwright.plans.loading import (
    InvalidDeliveryError,
    LoadFailedError,
    load_all,
    load_entity,
    prepare_load,
)
from dealwright.sinks.run_log import RUN_LOG
from dealwright.sinks.warehouse import Warehouse
from tests.fetcher import TRUNCATED_BODY, page
from tests.helpers import collect_sorted_rows

TAGS_TABLE = "leads___embedded__tags"


def lead(number, updated_at, tags=(), **fields):
    embedded = {"tags": [{"id": tag} for tag in tags]}
    return {"id": number, "updated_at": updated_at, "_embedded": embedded, **fields}


def read_log_entries(warehouse):
    rows = collect_sorted_rows(
        warehouse.read(RUN_LOG), "id", "table_name", "status", "rows_loaded"
    )
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def test_cursor_keeps_new_rows_at_high_water_mark_and_drops_replayed_and_late_rows(
    warehouse, fetcher
):
    assert (
        load_entity(warehouse, fetcher.land(leads=[lead(1, 100), lead(2, 200)]), LEADS)
        == 2
    )
    poll = fetcher.land(
        leads=[lead(2, 200, name="x"), lead(3, 200), lead(4, 150), lead(5, 300)]
    )

    assert load_entity(warehouse, poll, LEADS) == 2
    assert load_entity(warehouse, poll, LEADS) == 0
    assert collect_sorted_rows(warehouse.read("leads"), "id", "name") == [
        (n, None) for n in (1, 2, 3, 5)
    ]
    assert warehouse.dataset("leads").high_water == 300


def test_latest_record_replaces_entire_row_and_child_rows(warehouse, fetcher):
    first_poll = fetcher.land(leads=[lead(1, 100, [7, 8], price=5), lead(2, 100, [9])])
    second_poll = fetcher.land(
        leads=[lead(1, 300, [1], name="a"), lead(1, 300, name="b"), lead(1, 200)]
    )
    load_entity(warehouse, first_poll, LEADS)

    assert load_all(warehouse, second_poll, [LEADS]) == {"leads": 3, TAGS_TABLE: 1}
    assert collect_sorted_rows(warehouse.read("leads"), "id", "name", "price")[0] == (
        1,
        "b",
        None,
    )
    assert collect_sorted_rows(warehouse.read(TAGS_TABLE), "_root_id", "id") == [(2, 9)]


def test_schema_evolution_adds_columns_without_changing_types(warehouse, fetcher):
    load_entity(warehouse, fetcher.land(leads=[lead(1, 1, never=None)]), LEADS)
    load_entity(warehouse, fetcher.land(leads=[lead(2, 2, x=7, price="12")]), LEADS)
    mistyped_leads = [lead(3, 3, x="8", price="n/a"), lead(4, 3, x=1.5, price=True)]
    load_entity(warehouse, fetcher.land(leads=mistyped_leads), LEADS)

    stored_df = warehouse.read("leads")
    assert "never" not in stored_df.columns
    assert collect_sorted_rows(stored_df, "id", "x", "x__v_text", "x__v_double") == [
        (1, None, None, None),
        (2, 7, None, None),
        (3, None, "8", None),
        (4, None, None, 1.5),
    ]
    assert collect_sorted_rows(
        stored_df, "id", "price", "price__v_text", "price__v_bool"
    )[1:] == [
        (2, 12, None, None),
        (3, None, "n/a", None),
        (4, None, None, True),
    ]


def test_malformed_attempt_is_logged_and_its_records_are_discarded(warehouse, fetcher):
    attempts = [
        [page("leads", lead(1, 900)), TRUNCATED_BODY],
        [page("leads", lead(2, 100)), "{}"],
    ]
    load_entity(
        warehouse, fetcher.land_attempts(leads=attempts), LEADS, run_id="nightly"
    )

    assert collect_sorted_rows(warehouse.read("leads"), "id") == [(2,)]
    assert warehouse.dataset("leads").high_water == 100
    failed_entry, success_entry = warehouse.read(RUN_LOG).orderBy("id").collect()
    assert (failed_entry.status, failed_entry.rows_loaded, failed_entry.load_id) == (
        "failed",
        None,
        "",
    )
    assert "2 (malformed)" in failed_entry.error
    assert (success_entry.status, success_entry.dag_run_id, success_entry.error) == (
        "success",
        "nightly",
        "",
    )
    assert collect_sorted_rows(warehouse.read("leads"), "_load_id") == [
        (success_entry.load_id,)
    ]
    assert success_entry.logged_at is not None


@pytest.mark.parametrize("line", ['{"response_id": 2,', '{"body": "{}"}'])
def test_malformed_line_in_landing_file_fails_attempt(warehouse, fetcher, line):
    fetcher.land(leads=[lead(1, 100)])
    (fetcher.folder / "poll_no=1/entity=leads/attempt=1/more.json").write_text(line)
    with pytest.raises(InvalidDeliveryError, match="malformed"):
        load_entity(warehouse, fetcher.landing.poll(1), LEADS)
    assert read_log_entries(warehouse) == [("leads", "failed", None)]


def test_entities_before_failure_are_committed_unless_load_is_atomic(
    warehouse, fetcher
):
    poll = fetcher.land_attempts(
        users=[[page("users", {"id": 1})]],
        leads=[[TRUNCATED_BODY]],
        tasks=[[page("tasks", lead(1, 1))]],
    )
    with pytest.raises(InvalidDeliveryError):
        load_all(warehouse, poll, [USERS, LEADS, TASKS])
    assert list(warehouse.datasets) == [RUN_LOG]

    with pytest.raises(InvalidDeliveryError):
        prepare_load(warehouse, poll, [USERS, LEADS, TASKS]).publish(warehouse)
    assert sorted(warehouse.datasets) == [RUN_LOG, "users"]
    assert read_log_entries(warehouse)[1:] == [
        ("users", "success", 1),
        ("leads", "failed", None),
    ]


def test_write_error_is_raised_and_logged_with_truncated_message(
    warehouse, fetcher, monkeypatch
):
    original_write_records = raw_tables.write_records

    def fail_after_writing_leads(target, *args):
        result = original_write_records(target, *args)
        if target.entity is LEADS:
            raise OSError("disk full " * 500)
        return result

    monkeypatch.setattr(raw_tables, "write_records", fail_after_writing_leads)
    poll = fetcher.land(users=[{"id": 1}], leads=[lead(1, 1)], tasks=[lead(1, 1)])
    with pytest.raises(LoadFailedError, match="disk full") as exc_info:
        prepare_load(warehouse, poll, [USERS, LEADS, TASKS]).publish(warehouse)

    assert not isinstance(exc_info.value, InvalidDeliveryError)
    assert sorted(warehouse.datasets) == [RUN_LOG, "users"]
    assert read_log_entries(warehouse) == [
        ("users", "success", 1),
        ("leads", "failed", None),
    ]
    assert collect_sorted_rows(warehouse.read(RUN_LOG).selectExpr("length(error)")) == [
        (0,),
        (2000,),
    ]


def test_unpublished_load_leaves_tables_unchanged_and_can_be_retried(
    spark, warehouse, fetcher
):
    load_entity(warehouse, fetcher.land(events=[{"id": "a", "created_at": 1}]), EVENTS)
    poll = fetcher.land(events=[{"id": "b", "created_at": 2, "value_after": [5]}])
    prepare_load(warehouse, poll, [EVENTS])

    reopened = Warehouse(spark, warehouse.folder.path)
    assert reopened.dataset("events").high_water == 1
    assert collect_sorted_rows(reopened.read("events"), "id") == [("a",)]
    assert len(reopened.unused_folders()) == 3

    load_entity(reopened, poll, EVENTS)
    assert collect_sorted_rows(reopened.read("events"), "id") == [("a",), ("b",)]
    assert collect_sorted_rows(
        reopened.read("events__value_after"), "_root_id", "value"
    ) == [("b", 5)]


def test_entity_full_refresh_requires_valid_attempt_and_leaves_others_unchanged(
    warehouse, fetcher
):
    initial_poll = fetcher.land(
        leads=[lead(1, 100), lead(2, 200, notes=["x"])], contacts=[lead(9, 500)]
    )
    load_all(warehouse, initial_poll, [LEADS, CONTACTS])
    with pytest.raises(InvalidDeliveryError):
        malformed_poll = fetcher.land_attempts(leads=[[TRUNCATED_BODY]])
        load_entity(warehouse, malformed_poll, LEADS, full_refresh=True)
    load_entity(warehouse, fetcher.land(contacts=[]), LEADS, full_refresh=True)
    assert collect_sorted_rows(warehouse.read("leads"), "id") == [(1,), (2,)]

    load_entity(warehouse, fetcher.land(leads=[lead(1, 100)]), LEADS, full_refresh=True)
    assert collect_sorted_rows(warehouse.read("leads"), "id") == [(1,)]
    assert "leads__notes" not in warehouse.dataset("leads").schemas
    assert [warehouse.dataset(name).high_water for name in ("leads", "contacts")] == [
        100,
        500,
    ]


def test_load_all_full_refresh_truncates_missing_entities_and_keeps_run_log(
    warehouse, fetcher
):
    entities = [LEADS, CONTACTS]
    load_all(
        warehouse, fetcher.land(leads=[lead(1, 9)], contacts=[lead(2, 9)]), entities
    )
    load_all(warehouse, fetcher.land(leads=[lead(3, 1)]), entities, full_refresh=True)

    assert collect_sorted_rows(warehouse.read("leads"), "id") == [(3,)]
    assert warehouse.read("contacts").isEmpty()
    assert warehouse.dataset("contacts").high_water is None
    assert len(read_log_entries(warehouse)) == 4


def test_replace_mode_keeps_table_when_entity_is_missing_from_poll(warehouse, fetcher):
    for name in ("before", "after"):
        body = json.dumps({"id": 1, "name": name})
        load_entity(warehouse, fetcher.land_attempts(account=[[body, body]]), ACCOUNT)
    assert load_entity(warehouse, fetcher.land(leads=[]), ACCOUNT) == 0
    assert collect_sorted_rows(warehouse.read("account"), "name") == [
        ("after",),
        ("after",),
    ]


def test_append_without_cursor_is_idempotent_per_poll(warehouse, fetcher):
    calls = Entity("calls", ("_embedded", "calls"), WriteMode.APPEND)
    first_poll = fetcher.land(calls=[{"id": 1}])
    second_poll = fetcher.land(calls=[{"id": 1}])
    assert [
        load_entity(warehouse, poll, calls)
        for poll in (first_poll, first_poll, second_poll)
    ] == [1, 0, 1]
    assert collect_sorted_rows(warehouse.read("calls"), "id", "_poll_no") == [
        (1, 1),
        (1, 2),
    ]


def test_flattened_name_collision_fails_load(warehouse, fetcher):
    poll = fetcher.land(leads=[lead(1, 1, a={"b": 1}), lead(2, 1, a__b=2)])
    with pytest.raises(LoadFailedError, match="a__b"):
        load_entity(warehouse, poll, LEADS)
    assert read_log_entries(warehouse) == [("leads", "failed", None)]


def test_changing_write_mode_requires_full_refresh(warehouse, fetcher):
    poll = fetcher.land(leads=[lead(1, 1), lead(1, 1)])
    append_entity = dataclasses.replace(LEADS, write_rule=WriteMode.APPEND)
    load_entity(warehouse, poll, LEADS)
    with pytest.raises(LoadFailedError, match="full refresh"):
        load_entity(warehouse, poll, append_entity)
    load_entity(warehouse, poll, append_entity, full_refresh=True)

    assert warehouse.read("leads").count() == 2
    assert [status for _, status, _ in read_log_entries(warehouse)] == [
        "success",
        "failed",
        "success",
    ]


def test_custom_field_values_of_any_type_are_cast_to_string(warehouse, fetcher):
    values = [{"value": value} for value in ("x", 12, 10**22, 0.25, False, None)]
    contact = lead(1, 1, custom_fields_values=[{"values": values}])
    load_entity(warehouse, fetcher.land(contacts=[contact]), CONTACTS)
    stored_rows = collect_sorted_rows(
        warehouse.read("contacts__custom_fields_values__values"), "_list_idx", "value"
    )
    assert [value for _, value in stored_rows] == [
        "x",
        "12",
        str(10**22),
        "0.25",
        "false",
        None,
    ]


def test_schema_of_malformed_attempt_is_ignored(warehouse, fetcher):
    wide_record = lead(1, 1, **{f"key{n}": n for n in range(100_001)})
    poll = fetcher.land_attempts(
        users=[[page("users", {"id": 1})]],
        tasks=[
            [page("tasks", wide_record), TRUNCATED_BODY],
            [page("tasks", lead(2, 1))],
        ],
    )
    assert load_all(warehouse, poll, [ACCOUNT, USERS, TASKS]) == {
        "tasks": 1,
        "users": 1,
    }
    assert read_log_entries(warehouse)[2:] == [
        ("tasks", "failed", None),
        ("tasks", "success", 1),
    ]


def test_planning_error_is_attributed_to_failing_entity(warehouse, fetcher):
    poll = fetcher.land(users=[{"id": 1}], leads=[lead(1, 1)])
    load_entity(
        warehouse, poll, dataclasses.replace(LEADS, write_rule=WriteMode.APPEND)
    )
    with pytest.raises(LoadFailedError, match="^leads"):
        prepare_load(warehouse, poll, [USERS, LEADS, TASKS]).publish(warehouse)
    assert read_log_entries(warehouse)[1:] == [
        ("users", "success", 1),
        ("leads", "failed", None),
    ]


def test_rejects_body_that_closes_json_wrapper_array(warehouse, fetcher):
    body = page("leads", lead(1, 1)) + ',"end of document"]<html>'
    with pytest.raises(InvalidDeliveryError, match="malformed"):
        load_entity(warehouse, fetcher.land_attempts(leads=[[body]]), LEADS)


def test_events_are_partitioned_by_day_even_with_extreme_timestamps(
    warehouse, fetcher, tmp_path
):
    events = [{"id": str(ts), "created_at": ts} for ts in (-(2**62), 86_400, 2**62)]
    assert [
        load_entity(warehouse, fetcher.land(events=events), EVENTS) for _ in "12"
    ] == [3, 0]
    partition_dates = sorted(
        folder.name.partition("=")[2] for folder in tmp_path.rglob("stored_day=*")
    )
    assert partition_dates == ["1900-01-01", "1970-01-02", "9999-12-31"]
