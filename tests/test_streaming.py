import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dealwright.session import create_local_df
from dealwright.sinks.warehouse import Warehouse
from dealwright.streaming import events, leads
from tests.helpers import collect_sorted_rows

LEAD_SCHEMA = """id bigint, updated_at bigint, seq bigint, responsible_user_id bigint, pipeline_id bigint,
    status_id bigint, is_deleted boolean"""
EVENT_SCHEMA = (
    "id string, created_at bigint, type string, created_by bigint, poll_no int"
)
SUMMARIES = [events.ACTIVITY_WINDOWS, events.MANAGER_SESSIONS]


def at(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def test_upserts_are_idempotent_and_order_independent(spark, warehouse):
    rng = random.Random(2)

    def make_lead_version(lead_id, seq):
        group_key = rng.choice([1, 2, None]), 7, rng.choice([11, None])
        return (
            lead_id,
            rng.randrange(4),
            seq,
            *group_key,
            rng.choice([False, False, True, None]),
        )

    snapshot = [make_lead_version(lead_id, None) for lead_id in range(10)]
    changes = [make_lead_version(rng.randrange(14), seq) for seq in range(-5, 35)]
    leads.store_leads(
        warehouse, create_local_df(spark, snapshot, LEAD_SCHEMA).drop("seq")
    )
    leads.count_stages(warehouse)
    for batch in (changes[30:], changes[:20], [], changes[10:35], changes[30:]):
        leads.apply_changes(warehouse, create_local_df(spark, batch, LEAD_SCHEMA))

    # Both lists are ordered by seq, so a stable sort by updated_at puts each latest version last.
    latest_by_id = {
        row[0]: row for row in sorted(snapshot + changes, key=lambda row: row[1])
    }
    assert collect_sorted_rows(
        warehouse.read(leads.LEADS_TABLE), "id", "updated_at", "seq"
    ) == [latest_by_id[lead_id][:3] for lead_id in sorted(latest_by_id)]
    counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(warehouse.read(leads.STAGE_COUNTS_TABLE))
    }
    assert counts == Counter(
        row[3:6] for row in latest_by_id.values() if row[6] is False
    )


@pytest.mark.parametrize("dies", ["before its commit", "after its commit"])
def test_stream_writes_exactly_once_after_failure(
    spark, warehouse, tmp_path, monkeypatch, dies
):
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def ingest_batch(*rows):
        create_local_df(spark, rows, EVENT_SCHEMA).write.parquet(
            input_dir, mode="append"
        )
        stream_df = spark.readStream.schema(EVENT_SCHEMA).parquet(input_dir)
        events.append_events(
            stream_df, warehouse, checkpoint_dir, SUMMARIES
        ).awaitTermination()

    original_commit = Warehouse.commit

    def failing_commit(self, *datasets, **progress):
        if dies == "after its commit":
            original_commit(self, *datasets, **progress)
        raise ConnectionError("lost the cluster")

    ingest_batch(
        ("a", 0, "call", 1, 1), ("b", 1800, "call", 1, 1), ("b", 1800, "call", 1, 1)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "commit", failing_commit)
        ingest_batch(
            ("late", 1799, "call", 1, 2),
            ("on the cursor", 1800, "call", 0, 2),
            ("a", 2000, "call", 1, 2),
            ("same session", 3600, None, 1, 2),
            ("next session", 5401, None, 1, 2),
        )
    ingest_batch()

    expected_ids = ["a", "b", "next session", "on the cursor", "same session"]
    assert collect_sorted_rows(warehouse.read(events.EVENTS_TABLE), "id") == [
        (key,) for key in expected_ids
    ]
    assert collect_sorted_rows(warehouse.read(events.ACTIVITY_WINDOWS.table)) == [
        (at(0), "call", 1),
        (at(1800), "call", 2),
        (at(3600), None, 1),
        (at(5400), None, 1),
    ]
    assert collect_sorted_rows(warehouse.read(events.MANAGER_SESSIONS.table)) == [
        (1, at(0), at(3600), 3),
        (1, at(5401), at(5401), 1),
    ]


def test_stream_with_processing_time_trigger_keeps_running(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    empty_df = create_local_df(spark, [], LEAD_SCHEMA)
    empty_df.write.parquet(input_dir)
    leads.store_leads(warehouse, empty_df)
    stream_df = spark.readStream.schema(LEAD_SCHEMA).parquet(input_dir)
    query = leads.upsert_changes(
        stream_df, warehouse, str(tmp_path / "checkpoint"), every="1 second"
    )
    try:
        for seq in (1, 2):
            change_df = create_local_df(
                spark, [(1, 5, seq, 1, 7, 11, False)], LEAD_SCHEMA
            )
            change_df.write.parquet(input_dir, mode="append")
            query.processAllAvailable()
            assert collect_sorted_rows(
                warehouse.read(leads.LEADS_TABLE), "id", "seq"
            ) == [(1, seq)]
    finally:
        query.stop()


def test_new_summary_is_backfilled_from_stored_events(spark, warehouse):
    first_df, second_df = (
        create_local_df(spark, [(key, 60, "call", 1, 1)], EVENT_SCHEMA) for key in "ab"
    )
    events.create_tables(warehouse, first_df.schema)
    events.apply_events(warehouse, first_df)
    events.create_tables(warehouse, first_df.schema, SUMMARIES)
    events.apply_events(warehouse, second_df, SUMMARIES)
    assert collect_sorted_rows(warehouse.read(events.ACTIVITY_WINDOWS.table)) == [
        (at(0), "call", 2)
    ]
    assert collect_sorted_rows(warehouse.read(events.MANAGER_SESSIONS.table)) == [
        (1, at(60), at(60), 2)
    ]


def test_duplicate_event_with_later_timestamp_advances_cursor(spark, warehouse):
    rows = [
        ("a", 100, "call", 1, 1),
        ("a", 9000, "call", 1, 2),
        ("b", 5000, "call", 1, 3),
    ]
    batches = [create_local_df(spark, [row], EVENT_SCHEMA) for row in rows]
    events.create_tables(warehouse, batches[0].schema, SUMMARIES)
    for batch_df in (*batches[:2], *batches[1:]):
        events.apply_events(
            Warehouse(spark, warehouse.folder.path), batch_df, SUMMARIES
        )

    warehouse.refresh()
    assert collect_sorted_rows(warehouse.read(events.EVENTS_TABLE)) == rows[:1]
    assert collect_sorted_rows(warehouse.read(events.ACTIVITY_WINDOWS.table)) == [
        (at(0), "call", 1)
    ]
    assert collect_sorted_rows(warehouse.read(events.MANAGER_SESSIONS.table)) == [
        (1, at(100), at(100), 1)
    ]
