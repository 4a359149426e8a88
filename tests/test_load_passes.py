"""Test how many times a load scans its input, using synthetic API responses."""

from dealwright.entities import EVENTS, LEADS
from dealwright.plans.loading import load_all
from dealwright.session import cached
from dealwright.sinks.dataset import Dataset
from tests.helpers import collect_sorted_rows
from tests.test_loading import TAGS_TABLE, lead


def reads_only_materialized_cache(df) -> bool:
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    if leaf_nodes.size() > 1 or leaf_nodes.head().nodeName() != "InMemoryRelation":
        return False
    return leaf_nodes.head().cacheBuilder().isCachedColumnBuffersLoaded()


def test_entity_tables_share_single_input_scan(spark, warehouse, fetcher, monkeypatch):
    original_write, cache_hits = Dataset.write, []

    def spy_on_write(dataset, tables, high_water):
        if isinstance(tables, dict):
            cache_hits.extend(
                [reads_only_materialized_cache(df) for df in tables.values()]
            )
        return original_write(dataset, tables, high_water)

    monkeypatch.setattr(Dataset, "write", spy_on_write)
    # Spark compares each plan being cached with existing cache entries, so one must already exist.
    with cached(spark.range(1)):
        for ts in (1, 2):
            leads = [
                lead(1, ts, [ts]),
                lead(1, ts, [ts, None]),
                lead(ts + 1, ts, name=None),
            ]
            event = {"id": "", "created_at": ts, "value_after": [ts, None]}
            load_all(
                warehouse,
                fetcher.land(leads=leads, events=[event, event]),
                [LEADS, EVENTS],
            )

    assert collect_sorted_rows(warehouse.read("leads"), "id", "updated_at") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]
    assert collect_sorted_rows(warehouse.read(TAGS_TABLE), "_root_id", "id") == [
        (1, 2),
        (1, None),
    ]
    values = collect_sorted_rows(
        warehouse.read("events__value_after"), "_root_id", "value"
    )
    assert values == [("", 1)] * 2 + [("", 2)] * 2 + [("", None)] * 4
    assert cache_hits == [True] * 8
