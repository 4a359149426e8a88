import random
import time
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dealwright.files import Folder
from dealwright.operators.nested import LayoutError
from dealwright.plans.batches import append_batch, write_with_children
from dealwright.session import create_local_df
from dealwright.sinks import dataset as dataset_module
from dealwright.sinks import warehouse as warehouse_module
from dealwright.sinks.sorted_files import write_sorted
from dealwright.sinks.warehouse import (
    DestinationBusyError,
    TableNotFoundError,
    Warehouse,
)
from tests.helpers import collect_sorted_rows


def snapshot_parquet_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*.parquet")}


def test_small_upserts_and_compaction_do_not_rewrite_base_files(
    spark, warehouse, tmp_path
):
    backfill_df = spark.range(50_000).selectExpr("id", "md5(string(id)) AS text")
    warehouse.commit(warehouse.dataset("t", ["id"]).write(backfill_df))
    base_files = snapshot_parquet_files(tmp_path)
    base_part = warehouse.dataset("t").parts[0]
    for key in (7, 8, 7):
        change_df = create_local_df(spark, [(key, "new")], backfill_df.schema)
        warehouse.commit(warehouse.dataset("t").write(change_df))
    warehouse.compact()
    warehouse.compact()

    assert base_files.items() <= snapshot_parquet_files(tmp_path).items()
    assert warehouse.dataset("t").parts[:-1] == (base_part,)
    assert len(warehouse.unused_folders()) == 3
    assert warehouse.read("t").count() == 50_000
    assert collect_sorted_rows(warehouse.read("t").filter("text = 'new'"), "id") == [
        (7,),
        (8,),
    ]


def test_repeated_appends_preserve_rows_and_cursor_within_part_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(dataset_module, "MAX_APPENDED_PARTS", 2)
    log = warehouse.dataset("log", cursor="id")
    for key in (1, 2, 2, 5, 3):
        log = log.write(create_local_df(spark, [(key,)], "id bigint"))
        assert len(log.parts) <= 2
    assert collect_sorted_rows(log.read()) == [(1,), (2,), (2,), (3,), (5,)]
    assert (log.high_water, collect_sorted_rows(log.boundary_keys("id"))) == (5, [(5,)])


def test_failed_write_leaves_table_readable(spark, warehouse):
    warehouse.commit(warehouse.dataset("t", ["id"]).write(spark.range(3)))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.commit(warehouse.dataset("t").write(failing_df))
    assert Warehouse(spark, warehouse.folder.path).read("t").count() == 3


def test_column_type_change_is_rejected(spark, warehouse):
    dataset = warehouse.dataset("t").write(spark.range(1))
    with pytest.raises(LayoutError, match="t.id"):
        dataset.write(spark.range(1).selectExpr("string(id) AS id"))


def test_reading_unknown_table_raises(warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.read("leads")


def test_appends_are_partitioned_by_day(spark, warehouse, tmp_path):
    events = warehouse.dataset("events", cursor="at", day_column="day")
    for batch in (
        [("a", -1), ("b", 86_399)],
        [("b", 86_399), ("c", 86_399), ("d", 86_400)],
        [],
    ):
        events = append_batch(
            events, create_local_df(spark, batch, "id string, at bigint"), "id"
        )

    days = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2)]
    assert collect_sorted_rows(events.read(), "id", "day") == list(zip("abcd", days))
    assert {path.parent.name for path in snapshot_parquet_files(tmp_path)} == {
        f"day={day}" for day in days
    }
    assert len(events.boundary_keys("id").inputFiles()) == 1
    assert collect_sorted_rows(events.compacted().read()) == collect_sorted_rows(
        events.read()
    )


def test_commit_from_stale_snapshot_is_rejected(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.folder.path)
    warehouse.commit(note="first")
    with pytest.raises(DestinationBusyError):
        stale_writer.commit(note="second")
    assert Warehouse(spark, warehouse.folder.path).progress == {"note": "first"}


def test_exclusive_lease_prevents_concurrent_runs(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.folder.path)
    with warehouse.exclusive("first"), pytest.raises(
        DestinationBusyError, match="first"
    ):
        with other_writer.exclusive("second"):
            pass
    with other_writer.exclusive("second"):
        other_writer.commit(note="allowed")


def test_active_run_renews_lease_and_blocks_same_run_id(spark, warehouse):
    with warehouse.exclusive("same", lease=timedelta(seconds=3)):
        time.sleep(3.5)
        with pytest.raises(DestinationBusyError):
            with Warehouse(spark, warehouse.folder.path).exclusive("same"):
                pass
        warehouse.commit(note="still mine")


def test_opening_warehouse_lists_only_latest_commits(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "COMMITS_PER_FOLDER", 3)
    for number in range(11):
        warehouse.commit(number=number)
    (tmp_path / "destination/commits/0000004").mkdir()
    listed_paths = []
    original_last_matching = Folder.last_matching

    def last_matching_spy(folder, pattern):
        listed_paths.extend(folder.matching(pattern))
        return original_last_matching(folder, pattern)

    monkeypatch.setattr(Folder, "last_matching", last_matching_spy)
    assert Warehouse(spark, warehouse.folder.path).progress == {"number": 10}
    assert len(listed_paths) == len(warehouse.unused_folders()) == 3


def test_run_cannot_commit_after_losing_lease(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.folder.path)
    with warehouse.exclusive("slow", lease=timedelta(0)):
        with other_writer.exclusive("next"):
            other_writer.commit(note="next")
        for _ in range(2):
            with pytest.raises(DestinationBusyError):
                warehouse.commit(note="slow")
            warehouse.refresh()
    assert Warehouse(spark, warehouse.folder.path).progress["note"] == "next"


def test_sorted_files_have_disjoint_ranges_despite_skew(unshrunk, tmp_path):
    df = unshrunk.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 500, id * 7 % 1000) AS at"
    )
    written_df = write_sorted(df, ["at", "id"], str(tmp_path / "sorted"))

    expected = collect_sorted_rows(df, "at", "id")
    assert collect_sorted_rows(written_df, "position", "at", "id") == [
        (n, *r) for n, r in enumerate(expected, 1)
    ]
    files = [
        pq.read_table(path).to_pylist()
        for path in sorted(snapshot_parquet_files(tmp_path))
    ]
    assert [(row["at"], row["id"]) for file in files for row in file] == expected
    assert max(map(len, files)) < 1000
