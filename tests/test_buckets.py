"""Each bucket is sorted by a single task, so its uncompressed size must stay small."""

from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from dealwright.plans.batches import merge_batch, write_with_children
from dealwright.queries import changes, scratch, steps, streams
from dealwright.session import create_local_df, union_all
from dealwright.sinks import buckets
from dealwright.sinks.dataset import Dataset
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.tables import SCHEMAS
from dealwright.streaming import leads as lead_stream
from tests.helpers import collect_sorted_rows

BUCKET_BYTES = 200_000
NUM_LEADS = 1000

# Synthetic padding: large in memory, but compresses to almost nothing in Parquet.
LONG_TEXT = "repeat('x', 2000)"


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch, warehouse):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", BUCKET_BYTES)
    monkeypatch.setattr(scratch, "new_warehouse", lambda _: warehouse)


@pytest.fixture
def exports(spark, tmp_path):
    """Return a writer for leads with one populated column and a change that nulls it for lead 0."""

    def write_exports(column_expr: str) -> str:
        tables = {
            "crm_leads": spark.range(NUM_LEADS).selectExpr(
                "id", "1L AS updated_at", column_expr
            ),
            "lead_changes": spark.sql("SELECT 0L id, 2L updated_at, 7L seq, 1 poll_no"),
        }
        for name, df in tables.items():
            full_schema_df = union_all([create_local_df(spark, [], SCHEMAS[name]), df])
            full_schema_df.coalesce(1).write.parquet(
                str(tmp_path / "exports" / f"{name}.parquet")
            )
        return str(tmp_path / "exports")

    return write_exports


def assert_small_buckets(warehouse: Warehouse, table: str) -> None:
    dataset = warehouse.dataset_of(table)
    bucket_sizes = Counter()
    for path in warehouse.folder.matching(
        f"{dataset.part_folder(table, dataset.parts[0])}/part-*"
    ):
        bucket_id = path.rpartition("_")[2].partition(".")[0]
        parquet_file = pq.ParquetFile(f"{urlparse(warehouse.folder.path).path}/{path}")
        bucket_sizes[bucket_id] += parquet_file.read().nbytes
    assert BUCKET_BYTES / 4 < max(bucket_sizes.values(), default=0) < BUCKET_BYTES * 1.5


def test_stream_upsert_base_table_has_small_buckets(spark, warehouse, exports):
    latest_df = streams.stream_upsert(spark, exports(f"{LONG_TEXT} AS name"))

    assert_small_buckets(warehouse, lead_stream.LEADS_TABLE)
    assert collect_sorted_rows(latest_df, "id", "seq") == [
        (0, 7),
        *((n, None) for n in range(1, NUM_LEADS)),
    ]


def test_large_change_batch_rebuckets_empty_base_table(spark, warehouse):
    leads_df = spark.range(NUM_LEADS).selectExpr(
        "id", "1L AS updated_at", f"{LONG_TEXT} AS name"
    )
    lead_stream.store_leads(warehouse, leads_df.limit(0))
    lead_stream.apply_changes(warehouse, leads_df.withColumn("seq", col("id")))

    assert_small_buckets(warehouse, lead_stream.LEADS_TABLE)
    assert collect_sorted_rows(
        warehouse.read(lead_stream.LEADS_TABLE), "id", "seq"
    ) == [(n, n) for n in range(NUM_LEADS)]


@pytest.mark.parametrize(
    "value",
    ["{}", "binary({})", "array(struct({}))", "map(1, {})", "CAST({} AS variant)"],
)
def test_memory_size_counts_content_of_any_column_type(spark, value):
    df = spark.range(NUM_LEADS).selectExpr(
        f"if(id % 2 = 0, {value.format(LONG_TEXT)}, NULL) `a.b`"
    )
    size_bytes = df.agg(buckets.memory_size(df.schema)).first().memory_size
    assert 1_000_000 < size_bytes < 1_100_000


def test_child_table_much_larger_than_root_has_small_buckets(spark, warehouse, exports):
    item_expr = f"named_struct('value', {LONG_TEXT}, 'enum_code', 'WORK')"
    field_expr = f"named_struct('field_id', 5L, 'field_code', 'NOTE', 'values', array({item_expr}, {item_expr}))"
    values_df = changes.unnest_child_table(
        spark, exports(f"array({field_expr}) AS custom_fields_values")
    )

    assert_small_buckets(warehouse, "leads__custom_fields_values__values")
    assert collect_sorted_rows(values_df) == [
        (n, 0, index, 5, "x" * 2000, "WORK")
        for n in range(NUM_LEADS)
        for index in range(2)
    ]


def test_merged_tags_table_has_small_buckets(spark, warehouse, exports):
    tags_expr = f"named_struct('tags', array(named_struct('id', 3L, 'name', {LONG_TEXT}))) AS _embedded"
    merged_df = changes.write_merge_children(spark, exports(tags_expr))

    assert_small_buckets(warehouse, "leads___embedded__tags")
    assert collect_sorted_rows(merged_df) == [
        (n, 0, 3, "x" * 2000) for n in range(1, NUM_LEADS)
    ]


def test_child_rows_accumulated_over_small_batches_trigger_rebucketing(
    spark, warehouse
):
    dataset = write_with_children(
        warehouse.dataset("t", ["id"]), spark.range(NUM_LEADS), "backfill"
    )
    for start in range(3):
        assert len(dataset.parts) == start + 1
        batch_df = spark.range(start, 120, 3, 1).selectExpr(
            "id", f"array({LONG_TEXT}) AS notes"
        )
        warehouse.commit(write_with_children(dataset, batch_df, f"load_{start}"))
        dataset = Warehouse(spark, warehouse.folder.path).dataset("t")

    assert len(dataset.parts) == 1
    assert_small_buckets(warehouse, "t__notes")
    assert collect_sorted_rows(dataset.read("t__notes"), "_root_id") == [
        (n,) for n in range(120)
    ]
    assert collect_sorted_rows(dataset.read(), "id") == [(n,) for n in range(NUM_LEADS)]


def test_leads_table_read_by_name_has_small_buckets(spark, warehouse, exports):
    leads_df = steps.raw_leads_by_name(spark, exports(f"{LONG_TEXT} AS name"))

    assert_small_buckets(warehouse, "leads")
    assert collect_sorted_rows(leads_df, "id", "seq") == [
        (0, 7),
        *((n, None) for n in range(1, NUM_LEADS)),
    ]


def test_merge_target_can_have_more_buckets_than_shuffle_partitions(
    spark, warehouse, exports
):
    merged_df = changes.write_merge(spark, exports(f"{LONG_TEXT} AS name"))

    assert_small_buckets(warehouse, "leads")
    base_part, _ = warehouse.dataset("leads").parts
    assert base_part.buckets > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert collect_sorted_rows(merged_df, "id", "name") == [
        (0, None),
        *((n, "x" * 2000) for n in range(1, NUM_LEADS)),
    ]


def rows_per_sort_task(node):
    """Yield the input row count per task for every sort under a physical plan node."""
    for index in range(node.children().size()):
        child = node.children().apply(index)
        if node.nodeName() == "Sort":
            yield from map(len, child.execute().toJavaRDD().glom().collect())
        yield from rows_per_sort_task(child)


@pytest.mark.parametrize("deals", [1, NUM_LEADS // 2])
@pytest.mark.parametrize("is_streamed", [False, True])
def test_sort_task_input_is_bounded_by_bucket_size(
    spark, tmp_path, monkeypatch, is_streamed, deals
):
    session = spark.newSession()
    original_write = Dataset.write
    sort_row_counts = []
    session.conf.set("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse(session, str(tmp_path / "large_batch"))
    version_exprs = "if(id < 900, id DIV 800, NULL) AS updated_at", "id AS seq"
    single_partition_df = session.range(0, NUM_LEADS, numPartitions=1)
    batch_df = single_partition_df.selectExpr(
        f"id % {deals} AS id", *version_exprs, f"{LONG_TEXT} AS name"
    )
    lead_stream.store_leads(warehouse, batch_df.limit(0))

    def spy_on_write(dataset, df):
        sort_row_counts.extend(
            rows_per_sort_task(df._jdf.queryExecution().executedPlan())
        )
        return original_write(dataset, df)

    monkeypatch.setattr(Dataset, "write", spy_on_write)
    if is_streamed:
        lead_stream.apply_changes(warehouse, batch_df)
        merged_df = warehouse.read(lead_stream.LEADS_TABLE)
    else:
        merged_df = merge_batch(
            warehouse.dataset("t", ["id"], "updated_at"), batch_df, ["seq"]
        ).read()

    assert 0 < max(sort_row_counts) * 2000 < BUCKET_BYTES * 1.5
    assert collect_sorted_rows(merged_df, "id", "seq") == sorted(
        {n % deals: n for n in range(900)}.items()
    )
