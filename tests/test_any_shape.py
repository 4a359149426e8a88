"""Records of any structure must round-trip through their tables with values and positions intact."""

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dealwright.entities import Entity, WriteMode
from dealwright.operators import shapes
from dealwright.operators.evolution import values_of_type
from dealwright.operators.nested import LayoutError, split_typed_records
from dealwright.plans.loading import LoadFailedError, load_all, load_entity
from dealwright.plans.raw_tables import LINEAGE_COLUMNS
from dealwright.session import map_concurrently
from dealwright.sinks.warehouse import Warehouse
from tests.fetcher import FakeFetcher
from tests.helpers import collect_sorted_rows

THINGS = Entity("things", ("_embedded", "things"), WriteMode.MERGE)

SCALARS = st.sampled_from(
    [None, True, False, 0, -7, 2**53 + 1, 0.5, 7.0, "", "7", "текст"]
)
KEYS = st.sampled_from(["a", "b", "value", "a.b", 'it\'s "x"', "ключ", "`${x}`"])
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=8,
)
BATCHES = st.lists(st.dictionaries(KEYS, VALUES, min_size=2), min_size=2, max_size=4)


def flatten_json_cells(value, table, index_path, key_path=()):
    """Yield (table, index path, column, value) for each JSON scalar, plus one marker per row."""
    column = "__".join(key_path) or "value"
    if not key_path:
        yield table, index_path, None, None
    if isinstance(value, dict):
        for key, member in value.items():
            yield from flatten_json_cells(member, table, index_path, (*key_path, key))
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from flatten_json_cells(
                item, f"{table}__{column}", (*index_path, index)
            )
    elif value is not None:
        yield table, index_path, column, (type(value), value)


def read_stored_cells(dataset):
    """Yield stored cells in `flatten_json_cells` format, resolving index paths via parent rows."""
    tables = list(dataset.schemas)
    rows_per_table = map_concurrently(
        dataset.folder.spark, lambda name: dataset.read(name).collect(), tables
    )
    rows_by_id = {
        row["_row_id"]: (table, row.asDict())
        for table, table_rows in zip(tables, rows_per_table)
        for row in table_rows
    }

    def get_index_path(row):
        if "_parent_row_id" not in row:
            return (row["id"],)
        return (*get_index_path(rows_by_id[row["_parent_row_id"]][1]), row["_list_idx"])

    for table, row in rows_by_id.values():
        yield table, get_index_path(row), None, None
        for column, value in row.items():
            if value is not None and column not in LINEAGE_COLUMNS:
                base_column = column.split("__v_")[0]
                yield table, get_index_path(row), base_column, (type(value), value)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    # Skip shrinking, which would take hundreds of loads per failure.
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(first=BATCHES, second=BATCHES)
@example(first=[{"a": [[1]]}], second=[{"a": [{"value": [2]}, [3]]}])
def test_values_round_trip_across_loads_with_different_schemas(
    spark, tmp_path_factory, first, second
):
    base_dir = tmp_path_factory.mktemp("shapes")
    fetcher = FakeFetcher(spark, base_dir / "landing")
    warehouse = Warehouse(spark, str(base_dir / "out"))
    latest_by_id = {}
    for first_id, batch in enumerate([first, second]):
        records = [
            record | {"id": record_id}
            for record_id, record in enumerate(batch, first_id)
        ]
        row_counts = load_all(warehouse, fetcher.land(things=records), [THINGS])
        cells = [
            cell
            for record in records
            for cell in flatten_json_cells(record, "things", ())
        ]
        assert row_counts == Counter(
            table for table, _, column, _ in cells if column is None
        )
        latest_by_id |= {record["id"]: record for record in records}

    expected = [
        cell
        for n, record in latest_by_id.items()
        for cell in flatten_json_cells(record, "things", (n,))
    ]
    assert Counter(read_stored_cells(warehouse.dataset("things"))) == Counter(expected)


def test_new_entity_requires_only_path_key_cursor_and_write_mode(warehouse, fetcher):
    notes = Entity(
        "notes", ("data", "all notes"), WriteMode.MERGE, "note.id", "v", "string"
    )

    def load_notes(*records):
        body = json.dumps({"data": {"all notes": records}})
        return load_entity(warehouse, fetcher.land_attempts(notes=[[body]]), notes)

    assert load_notes({"note.id": "a", "v": 5}, {"note.id": "b", "v": 4}) == 2
    assert (
        load_notes({"note.id": "a", "v": 5}, {"note.id": "b", "v": 6, "to": [1]}) == 1
    )
    assert collect_sorted_rows(warehouse.read("notes"), "`note.id`", "v") == [
        ("a", 5),
        ("b", 6),
    ]
    assert collect_sorted_rows(warehouse.read("notes__to"), "_root_id", "value") == [
        ("b", 1)
    ]


def test_nesting_depth_is_unlimited(warehouse, fetcher):
    record = "bottom"
    for _ in range(3 * shapes.INITIAL_DEPTH):
        record = {"d": record}
    load_entity(warehouse, fetcher.land(things=[record | {"id": 1}]), THINGS)
    column = "__".join("d" * 3 * shapes.INITIAL_DEPTH)
    assert collect_sorted_rows(warehouse.read("things"), column) == [("bottom",)]


def test_ambiguous_column_names_get_stable_aliases(warehouse, fetcher):
    for record_id in (1, 2):
        record = {"id": record_id, "ID": "upper", "_row_id": "theirs", "": "unnamed"}
        load_entity(warehouse, fetcher.land(things=[record]), THINGS)
    stored_df = warehouse.read("things").drop(*LINEAGE_COLUMNS, "id")
    assert [sorted(row) for row in stored_df.collect()] == [
        ["theirs", "unnamed", "upper"]
    ] * 2


def test_duplicate_json_key_keeps_last_value(warehouse, fetcher):
    body = '{"_embedded": {"things": [{"id": 1, "x": 1, "x": 2}]}}'
    load_entity(warehouse, fetcher.land_attempts(things=[[body]]), THINGS)
    assert collect_sorted_rows(warehouse.read("things"), "x") == [(2,)]


@pytest.mark.parametrize("value", ["1", "array(1)"])
def test_rejects_flattened_name_collision_in_typed_records(spark, value):
    records_df = spark.range(1).selectExpr(
        "id", f"named_struct('b', {value}) a", f"{value} a__b"
    )
    with pytest.raises(LayoutError, match="a__b"):
        split_typed_records(records_df, "things", lit("load"), "id", ["id"])


def test_integers_keep_precision_in_field_first_loaded_as_double(warehouse, fetcher):
    def read_bigint_values():
        stored_df = warehouse.read("things")
        return collect_sorted_rows(
            stored_df.select("id", values_of_type(stored_df, "x", "bigint"))
        )

    load_entity(warehouse, fetcher.land(things=[{"id": 1, "x": 7.0}]), THINGS)
    assert read_bigint_values() == [(1, None)]
    load_entity(warehouse, fetcher.land(things=[{"id": 2, "x": 2**53 + 1}]), THINGS)
    assert read_bigint_values() == [(1, None), (2, 2**53 + 1)]


@pytest.mark.parametrize("value", [1, [1]])
def test_rejects_flattened_name_collision_across_loads(
    spark, warehouse, fetcher, value
):
    load_entity(warehouse, fetcher.land(things=[{"id": 1, "a": {"b": value}}]), THINGS)
    reopened = Warehouse(spark, warehouse.folder.path)
    with pytest.raises(LoadFailedError, match="a__b"):
        load_entity(reopened, fetcher.land(things=[{"id": 2, "a__b": value}]), THINGS)
