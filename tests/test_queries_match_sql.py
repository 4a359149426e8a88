"""Check that queries exactly match their reference SQL on sample, edge-case and empty data."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from dealwright.queries import (
    entities,
    entities_sql,
    loads,
    loads_sql,
    models,
)
from dealwright.sources.tables import SCHEMAS
from tests.awkward_exports import write_edge_case_exports, write_export
from tests.helpers import as_multiset, query_duckdb

DATASETS = ["sample", "awkward", "empty"]


@pytest.fixture(scope="module")
def folders(spark, sample_data, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_exports(edge_case_dir, seed=1)
    for table in SCHEMAS:
        write_export(empty_dir, table, [])
    return {
        "sample": sample_data / "sf0.001",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since one query on small data leaves most cores idle."""

    def run_query(query, dataset_name):
        df = query(spark, str(folders[dataset_name]))
        return df.columns, df.collect()

    cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("query", [loads.audit_run_log])
def test_audit_has_one_row_per_attempt(query, data, folders, results):
    _, rows = results[query, data].result()
    expected = query_duckdb(folders[data], loads_sql.LOGGED_ATTEMPTS).fetchall()
    assert as_multiset(row[:5] for row in rows) == as_multiset(expected)
    load_ids = [row.load_id for row in rows if row.status == "success"]
    assert len(set(load_ids) - {""}) == len(load_ids)
    assert all((row.error == "") == (row.load_id != "") for row in rows)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("query", [entities.load_any_entity])
def test_undeclared_entities_preserve_all_values(query, data, folders, results):
    value_counts = Counter()
    for row in results[query, data].result()[1]:
        value_counts[
            row.table_name, row.column_name.split("__v_")[0]
        ] += row.value_count
    expected = query_duckdb(folders[data], entities_sql.VALUES_PER_FIELD).fetchall()
    assert +value_counts == {
        (table, column): count for table, column, count in expected
    }
