"""Test JDBC writes against Derby, the embedded database bundled with Spark."""

import uuid

import pytest
from dealwright.plans.loading import load_entity
from dealwright.session import create_local_df
from dealwright.sinks.jdbc import Database, JdbcWriteError
from tests.helpers import collect_sorted_rows

SCHEMA = "id bigint, text string, at timestamp, flag boolean"
ROWS = [
    (1, "Вера 🛒" * 20_000, "2025-01-31T23:59:59Z", True),
    (2, "", None, False),
    (2**40, None, "2025-02-01T00:00:00Z", None),
]


@pytest.fixture
def database(derby_url):
    return Database(derby_url, f"marts_{uuid.uuid4().hex}")


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, SCHEMA)


def test_second_write_replaces_table_and_preserves_values(spark, database, rows):
    database.replace_tables(spark, {"t": rows.union(rows)})
    database.replace_tables(spark, {"t": rows})

    stored_df = database.read(spark, "t", split_by="id")
    assert stored_df.dtypes == rows.dtypes
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(rows)


def test_failed_write_leaves_all_tables_unchanged(spark, database, rows):
    database.replace_tables(spark, {"a": rows, "b": rows})
    failing_df = rows.selectExpr(
        "id", "string(raise_error('stopped')) AS text", "at", "flag"
    )
    with pytest.raises(Exception, match="stopped"):
        database.replace_tables(spark, {"a": rows.limit(1), "b": failing_df})
    assert [database.read(spark, table).count() for table in "ab"] == [3, 3]


@pytest.mark.parametrize("doubled_uploads", [1, 99])
def test_duplicates_from_task_retries_never_reach_target_table(
    spark, database, rows, monkeypatch, doubled_uploads
):
    original_append = Database._append
    faults = iter(range(doubled_uploads))

    def append_with_duplicates(self, df, table):
        should_duplicate = not df.isEmpty() and next(faults, None) is not None
        original_append(self, df.union(df) if should_duplicate else df, table)

    monkeypatch.setattr(Database, "_append", append_with_duplicates)
    if doubled_uploads == 1:
        database.replace_tables(spark, {"t": rows})
        assert database.read(spark, "t").count() == 3
    else:
        with pytest.raises(JdbcWriteError):
            database.replace_tables(spark, {"t": rows})
        assert database.read(spark, "t").isEmpty()


def test_database_is_configured_from_session_settings(spark):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    # Dummy connection details.
    for name, value in {
        "url": "jdbc:postgresql://db.example/bi",
        "password": "not-real",
    }.items():
        session.conf.set(f"spark.dealwright.jdbc.{name}", value)
    session.conf.set("spark.dealwright.jdbc.connections", "32")
    database = Database.from_settings(session)
    assert database.connections == 32
    assert (database.schema, database.properties) == ("marts", {"password": "not-real"})
    assert "not-real" not in repr(database)


def test_table_with_dependent_view_is_reloaded_instead_of_swapped(
    spark, database, rows
):
    database.replace_tables(spark, {"t": rows})
    with database._connection(spark) as connection:
        view, table = map(database.qualified, "vt")
        connection.createStatement().execute(
            f'CREATE VIEW {view} AS SELECT "id" FROM {table}'
        )
    database.replace_tables(spark, {"t": rows.filter("id = 2")})
    assert collect_sorted_rows(database.read(spark, "v")) == [(2,)]
