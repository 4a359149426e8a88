from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from dealwright.sources.tables import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last and timestamps in UTC."""
    rows = [tuple(map(_to_utc, row)) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def query_duckdb(data_dir: Path | str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the exports in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection.sql(query)


def as_multiset(rows, from_spark: bool = False) -> Counter:
    """Convert rows to a multiset so comparisons ignore order and floating-point rounding error."""
    convert = _to_utc if from_spark else lambda value: value
    return Counter(tuple(_to_hashable(convert(value)) for value in row) for row in rows)


def assert_matches_sql(df: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that the DataFrame matches the DuckDB result on the columns the query returns."""
    expected = query_duckdb(data_dir, query)
    actual = df.select(*expected.columns).collect()
    assert as_multiset(actual, from_spark=True) == as_multiset(expected.fetchall())


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _to_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value
