import duckdb
import pytest

from dealwright.llm import queries, queries_sql
from dealwright.llm.tables import SCHEMAS
from tests.helpers import collect_sorted_rows

STATEMENTS = {
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
    queries.duplicate_groups: queries_sql.DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_data, query):
    data_dir = sample_data / "sf0.01"
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    result_df = query(spark, str(data_dir))
    expected = connection.sql(STATEMENTS[query])
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == sorted(expected.fetchall())
