"""Write tables to a relational database over JDBC for use by dashboard tools."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from dealwright.files import get_java_class
from dealwright.session import map_concurrently

# Prefix of the Spark config keys that define the target database.
JDBC_CONF_PREFIX = "spark.dealwright.jdbc."

# Maximum upload attempts per table before failing on a row count mismatch.
MAX_UPLOADS = 3

# Metadata table that tracks the version last written to each table in the schema.
VERSIONS_TABLE = "dealwright_deliveries"

# SQL type for string keys. Spark's default string mapping may not support comparisons.
KEY_VARCHAR_TYPE = "VARCHAR(32672)"


class JdbcWriteError(RuntimeError):
    """An upload failed row count validation. The target tables are unchanged."""


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table.

    Attributes:
        version: Version of the table after the write, as reported by `Database.versions`.
        is_whole: Whether to overwrite the table. If false, the rows are appended.
        keys: Single-column DataFrame of keys. Matching rows are deleted before the insert.
    """

    rows: DataFrame
    version: str = ""
    is_whole: bool = True
    keys: DataFrame | None = None


@dataclass(frozen=True)
class Database:
    """A schema in a database that uses ANSI identifier quoting, such as PostgreSQL.

    Attributes:
        properties: JDBC connection properties, such as ``user`` and ``password``.
        connections: Maximum number of parallel connections used to read or write one table.
    """

    url: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build a `Database` from the config under `JDBC_CONF_PREFIX`, or None if no URL is set.

        Keys that do not name an attribute are passed through as connection properties.
        """
        settings = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        if "url" not in settings:
            return None
        limits = {
            n: int(settings.pop(n))
            for n in ("connections", "batch_rows")
            if n in settings
        }
        return cls(
            settings.pop("url"), settings.pop("schema", "marts"), settings, **limits
        )

    def replace_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Overwrite multiple tables in one transaction."""
        self.apply(spark, {table: TableWrite(df) for table, df in tables.items()})

    def apply(self, spark: SparkSession, writes: Mapping[str, TableWrite]) -> None:
        """Apply writes to multiple tables in one transaction, creating missing tables and columns.

        Executors upload to staging tables first, so readers never see a partial write. Overwrites
        are then swapped in by renaming, so the transaction only has to copy incremental changes.
        """
        upload_dfs = {(table, "rows"): write.rows for table, write in writes.items()}
        upload_dfs |= {
            (table, "keys"): w.keys for table, w in writes.items() if w.keys is not None
        }
        staging_tables: dict[tuple[str, str], str] = {}

        def upload_to_staging(upload_key: tuple[str, str]) -> None:
            name = f"upload_{uuid.uuid4().hex}"
            self._append(upload_dfs[upload_key].limit(0), self.qualified(name))
            staging_tables[upload_key] = name
            self._upload(upload_dfs[upload_key], self.qualified(name))

        def create_table(table: str) -> None:
            self._append(writes[table].rows.limit(0), self.qualified(table))

        with self._connection(spark) as connection:
            map_concurrently(
                spark, create_table, writes.keys() - self._prepare_schema(connection)
            )
            try:
                map_concurrently(spark, upload_to_staging, upload_dfs)
                with _transaction(connection):
                    for table, write in writes.items():
                        rows_table, keys_table = staging_tables[
                            table, "rows"
                        ], staging_tables.get((table, "keys"))
                        self._take_in(connection, table, write, rows_table, keys_table)
            finally:
                for name in self._tables(connection) & set(staging_tables.values()):
                    _execute(connection, f"DROP TABLE {self.qualified(name)}")

    def versions(self, spark: SparkSession) -> dict[str, str]:
        """Return the version of the latest `TableWrite` for each table that still exists."""
        with self._connection(spark) as connection:
            tables = self._prepare_schema(connection)
            query = f"SELECT * FROM {self.qualified(VERSIONS_TABLE)}"
            rows = _fetch_rows(connection.createStatement().executeQuery(query), 1, 2)
        return {table: version for table, version in rows if table in tables}

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names an integer column to partition on."""
        name = self.qualified(table)
        partition_options = {}
        if split_by:
            column = _quote_identifier(split_by)
            low, high = self._integers(
                spark, f"SELECT min({column}), max({column}) FROM {name}"
            )
            partition_options = dict(
                column=split_by,
                lowerBound=low,
                upperBound=high,
                numPartitions=self.connections,
            )
        return spark.read.jdbc(
            self.url, name, properties=dict(self.properties), **partition_options
        )

    def qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(table)}"

    def _prepare_schema(self, connection: JavaObject) -> set[str]:
        """Create the schema and versions table if missing, and return the pre-existing tables."""
        if (self.schema,) not in _fetch_rows(
            connection.getMetaData().getSchemas(), "TABLE_SCHEM"
        ):
            _execute(connection, f"CREATE SCHEMA {_quote_identifier(self.schema)}")
        if VERSIONS_TABLE not in (tables := self._tables(connection)):
            columns = f"table_name {KEY_VARCHAR_TYPE}, delivered {KEY_VARCHAR_TYPE}"
            _execute(
                connection, f"CREATE TABLE {self.qualified(VERSIONS_TABLE)} ({columns})"
            )
        return tables

    def _tables(self, connection: JavaObject) -> set[str]:
        result_set = connection.getMetaData().getTables(None, self.schema, "%", None)
        return {
            t
            for s, t in _fetch_rows(result_set, "TABLE_SCHEM", "TABLE_NAME")
            if s == self.schema
        }

    def _take_in(
        self,
        connection: JavaObject,
        table: str,
        write: TableWrite,
        rows_table: str,
        keys_table: str | None,
    ) -> None:
        """Apply a write to the target table from its row and key staging tables."""
        target = self.qualified(table)
        versions_table = self.qualified(VERSIONS_TABLE)
        _execute(
            connection, f"DELETE FROM {versions_table} WHERE table_name = ?", table
        )
        _execute(
            connection,
            f"INSERT INTO {versions_table} VALUES (?, ?)",
            table,
            write.version,
        )
        if write.is_whole:
            if self._swap_in(connection, table, rows_table):
                return
            _execute(connection, f"DELETE FROM {target}")
        elif keys_table:
            ((name, data_type),) = write.keys.dtypes
            key = (
                f"CAST({_quote_identifier(name)} AS {KEY_VARCHAR_TYPE})"
                if data_type == "string"
                else _quote_identifier(name)
            )
            keys_query = f"SELECT DISTINCT {key} FROM {self.qualified(keys_table)}"
            _execute(connection, f"DELETE FROM {target} WHERE {key} IN ({keys_query})")

        target_types, source_types = (
            _get_column_types(connection, self.qualified(name))
            for name in (table, rows_table)
        )
        for name in (name for name in source_types if name not in target_types):
            _execute(
                connection,
                f"ALTER TABLE {target} ADD COLUMN {_quote_identifier(name)} {source_types[name]}",
            )
        columns = ", ".join(map(_quote_identifier, source_types))
        source = self.qualified(rows_table)
        _execute(
            connection,
            f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}",
        )

    def _swap_in(self, connection: JavaObject, table: str, staging_table: str) -> bool:
        """Replace a table with its staging table, preserving grants.

        Roll back and return False if the swap fails, for example because of a dependent view.
        """
        metadata = connection.getMetaData()
        target = self.qualified(table)
        result_set = metadata.getTablePrivileges(None, self.schema, table)
        privileges = _fetch_rows(
            result_set, "TABLE_SCHEM", "TABLE_NAME", "PRIVILEGE", "GRANTEE"
        )
        grants = [
            grant[2:] for grant in privileges if grant[:2] == (self.schema, table)
        ]
        is_derby = metadata.getDatabaseProductName() == "Apache Derby"
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        savepoint = connection.setSavepoint()
        try:
            _execute(connection, f"DROP TABLE {target}")
            _execute(
                connection,
                rename_sql.format(
                    self.qualified(staging_table), _quote_identifier(table)
                ),
            )
            for privilege, role in grants:
                grantee = role if role == "PUBLIC" else _quote_identifier(role)
                _execute(connection, f"GRANT {privilege} ON {target} TO {grantee}")
        except Py4JJavaError:
            connection.rollback(savepoint)
            return False
        return True

    def _upload(self, df: DataFrame, name: str) -> None:
        """Upload rows to a staging table, retrying on a row count mismatch.

        If an executor is lost just after a task commits, Spark reruns it and inserts duplicates.
        """
        spark = df.sparkSession
        expected_count = df.count()
        for _ in range(MAX_UPLOADS):
            self._append(df, name)
            if self._integers(spark, f"SELECT count(*) FROM {name}") == [
                expected_count
            ]:
                return
            with self._connection(spark) as connection:
                _execute(connection, f"DELETE FROM {name}")
        raise JdbcWriteError(
            f"{MAX_UPLOADS} uploads did not leave {expected_count} rows in {name}."
        )

    def _append(self, df: DataFrame, name: str) -> None:
        writer = df.write.options(
            numPartitions=self.connections, batchsize=self.batch_rows
        )
        writer.jdbc(self.url, name, "append", dict(self.properties))

    def _integers(self, spark: SparkSession, query: str) -> list[int]:
        with self._connection(spark) as connection:
            row = connection.createStatement().executeQuery(query)
            row.next()
            return [
                row.getLong(i + 1) for i in range(row.getMetaData().getColumnCount())
            ]

    def _connection(self, spark: SparkSession) -> closing[JavaObject]:
        properties = get_java_class(spark, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = get_java_class(spark, "java.sql.DriverManager")
        return closing(driver_manager.getConnection(self.url, properties))


@contextmanager
def _transaction(connection: JavaObject) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _execute(connection: JavaObject, sql: str, *params: str) -> None:
    with closing(connection.prepareStatement(sql)) as statement:
        for position, param in enumerate(params, 1):
            statement.setString(position, param)
        statement.executeUpdate()


def _fetch_rows(result_set: JavaObject, *columns: str | int) -> list[tuple[str, ...]]:
    with closing(result_set):
        return [
            tuple(map(result_set.getString, columns))
            for _ in iter(result_set.next, False)
        ]


def _get_column_types(connection: JavaObject, table: str) -> dict[str, str]:
    with closing(connection.prepareStatement(f"SELECT * FROM {table}")) as statement:
        metadata = statement.getMetaData()
        positions = range(1, metadata.getColumnCount() + 1)
        return {
            metadata.getColumnName(i): metadata.getColumnTypeName(i) for i in positions
        }


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
