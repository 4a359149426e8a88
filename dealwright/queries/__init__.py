"""Jobs exposed as ``(spark, data_dir)`` functions that run on a directory of Parquet exports.

Jobs that write data use a fresh scratch destination and return the data read back from it.
Each ``*_sql`` module holds the equivalent DuckDB queries for the corresponding PySpark module.
"""
