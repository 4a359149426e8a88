"""Audit log with one row per attempt to load an entity."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, substring

from dealwright.session import create_local_df
from dealwright.sinks.dataset import Dataset
from dealwright.sinks.warehouse import Warehouse

RUN_LOG = "etl_run_log"
SUCCESS = "success"
FAILED = "failed"
MAX_ERROR_CHARS = 2000

_ENTRY_SCHEMA = """id bigint, dag_run_id string, table_name string, status string,
    rows_loaded bigint, load_id string, error string"""


class LogEntry(NamedTuple):
    """The outcome of one load attempt. Unset strings are empty, and failures have no row count."""

    table_name: str
    status: str
    rows_loaded: int | None = None
    load_id: str = ""
    error: str = ""


def get_run_log(warehouse: Warehouse) -> Dataset:
    """Return the run log dataset, whose high-water mark is its maximum entry ID."""
    return warehouse.dataset(RUN_LOG, cursor="id")


def append_log_entries(
    log: Dataset, run_id: str, entries: Sequence[LogEntry]
) -> Dataset:
    """Append entries with sequential IDs and the current timestamp, and return the updated log."""
    first_id = (log.high_water or 0) + 1
    rows = [
        (entry_id, run_id, *entry) for entry_id, entry in enumerate(entries, first_id)
    ]
    entries_df = create_local_df(log.folder.spark, rows, _ENTRY_SCHEMA).withColumns(
        {
            "error": substring("error", 1, MAX_ERROR_CHARS),
            "logged_at": current_timestamp(),
        }
    )
    return log.write(entries_df, high_water=rows[-1][0])


def import_history(warehouse: Warehouse, history_df: DataFrame) -> None:
    """Seed an empty run log with the rows of a previous one."""
    log = get_run_log(warehouse)
    if log.parts:
        raise ValueError(f"{warehouse.folder.path} has a run log already.")
    warehouse.commit(log.write(history_df))
