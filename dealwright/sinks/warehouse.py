"""Destination storage for datasets and job progress, published atomically by numbered commits.

    <destination>/data/<dataset>/<table>/stored_part=<id>/*.parquet
    <destination>/commits/<thousands>/<number>.json

Each commit file is a manifest of every dataset's parts. Uncommitted files are never read, so a
job can stop at any point without exposing a partial load, and root rows, child rows, cursors and
the run log stay consistent. This module never deletes or overwrites a file.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealwright.files import Folder
from dealwright.session import map_concurrently
from dealwright.sinks.dataset import PART_COLUMN, Dataset, Part

logger = logging.getLogger(__name__)

# How long a crashed run blocks other runs. An active run renews its lease several times per period.
DEFAULT_LEASE = timedelta(minutes=10)
RENEWALS_PER_LEASE = 4
MIN_RENEWAL_SECONDS = 1

COMMITS_PER_FOLDER = 1000


class DestinationBusyError(RuntimeError):
    """Another run holds the lease or has committed since this run read the destination."""


class TableNotFoundError(LookupError):
    """The requested table does not exist in the destination."""


class Warehouse:
    """A destination as of its latest commit.

    Attributes:
        datasets: Committed datasets by name.
        progress: Small JSON values that jobs use to checkpoint their progress.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.datasets: dict[str, Dataset] = {}
        self.progress: dict[str, Any] = {}
        self._version = 0
        self._lease_token: str | None = None
        self._lock = threading.Lock()
        self.refresh()

    def refresh(self) -> None:
        """Reload state from the latest commit."""
        with self._lock:
            # An interrupted commit can leave the newest directory empty. Legacy destinations
            # store commit files directly under commits/.
            folders = [*reversed(self._commit_folders()), "commits"]
            candidates = (
                self.folder.last_matching(f"{folder}/*.json") for folder in folders
            )
            if latest_commit := next(filter(None, candidates), None):
                state = json.loads(self.folder.read_text(latest_commit))
                self.datasets = {
                    d["name"]: _from_json(self.folder, d) for d in state["datasets"]
                }
                self.progress = state["progress"]
                self._version = state["version"]

    def dataset(
        self,
        name: str,
        key: Sequence[str] = (),
        cursor: str | None = None,
        day_column: str | None = None,
        version: Sequence[str] = (),
    ) -> Dataset:
        """Return the committed dataset with this name, or an empty one with the given settings."""
        empty_dataset = Dataset(self.folder, name, key, cursor, day_column, version)
        return self.datasets.get(name, empty_dataset)

    def dataset_of(self, table: str) -> Dataset:
        """Return the dataset that contains the given root or child table."""
        for dataset in self.datasets.values():
            if table in dataset.schemas:
                return dataset
        raise TableNotFoundError(f"{self.folder.path} has no table {table!r}.")

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the DataFrame."""
        return self.dataset_of(table).read(table)

    def commit(self, *datasets: Dataset, **progress: Any) -> None:
        """Atomically publish new dataset snapshots and progress values."""
        with self._lock:
            current_lease = self.progress.get("lease") or {}
            if self._lease_token not in (None, current_lease.get("token")):
                raise DestinationBusyError(
                    f"Another run has taken over {self.folder.path}."
                )
            version = self._version + 1
            all_datasets = {
                **self.datasets,
                **{dataset.name: dataset for dataset in datasets},
            }
            all_progress = {**self.progress, **progress}
            state = {
                "version": version,
                "progress": all_progress,
                "datasets": [_to_json(dataset) for dataset in all_datasets.values()],
            }
            commit_path = (
                f"commits/{version // COMMITS_PER_FOLDER:07d}/{version:010d}.json"
            )
            try:
                self.folder.create_text(commit_path, json.dumps(state))
            except FileExistsError as error:
                raise DestinationBusyError(
                    f"Another run has published {error}."
                ) from error
            self._version, self.datasets, self.progress = (
                version,
                all_datasets,
                all_progress,
            )

    @contextmanager
    def exclusive(
        self, run_id: str, lease: timedelta = DEFAULT_LEASE
    ) -> Iterator[None]:
        """Hold an exclusive lease that prevents other runs from starting, even with the same ID.

        A crashed run blocks the destination until its lease expires. A stalled run can no longer
        commit once another run has taken over its expired lease.
        """
        token = uuid.uuid4().hex
        stop_event = threading.Event()
        renewal_interval = max(
            lease.total_seconds() / RENEWALS_PER_LEASE, MIN_RENEWAL_SECONDS
        )

        def commit_lease() -> None:
            expires_at = time.time() + lease.total_seconds()
            self.commit(lease={"run_id": run_id, "token": token, "until": expires_at})

        def renew_until_stopped() -> None:
            while not stop_event.wait(renewal_interval):
                try:
                    commit_lease()
                except Exception as error:
                    logger.warning(
                        "Run %s could not renew its lease: %s", run_id, error
                    )

        self.refresh()
        current_lease = self.progress.get("lease")
        if current_lease and current_lease["until"] > time.time():
            raise DestinationBusyError(
                f"Run {current_lease['run_id']!r} is working on {self.folder.path}."
            )
        commit_lease()
        self._lease_token = token
        renewal_thread = threading.Thread(target=renew_until_stopped, daemon=True)
        renewal_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            renewal_thread.join()
            with suppress(DestinationBusyError):
                self.commit(lease=None)
            self._lease_token = None

    def compact(self) -> None:
        """Compact the small parts of every dataset without changing any rows."""
        self.commit(
            *map_concurrently(self.spark, Dataset.compacted, self.datasets.values())
        )

    def unused_folders(self) -> list[str]:
        """List directories of old commits and superseded or uncommitted parts, for cleanup."""
        referenced = {
            dataset.part_folder(table, part)
            for dataset in self.datasets.values()
            for part in dataset.parts
            for table in part.tables
        }
        candidates = [
            *self._commit_folders()[:-2],
            *self.folder.matching(f"data/*/*/{PART_COLUMN}=*"),
        ]
        return [
            f"{self.folder.path}/{name}"
            for name in candidates
            if name not in referenced
        ]

    def _commit_folders(self) -> list[str]:
        return self.folder.matching("commits/*[0-9]")


def _to_json(dataset: Dataset) -> dict[str, Any]:
    return {
        "name": dataset.name,
        "key": dataset.key,
        "cursor": dataset.cursor,
        "day_column": dataset.day_column,
        "version": dataset.version,
        "is_archive": dataset.is_archive,
        "schemas": {
            table: schema.jsonValue() for table, schema in dataset.schemas.items()
        },
        "parts": [dataclasses.asdict(part) for part in dataset.parts],
        "origins": dataset.origins,
    }


def _from_json(folder: Folder, metadata: dict[str, Any]) -> Dataset:
    schemas = {
        table: StructType.fromJson(value)
        for table, value in metadata["schemas"].items()
    }
    parts = [Part(**part) for part in metadata["parts"]]
    return Dataset(folder, **{**metadata, "schemas": schemas, "parts": parts})
