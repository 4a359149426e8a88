"""The landing zone, where a fetcher writes API responses as JSON Lines files.

    <landing>/poll_no=7/entity=leads/attempt=1/*.json

Each line contains ``response_id``, ``url``, ``fetched_at`` and the raw ``body``. A poll's directory
must be published atomically: write it under an underscore-prefixed name, then rename it.
A malformed line or missing ID invalidates the attempt, like any other invalid response.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealwright.files import Folder

RESPONSE_SCHEMA = """response_id bigint, url string, fetched_at timestamp, body string,
    poll_no int, entity string, attempt int"""


@dataclass(frozen=True)
class Poll:
    """All responses fetched in one poll of the source."""

    number: int
    responses: DataFrame


class LandingZone:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def poll_numbers(self) -> list[int]:
        """Return the available poll numbers in ascending order."""
        return _poll_numbers(self._folder.matching("poll_no=*"))

    def poll(self, poll_no: int) -> Poll:
        """Read one poll without listing the other polls' partitions."""
        return Poll(poll_no, self._read(f"{self.path}/poll_no={poll_no}"))

    def responses(self) -> DataFrame:
        """Read the responses from all polls."""
        return self._read(self.path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of responses that picks up new polls as they arrive."""
        return self._spark.readStream.schema(RESPONSE_SCHEMA).json(self.path)

    def replay(self, responses_df: DataFrame) -> Iterator[int]:
        """Publish archived responses one poll at a time, yielding each poll number."""
        return publish_by_poll(
            responses_df, self._folder, "json", ("entity", "attempt")
        )

    def land(self, responses_df: DataFrame) -> list[int]:
        """Publish all archived responses and return their poll numbers."""
        return list(self.replay(responses_df))

    def _read(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(RESPONSE_SCHEMA)
            .option("basePath", self.path)
            .json(path)
        )


def publish_by_poll(
    df: DataFrame,
    folder: Folder,
    file_format: str,
    subpartition_columns: Sequence[str] = (),
) -> Iterator[int]:
    """Stage rows in one write, then publish polls in ascending order, yielding each poll number."""
    staging_dir = f"_incoming-{uuid.uuid4().hex}"
    df.write.partitionBy("poll_no", *subpartition_columns).save(
        f"{folder.path}/{staging_dir}", file_format
    )
    for poll_no in _poll_numbers(folder.matching(f"{staging_dir}/poll_no=*")):
        folder.rename(f"{staging_dir}/poll_no={poll_no}", f"poll_no={poll_no}")
        yield poll_no


def _poll_numbers(folder_names: Sequence[str]) -> list[int]:
    return sorted(int(name.rpartition("=")[2]) for name in folder_names)
