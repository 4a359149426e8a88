"""Start streaming queries that commit their micro-batches to the warehouse.

These queries keep their state in the stored tables. Spark replays the last micro-batch after a
restart, so every batch function in this package is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dealwright.files import Folder
from dealwright.session import create_scratch_dir
from dealwright.sources.landing import publish_by_poll

REFRESH_INTERVAL = "15 minutes"


def configure_trigger(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint and trigger: processing-time if ``every`` is set, else available-now."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch. See `configure_trigger`."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: apply_batch(batch))
    return configure_trigger(writer, checkpoint, every).start()


def replay_archive(
    archive: DataFrame, start_query: Callable[[DataFrame, str], StreamingQuery]
) -> None:
    """Replay archived rows through a streaming job in arrival order, one poll per micro-batch.

    ``start_query`` starts the job given a stream and a checkpoint directory. The job runs to
    completion after every poll, so each subsequent poll resumes from the checkpoint.
    """
    spark = archive.sparkSession
    scratch_dir = create_scratch_dir(spark, "replay")
    input_dir = Folder(spark, f"{scratch_dir}/inbox")
    schema = archive.select(*archive.drop("poll_no").columns, "poll_no").schema
    for _ in publish_by_poll(archive, input_dir, "parquet"):
        stream = spark.readStream.schema(schema).parquet(input_dir.path)
        start_query(stream, f"{scratch_dir}/checkpoint").awaitTermination()
