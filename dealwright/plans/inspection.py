"""Validate a poll and infer its schema before writing, in a single pass over its responses."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, when

from dealwright.entities import Entity
from dealwright.operators.incremental import classify_changes_by_cursor
from dealwright.operators.shapes import Leaf, collect_leaves
from dealwright.plans.raw_tables import LoadTarget, build_combined_cursor
from dealwright.session import broadcast_if_small, materialize
from dealwright.sources import pages
from dealwright.sources.landing import Poll


@dataclass(frozen=True)
class Delivery:
    """The inspection result for one entity in a poll.

    Attributes:
        errors: The error for each invalid attempt before the first valid one.
        sound_attempt: The number of the first valid attempt, if any.
        leaves: The schema leaves of that attempt's records that pass the cursor filter.
        high_water: The maximum cursor value among those records.
        first_response_id: The ID of the first response that contains one of those records.
    """

    errors: Sequence[str] = ()
    sound_attempt: int | None = None
    leaves: Sequence[Leaf] = ()
    high_water: int | None = None
    first_response_id: int | None = None

    @property
    def is_broken(self) -> bool:
        """Whether every attempt is invalid. Having no responses to load is not a failure."""
        return bool(self.errors) and self.sound_attempt is None


def inspect_poll(
    poll: Poll, targets: Sequence[LoadTarget], max_attempts: int | None = None
) -> list[Delivery]:
    """Inspect a poll and return a `Delivery` for each target.

    The driver collects one row per attempt and verdict, and one per field of each entity's first
    valid attempt.
    """
    entities = [target.entity for target in targets]
    responses_df = pages.filter_by_entities(poll.responses, entities)
    accepted_df = build_combined_cursor(targets).accepted(
        pages.extract_records_and_verdicts(responses_df, entities)
    )
    agg_exprs = [
        F.min("response_id").alias("response_id"),
        F.max("cursor_value").alias("newest"),
    ]
    rows_by_entity: dict[str, dict[int, list[Row]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for row in collect_leaves(
        accepted_df,
        ["entity", "attempt", "verdict"],
        agg_exprs,
        _filter_required_leaves,
    ):
        rows_by_entity[row.entity][row.attempt].append(row)
    return [
        _build_delivery(sorted(rows_by_entity[e.name].items())[:max_attempts])
        for e in entities
    ]


def preview_loads(responses_df: DataFrame, entity: Entity) -> DataFrame:
    """Classify each record in a dry run of loading any number of polls into an empty destination.

    Nothing is written. Returns the records of each poll's first valid attempt, with their key,
    their cursor field and the columns added by `classify_changes_by_cursor`.
    """
    extracted_df = pages.extract_records_and_verdicts(
        pages.filter_by_entities(responses_df, [entity]), [entity]
    )
    metadata_df = materialize(extracted_df.drop("record", "entity"))
    first_valid_attempts_df = materialize(
        metadata_df.groupBy("poll_no", "attempt")
        .agg(every(col("verdict").isin(*pages.VALID_VERDICTS)).alias("is_sound"))
        .filter("is_sound")
        .groupBy("poll_no")
        .agg(F.min("attempt").alias("attempt"))
    )
    records_df = (
        metadata_df.filter(col("record_id").isNotNull())
        .join(broadcast_if_small(first_valid_attempts_df), ["poll_no", "attempt"])
        .select(
            "poll_no",
            "response_id",
            "list_idx",
            col("record_id").cast(entity.key_type).alias(entity.key),
            col("cursor_value").alias(entity.cursor),
        )
    )
    return classify_changes_by_cursor(
        records_df.limit(0), records_df, entity.key, entity.cursor
    )


def _filter_required_leaves(leaves: DataFrame) -> DataFrame:
    """Keep the verdict rows (null ``kind``) and the leaves of each entity's first valid attempt."""
    entity_window = Window.partitionBy("entity")
    attempt_window = entity_window.orderBy("attempt").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_valid = every(col("verdict").isin(*pages.VALID_VERDICTS)).over(attempt_window)
    return (
        leaves.withColumn("sound_attempt", when(is_valid, col("attempt")))
        .withColumn("sound_attempt", F.min("sound_attempt").over(entity_window))
        .filter("kind IS NULL OR attempt = sound_attempt")
    )


def _build_delivery(attempts: Sequence[tuple[int, list[Row]]]) -> Delivery:
    errors = []
    for attempt, rows in attempts:
        invalid_rows = [row for row in rows if row.verdict not in pages.VALID_VERDICTS]
        if not invalid_rows:
            accepted_rows = [row for row in rows if row.kind is not None]
            return Delivery(
                errors,
                attempt,
                [Leaf.of(row) for row in accepted_rows],
                max(
                    (row.newest for row in accepted_rows if row.newest is not None),
                    default=None,
                ),
                min((row.response_id for row in accepted_rows), default=None),
            )
        first_invalid = min(invalid_rows, key=lambda row: row.response_id or 0)
        errors.append(
            f"attempt {attempt}: {sum(row.occurrences for row in invalid_rows)} broken response(s),"
            f" the first is {first_invalid.response_id} ({first_invalid.verdict})"
        )
    return Delivery(errors)
