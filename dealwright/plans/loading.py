"""Load a poll from the landing zone into the raw layer.

A load reads the responses twice: once to validate every attempt and infer the schema, and once to
write each entity's first valid attempt. A single commit then publishes the tables, their cursors
and the run log rows.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from dealwright.entities import ENTITIES, Entity, WriteMode
from dealwright.operators.nested import TableLayout, LayoutError
from dealwright.plans import raw_tables
from dealwright.plans.inspection import Delivery, inspect_poll
from dealwright.plans.raw_tables import LoadTarget, empty_dataset, stored_dataset
from dealwright.session import map_concurrently, run_concurrently
from dealwright.sinks.dataset import Dataset
from dealwright.sinks.run_log import (
    FAILED,
    SUCCESS,
    LogEntry,
    get_run_log,
    append_log_entries,
)
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.landing import Poll
from dealwright.sources.pages import extract_attempt_records

logger = logging.getLogger(__name__)


class LoadFailedError(RuntimeError):
    """Raised when an entity fails to load. The failure is already recorded in the run log."""


class InvalidDeliveryError(LoadFailedError):
    """Raised when every attempt has an invalid response, so retrying the same poll cannot succeed."""


def load_entity(
    warehouse: Warehouse,
    poll: Poll,
    entity: Entity,
    run_id: str = "",
    full_refresh: bool = False,
) -> int:
    """Load one entity and return the number of records that its cursor accepted.

    A full refresh discards the entity's tables and cursor, but only if the poll has a valid
    attempt to replace them with.
    """
    prepared = prepare_load(warehouse, poll, [entity], run_id, full_refresh)
    return prepared.publish(warehouse).get(entity.name, 0)


def load_all(
    warehouse: Warehouse,
    poll: Poll,
    entities: Sequence[Entity] = ENTITIES,
    run_id: str = "",
    full_refresh: bool = False,
) -> dict[str, int]:
    """Load all entities atomically and return the loaded row count per table, sorted by name.

    A full refresh is equivalent to loading the poll into an empty destination, except that the
    run log is preserved.
    """
    prepared = prepare_load(
        warehouse, poll, entities, run_id, full_refresh, as_a_whole=True
    )
    return prepared.publish(warehouse)


def has_loaded(warehouse: Warehouse, entities: Sequence[Entity], poll_no: int) -> bool:
    """Return whether every entity has been loaded from this poll or a later one."""
    last_polls = warehouse.progress.get("last_polls", {})
    return all(e.name in last_polls and last_polls[e.name] >= poll_no for e in entities)


@dataclass(frozen=True)
class PreparedLoad:
    """A load whose files are written but not yet committed.

    Attributes:
        row_counts: The number of accepted rows per table, before deduplication by key.
    """

    poll_no: int
    datasets: Sequence[Dataset]
    log: Dataset
    row_counts: dict[str, int]
    failure: LoadFailedError | None

    def publish(self, warehouse: Warehouse, **progress: Any) -> dict[str, int]:
        """Commit the load, then raise its failure, if any, or return the row counts."""
        last_polls = dict(warehouse.progress.get("last_polls", {}))
        for name in (dataset.name for dataset in self.datasets):
            last_polls[name] = max(self.poll_no, last_polls.get(name, self.poll_no))
        warehouse.commit(*self.datasets, self.log, last_polls=last_polls, **progress)
        logger.info("Poll %d loaded these rows: %s", self.poll_no, self.row_counts)
        if self.failure:
            raise self.failure
        return self.row_counts


def prepare_load(
    warehouse: Warehouse,
    poll: Poll,
    entities: Sequence[Entity],
    run_id: str = "",
    full_refresh: bool = False,
    *,
    as_a_whole: bool = False,
    max_attempts: int | None = None,
) -> PreparedLoad:
    """Write the files for a poll's entities without committing them.

    The load stops at the first entity that fails. Earlier entities are kept, unless ``as_a_whole``
    makes the load atomic. Invalid attempts are detected before anything is written, so the
    entities to be committed and the run log are written concurrently.
    """
    plan_loads = partial(
        _plan_entity_loads, warehouse, poll, full_refresh, as_a_whole, max_attempts
    )

    def plan_single_entity(entity: Entity) -> _EntityLoad:
        try:
            return plan_loads([entity])[0]
        except Exception as error:
            target = LoadTarget(entity, empty_dataset(warehouse, entity))
            return _EntityLoad(poll, target, Delivery()).failed_by(error)

    try:
        planned_loads = plan_loads(entities)
    except Exception:
        # All entities are inspected in one pass, so retry them individually to isolate the error.
        planned_loads = map_concurrently(warehouse.spark, plan_single_entity, entities)

    def write_log(outcome: _LoadOutcome) -> Dataset:
        return append_log_entries(get_run_log(warehouse), run_id, outcome.log_entries)

    expected = _resolve_outcome(planned_loads, as_a_whole)
    write_tasks = [
        partial(write_log, expected),
        *(load.written for load in expected.kept),
    ]
    run_log, *written_loads = run_concurrently(warehouse.spark, write_tasks)
    actual = _resolve_outcome(
        [*written_loads, *planned_loads[len(written_loads) :]], as_a_whole
    )
    if actual.log_entries != expected.log_entries:
        run_log = write_log(actual)

    row_counts = sorted(
        item for load in actual.kept for item in load.row_counts.items() if item[1]
    )
    datasets = [load.target.dataset for load in actual.kept]
    return PreparedLoad(
        poll.number, datasets, run_log, dict(row_counts), actual.failure
    )


@dataclass(frozen=True)
class _EntityLoad:
    """The load state of one entity. Steps capture errors in `failure` so they can be logged."""

    poll: Poll
    target: LoadTarget
    delivery: Delivery
    load_id: str = field(
        default_factory=lambda: f"{int(time.time())}-{uuid.uuid4().hex[:10]}"
    )
    layout: TableLayout | None = None
    row_counts: Mapping[str, int] = field(default_factory=dict)
    failure: LoadFailedError | None = None

    def laid_out(self) -> _EntityLoad:
        if self.delivery.is_broken:
            return self._failed(InvalidDeliveryError, self.delivery.errors)
        try:
            layout, row_counts = raw_tables.plan_layout(
                self.target, self.delivery.leaves
            )
        except LayoutError as error:
            return self.failed_by(error)
        return replace(self, layout=layout, row_counts=row_counts)

    def written(self) -> _EntityLoad:
        entity = self.target.entity
        delivery = self.delivery
        if not delivery.leaves:
            return self
        try:
            # Pages are ordered oldest first, so only the last pages of a full listing are re-parsed.
            responses_df = self.poll.responses.filter(
                f"response_id >= {delivery.first_response_id}"
            )
            records_df = extract_attempt_records(
                responses_df, entity, delivery.sound_attempt
            )
            dataset = raw_tables.write_records(
                self.target, records_df, self.layout, delivery.high_water, self.load_id
            )
        except Exception as error:
            return self.failed_by(error)
        return replace(self, target=LoadTarget(entity, dataset))

    def failed_by(self, cause: Exception) -> _EntityLoad:
        errors = [*self.delivery.errors, f"{type(cause).__name__}: {cause}"]
        failed_load = self._failed(LoadFailedError, errors)
        failed_load.failure.__cause__ = cause
        return failed_load

    def _failed(
        self, error_type: type[LoadFailedError], errors: Sequence[str]
    ) -> _EntityLoad:
        failure = error_type(
            f"{self.target.entity.name}, poll {self.poll.number}: {errors[-1]}"
        )
        return replace(
            self, delivery=replace(self.delivery, errors=errors), failure=failure
        )


class _LoadOutcome(NamedTuple):
    kept: Sequence[_EntityLoad]
    log_entries: Sequence[LogEntry]
    failure: LoadFailedError | None


def _resolve_outcome(loads: Sequence[_EntityLoad], as_a_whole: bool) -> _LoadOutcome:
    """Determine what to commit and log, in load order, stopping at the first failure."""
    entries = []
    for index, load in enumerate(loads):
        name = load.target.entity.name
        entries += [
            LogEntry(name, FAILED, error=error) for error in load.delivery.errors
        ]
        if load.failure and as_a_whole:
            return _LoadOutcome(
                [], [e for e in entries if e.status == FAILED], load.failure
            )
        if load.failure:
            return _LoadOutcome(loads[:index], entries, load.failure)
        entries.append(LogEntry(name, SUCCESS, load.row_counts[name], load.load_id))
    return _LoadOutcome(loads, entries, None)


def _plan_entity_loads(
    warehouse: Warehouse,
    poll: Poll,
    full_refresh: bool,
    as_a_whole: bool,
    max_attempts: int | None,
    entities: Sequence[Entity],
) -> list[_EntityLoad]:
    def build_target(entity: Entity, overwrite: bool) -> LoadTarget:
        return LoadTarget(
            entity, (empty_dataset if overwrite else stored_dataset)(warehouse, entity)
        )

    targets = [
        build_target(e, full_refresh or e.write_rule is WriteMode.REPLACE)
        for e in entities
    ]
    loads = []
    for target, delivery in zip(targets, inspect_poll(poll, targets, max_attempts)):
        # Without a valid attempt, keep the existing table unless this is an atomic full refresh.
        if delivery.sound_attempt is None and not (full_refresh and as_a_whole):
            target = build_target(target.entity, overwrite=False)
        if not full_refresh and _was_appended(warehouse, target.entity, poll):
            delivery = replace(delivery, leaves=())
        loads.append(_EntityLoad(poll, target, delivery).laid_out())
    return loads


def _was_appended(warehouse: Warehouse, entity: Entity, poll: Poll) -> bool:
    """Return whether this poll or a later one was already appended without a cursor.

    That is the only write mode that is not idempotent: reloading a poll would duplicate rows.
    """
    is_blind_append = entity.write_rule is WriteMode.APPEND and not (
        entity.cursor and entity.incremental
    )
    return is_blind_append and has_loaded(warehouse, [entity], poll.number)
