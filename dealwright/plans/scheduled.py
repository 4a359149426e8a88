"""The scheduled job: load the next poll, then rebuild and validate the models.

Any scheduler can trigger it, typically every 15 minutes. Progress is checkpointed in the
destination with the data, so restarts and redundant runs are always safe.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from dealwright.entities import ACCOUNT, ENTITIES, Entity
from dealwright.plans.build import (
    ModelResult,
    all_passed,
    build_models,
    name_raw_tables,
)
from dealwright.plans.loading import InvalidDeliveryError, prepare_load
from dealwright.sinks.catalog import Namespaces
from dealwright.sinks.warehouse import DEFAULT_LEASE, Warehouse
from dealwright.sources.landing import LandingZone, Poll

logger = logging.getLogger(__name__)

# The initial attempt plus two retries.
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class RunResult:
    """The outcome of one poll: either its load error or its model build results."""

    poll_no: int
    stopped_by: str | None = None
    models: Sequence[ModelResult] = ()

    @property
    def succeeded(self) -> bool:
        return self.stopped_by is None and all_passed(self.models)


def run(
    spark: SparkSession,
    landing_dir: str,
    destination: str,
    run_id: str,
    full_refresh: bool = False,
    *,
    entities: Sequence[Entity] = ENTITIES,
    namespaces: Namespaces = Namespaces(),
    lease: timedelta = DEFAULT_LEASE,
) -> list[RunResult]:
    """Process the polls that have landed since the last run, oldest first.

    A full refresh instead reloads every entity from the latest poll only, which must be a full
    snapshot. Raises `DestinationBusyError` if another run holds the destination lock.
    """
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, destination)
    with warehouse.exclusive(run_id, lease):
        landed = landing.poll_numbers()
        pending = (
            landed[-1:] if full_refresh else [n for n in landed if is_due(warehouse, n)]
        )
        return [
            run_poll(
                warehouse,
                landing.poll(poll_no),
                run_id,
                entities,
                namespaces,
                full_refresh,
            )
            for poll_no in pending
        ]


def is_due(warehouse: Warehouse, poll_no: int) -> bool:
    """Return whether a poll's load or model build is still pending."""
    return (
        not _is_loaded(warehouse, poll_no)
        or warehouse.progress.get("unbuilt_poll") == poll_no
    )


def run_poll(
    warehouse: Warehouse,
    poll: Poll,
    run_id: str,
    entities: Sequence[Entity],
    namespaces: Namespaces,
    full_refresh: bool = False,
) -> RunResult:
    """Load one poll's entities in order and build the models.

    An entity with no valid attempt stops the run: earlier entities stay loaded, later ones and
    the build are skipped, and the next poll catches up. Any other error is raised and leaves
    the poll pending.
    """
    if full_refresh or not _is_loaded(warehouse, poll.number):
        load = prepare_load(
            warehouse, poll, entities, run_id, full_refresh, max_attempts=MAX_ATTEMPTS
        )
        progress = {}
        if load.failure is None:
            progress = {"loaded_poll": poll.number, "unbuilt_poll": poll.number}
        elif isinstance(load.failure, InvalidDeliveryError):
            progress = {"loaded_poll": poll.number}
        try:
            load.publish(warehouse, **progress)
        except InvalidDeliveryError as error:
            logger.error("Run %s stopped: %s", run_id, error)
            return RunResult(poll.number, stopped_by=str(error))
        finally:
            name_raw_tables(warehouse, namespaces)
    else:
        name_raw_tables(warehouse, namespaces)
    model_results = build_models(warehouse, namespaces, poll.number, unbuilt_poll=None)
    return RunResult(poll.number, models=model_results)


def source_ignores_cursor(warehouse: Warehouse) -> bool:
    """Return whether the loaded account's API filter is off, making every poll a full snapshot."""
    if ACCOUNT.name not in warehouse.datasets:
        return False
    return (
        not warehouse.read(ACCOUNT.name)
        .filter("is_api_filter_enabled IS NOT TRUE")
        .isEmpty()
    )


def _is_loaded(warehouse: Warehouse, poll_no: int) -> bool:
    last_loaded_poll = warehouse.progress.get("loaded_poll")
    return last_loaded_poll is not None and poll_no <= last_loaded_poll
