"""Watch the landing zone, load each new poll, then rebuild and validate the models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealwright.entities import PIPELINES, LEADS, USERS, Entity
from dealwright.plans.scheduled import RunResult, is_due, run_poll
from dealwright.sinks.catalog import Namespaces
from dealwright.sinks.warehouse import DEFAULT_LEASE, Warehouse
from dealwright.sources.landing import LandingZone
from dealwright.streaming import runner

# The entities that the models read, in load order.
MODEL_ENTITIES = (USERS, PIPELINES, LEADS)


def watch_landing(
    landing: LandingZone,
    warehouse: Warehouse,
    checkpoint: str,
    namespaces: Namespaces = Namespaces(),
    entities: Sequence[Entity] = MODEL_ENTITIES,
    every: str | None = None,
    lease: timedelta = DEFAULT_LEASE,
    on_result: Callable[[RunResult], object] = lambda result: None,
) -> StreamingQuery:
    """Start running the scheduled job for every new poll, passing each result to ``on_result``.

    A micro-batch only signals that new files have arrived. Pending polls are then processed
    sequentially, each from its own directory, because reading the files directly allows partition
    pruning by entity and reading the micro-batch does not.
    """

    def run_new_polls(_: DataFrame) -> None:
        for poll_no in (n for n in landing.poll_numbers() if is_due(warehouse, n)):
            run_id = f"poll_{poll_no}"
            with warehouse.exclusive(run_id, lease):
                if is_due(warehouse, poll_no):
                    on_result(
                        run_poll(
                            warehouse,
                            landing.poll(poll_no),
                            run_id,
                            entities,
                            namespaces,
                        )
                    )

    return runner.start(
        landing.stream().select("poll_no"), run_new_polls, checkpoint, every
    )
