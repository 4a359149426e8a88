"""Load a sales CRM's landed API responses, then build, validate and query its models."""

from __future__ import annotations

import argparse
import importlib
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dealwright.entities import ENTITIES, Entity, WriteMode
from dealwright.plans import build, delivery, loading, scheduled
from dealwright.plans.dashboard import Dashboard, StatementRejectedError
from dealwright.plans.export import export, read_parsed_tables
from dealwright.plans.loading import InvalidDeliveryError, LoadFailedError
from dealwright.session import build_session
from dealwright.sinks.catalog import Namespaces
from dealwright.sinks.jdbc import JDBC_CONF_PREFIX, Database, JdbcWriteError
from dealwright.sinks.warehouse import (
    DEFAULT_LEASE,
    DestinationBusyError,
    TableNotFoundError,
    Warehouse,
)
from dealwright.sources.landing import LandingZone, Poll
from dealwright.sources.tables import SCHEMAS
from dealwright.streaming.events import (
    ACTIVITY_WINDOWS,
    MANAGER_SESSIONS,
    append_events,
)
from dealwright.streaming.leads import upsert_changes
from dealwright.streaming.marts import watch_landing
from dealwright.streaming.runner import REFRESH_INTERVAL

logger = logging.getLogger("dealwright")

Command = Callable[[SparkSession, argparse.Namespace], bool]


class UsageError(ValueError):
    """Raised when the CLI arguments refer to something that does not exist."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 0 only if every step succeeded."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return 0 if args.command(spark or build_session(dict(args.conf)), args) else 1
    except (
        JdbcWriteError,
        DestinationBusyError,
        LoadFailedError,
        TableNotFoundError,
        StatementRejectedError,
        UsageError,
    ) as error:
        logger.error("%s", error)
        return 1


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load every new poll, rebuilding and validating the models after each one."""
    results = scheduled.run(
        spark,
        args.landing,
        args.destination,
        args.run_id,
        args.full_refresh,
        namespaces=args.namespaces,
        lease=args.lease,
    )
    for result in results:
        _print_run(result)
    _warn_if_cursor_ignored(Warehouse(spark, args.destination))
    return all(result.succeeded for result in results)


def _load_all(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load all entities, or none if any is invalid, and print row counts per table."""

    def load_poll(warehouse: Warehouse, poll: Poll) -> dict[str, int]:
        row_counts = loading.load_all(
            warehouse, poll, ENTITIES, args.run_id, args.full_refresh
        )
        _warn_if_cursor_ignored(warehouse)
        return row_counts

    return _load_polls(spark, args, ENTITIES, load_poll)


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a single entity: a built-in CRM entity or a new one declared through the options."""
    entity = _entity(args)

    def load_poll(warehouse: Warehouse, poll: Poll) -> dict[str, int]:
        row_count = loading.load_entity(
            warehouse, poll, entity, args.run_id, args.full_refresh
        )
        return {entity.name: row_count}

    return _load_polls(spark, args, [entity], load_poll)


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the models from the stored raw tables and validate them."""
    warehouse = Warehouse(spark, args.destination)
    with warehouse.exclusive(args.run_id, args.lease):
        build.name_raw_tables(warehouse, args.namespaces)
        results = build.build_models(warehouse, args.namespaces)
        if args.events:
            events = read_parsed_tables(warehouse)["crm_events"]
            build.build_event_fact(warehouse, events, args.namespaces)
    _print_models(results)
    return build.all_passed(results)


def _watch(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Watch the landing folder and process new polls, as a streaming version of the run command."""
    landing, warehouse = LandingZone(spark, args.landing), Warehouse(
        spark, args.destination
    )
    checkpoint = f"{warehouse.folder.path}/checkpoints/landing"
    succeeded = True

    def on_result(result: scheduled.RunResult) -> None:
        nonlocal succeeded
        succeeded &= result.succeeded
        _print_run(result)

    settings = args.namespaces, ENTITIES, args.every, args.lease
    watch_landing(
        landing, warehouse, checkpoint, *settings, on_result
    ).awaitTermination()
    return succeeded


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stream deal changes or events from incoming Parquet files and update their aggregates."""
    warehouse = Warehouse(spark, args.destination)
    checkpoint = f"{warehouse.folder.path}/checkpoints/{args.feed}"
    records = spark.readStream.schema(SCHEMAS[args.feed]).parquet(args.inbox)
    if args.feed == "lead_changes":
        query = upsert_changes(records, warehouse, checkpoint, args.every)
    else:
        summaries = [ACTIVITY_WINDOWS, MANAGER_SESSIONS]
        query = append_events(records, warehouse, checkpoint, summaries, args.every)
    query.awaitTermination()
    return True


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a read-only SQL query against the staging views and marts."""
    build.attach(Warehouse(spark, args.destination), args.namespaces)
    return _output_result(Dashboard(spark, args.namespaces).sql(args.statement), args)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Sync tables to the configured database. Defaults to the star schema and marts."""
    database = Database.from_settings(spark)
    if database is None:
        raise UsageError(f"Name the database with --conf {JDBC_CONF_PREFIX}url=...")
    warehouse = Warehouse(spark, args.destination)
    tables = [*args.tables, *(delivery.raw_table_names(warehouse) if args.raw else ())]
    print(*delivery.deliver(warehouse, database, tables), sep="\n")
    return True


def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the loaded records to Parquet for use by the query command."""
    print(*export(Warehouse(spark, args.destination), args.folder), sep="\n")
    return True


def _compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact each table's small loads and list the folders that are no longer used."""
    warehouse = Warehouse(spark, args.destination)
    with warehouse.exclusive(args.run_id, args.lease):
        warehouse.compact()
        build.name_raw_tables(warehouse, args.namespaces)
        print(*warehouse.unused_folders(), sep="\n")
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a function from dealwright.queries against a folder of Parquet exports."""
    module, _, function = args.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"dealwright.queries.{module}"), function
        )
    except (ModuleNotFoundError, AttributeError):
        raise UsageError(f"There is no query {args.name!r}.") from None
    return _output_result(query(spark, args.data), args)


def _load_polls(
    spark: SparkSession,
    args: argparse.Namespace,
    entities: Sequence[Entity],
    load_poll: Callable[[Warehouse, Poll], dict[str, int]],
) -> bool:
    """Load the requested poll or all new polls.

    An invalid poll fails the command but does not prevent later polls from loading.
    """
    landing = LandingZone(spark, args.landing)
    warehouse = Warehouse(spark, args.destination)
    landed_polls = landing.poll_numbers()
    succeeded = True
    if args.poll is not None and args.poll not in landed_polls:
        raise UsageError(f"Poll {args.poll} has not landed in {landing.path}.")
    with warehouse.exclusive(args.run_id, args.lease):
        if args.poll is not None:
            poll_numbers = [args.poll]
        elif args.full_refresh:
            poll_numbers = landed_polls[-1:]
        else:
            poll_numbers = [
                n
                for n in landed_polls
                if not loading.has_loaded(warehouse, entities, n)
            ]
        for poll_no in poll_numbers:
            try:
                row_counts = load_poll(warehouse, landing.poll(poll_no))
            except InvalidDeliveryError as error:
                logger.error("%s", error)
                row_counts, succeeded = {}, False
            build.name_raw_tables(warehouse, args.namespaces)
            for table, row_count in row_counts.items():
                print(f"poll {poll_no}  {table:<48} {row_count:>12,}")
    return succeeded


def _entity(args: argparse.Namespace) -> Entity:
    if args.write_rule:
        record_path = tuple(filter(None, args.record_path.split(".")))
        write_mode = WriteMode(args.write_rule)
        return Entity(
            args.entity, record_path, write_mode, args.key, args.cursor, args.key_type
        )
    for entity in ENTITIES:
        if entity.name == args.entity:
            return entity
    raise UsageError(
        f"{args.entity!r} is new; declare it with --write-rule and --record-path."
    )


def _warn_if_cursor_ignored(warehouse: Warehouse) -> None:
    if scheduled.source_ignores_cursor(warehouse):
        logger.warning(
            "The account's API filter is off, so every poll lists all records again."
        )


def _print_run(result: scheduled.RunResult) -> None:
    print(f"poll {result.poll_no}: {result.stopped_by or 'loaded'}")
    _print_models(result.models)


def _print_models(results: Sequence[build.ModelResult]) -> None:
    for model, status, failed_checks, row_count in results:
        stats = (
            ""
            if row_count is None
            else f"{row_count:>14,} rows, {failed_checks} failed checks"
        )
        print(f"  {model:<22} {status:<8}{stats}")


def _output_result(df: DataFrame, args: argparse.Namespace) -> bool:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return True


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Options shared by multiple commands.
_OPTIONS = {
    "--landing": dict(required=True, help="the folder of landed responses"),
    "--destination": dict(required=True, help="the folder of the stored tables"),
    "--poll": dict(type=int, help="load just this poll"),
    "--full-refresh": dict(
        action="store_true", help="reload from the newest poll alone"
    ),
    "--run-id": dict(help="names the run in the log"),
    "--lease-minutes": dict(
        dest="lease",
        type=lambda minutes: timedelta(minutes=float(minutes)),
        default=DEFAULT_LEASE,
        help="how long other runs stay out if this one dies",
    ),
    "--namespace-suffix": dict(
        dest="namespaces",
        type=Namespaces.ending_in,
        default=Namespaces(),
        help="an ending for raw_data, staging and marts",
    ),
    "--every": dict(default=REFRESH_INTERVAL, help="the interval between batches"),
    "--drain": dict(
        dest="every",
        action="store_const",
        const=None,
        help="stop once nothing is left to do",
    ),
    "--output": dict(help="write the result to this new Parquet folder"),
    "--show": dict(
        type=int, default=50, help="how many rows to print without --output"
    ),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        subparser.set_defaults(
            command=command, run_id=f"manual_{uuid.uuid4().hex[:12]}"
        )
        return subparser

    write_options = (
        "--destination",
        "--run-id",
        "--lease-minutes",
        "--namespace-suffix",
    )
    add_command("run", _run, "--landing", *write_options, "--full-refresh")
    add_command(
        "load-all", _load_all, "--landing", *write_options, "--poll", "--full-refresh"
    )

    load_parser = add_command(
        "load", _load, "--landing", *write_options, "--poll", "--full-refresh"
    )
    load_parser.add_argument("entity")
    entity_group = load_parser.add_argument_group("to declare a new entity")
    entity_group.add_argument(
        "--write-rule", choices=[mode.value for mode in WriteMode]
    )
    entity_group.add_argument(
        "--record-path", default="", help="such as _embedded.notes"
    )
    entity_group.add_argument("--key", default="id")
    entity_group.add_argument(
        "--key-type", default="bigint", choices=["bigint", "string"]
    )
    entity_group.add_argument(
        "--cursor", help="an integer field that rises as records change"
    )

    build_parser = add_command("build", _build, *write_options)
    build_parser.add_argument(
        "--events", action="store_true", help="also rebuild fct_events"
    )

    stream_options = ("--destination", "--every", "--drain")
    add_command(
        "watch",
        _watch,
        "--landing",
        *stream_options,
        "--lease-minutes",
        "--namespace-suffix",
    )

    stream_parser = add_command("stream", _stream, *stream_options)
    stream_parser.add_argument("feed", choices=["lead_changes", "crm_events"])
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder that the files arrive in"
    )

    sql_parser = add_command(
        "sql", _sql, "--destination", "--namespace-suffix", "--output", "--show"
    )
    sql_parser.add_argument("statement")

    deliver_parser = add_command("deliver", _deliver, "--destination")
    deliver_parser.add_argument(
        "tables", nargs="*", help="any models, raw tables or etl_run_log"
    )
    deliver_parser.add_argument(
        "--raw", action="store_true", help="every raw table and the run log"
    )

    add_command("compact", _compact, *write_options)
    add_command("export", _export, "--destination").add_argument(
        "folder", help="where to write"
    )

    query_parser = add_command("query", _query, "--output", "--show")
    query_parser.add_argument(
        "name", help="module and function, such as reports.manager_scorecard"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of Parquet exports"
    )
    return parser
