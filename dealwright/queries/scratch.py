"""Scratch landing zones and destinations for running jobs over an export directory."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dealwright.session import is_local_mode, create_scratch_dir, union_all
from dealwright.sinks.catalog import Namespaces
from dealwright.sinks.jdbc import JDBC_CONF_PREFIX, Database
from dealwright.sinks.warehouse import Warehouse
from dealwright.sources.landing import LandingZone, Poll
from dealwright.sources.tables import read_tables


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "destination"))


def create_landing(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, create_scratch_dir(spark, "landing"))


def create_namespaces() -> Namespaces:
    """Return namespaces with a random suffix to avoid catalog collisions with other jobs."""
    return Namespaces.ending_in(f"_{uuid.uuid4().hex[:12]}")


def database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to in-memory Derby in local mode only."""
    if configured_db := Database.from_settings(spark):
        return configured_db
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_CONF_PREFIX}url to a database that all executors can reach."
        )
    spark.sparkContext.setSystemProperty("derby.stream.error.file", os.devnull)
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "dealwright")


def read_all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(read_tables(spark, data_dir, "api_snapshots", "api_pages"))


def land_polls(responses: DataFrame) -> list[Poll]:
    """Write responses to a landing zone as JSON and return its polls in ascending order."""
    landing = create_landing(responses.sparkSession)
    return [landing.poll(poll_no) for poll_no in landing.land(responses)]


def run_id(poll_no: int) -> str:
    return f"poll_{poll_no}"
