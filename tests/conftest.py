import os
from pathlib import Path

import pytest

from dealwright.queries.scratch import create_namespaces
from dealwright.session import build_session
from dealwright.sinks.warehouse import Warehouse
from tests.fetcher import FakeFetcher

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a non-UTC zone so that tests fail if a result depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # The tests run thousands of tiny jobs, where startup overhead exceeds execution time.
    "spark.driver.defaultJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
        " -XX:MetaspaceSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.compress": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "destination"))


@pytest.fixture
def fetcher(spark, tmp_path):
    return FakeFetcher(spark, tmp_path / "landing")


@pytest.fixture
def namespaces():
    return create_namespaces()


@pytest.fixture
def unshrunk(spark):
    """A session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def derby_url(spark, tmp_path_factory):
    """The JDBC URL of an embedded in-memory Derby database, which opens no port."""
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    spark.sparkContext.setSystemProperty("derby.stream.error.file", str(log_file))
    return "jdbc:derby:memory:tests;create=true"
