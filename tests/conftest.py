"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest

from tallyworks.session import build_session
from tests import awkward, examples
from tests.support import write_tables

# Thousands of tiny jobs run faster without the optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tallyworks-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session with auto broadcast joins and partition coalescing disabled, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_tables(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def example_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        **examples.RETAIL_DATA,
        **examples.SCHOOL_DATA,
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
