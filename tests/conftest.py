"""Shared fixtures for the Spark session and the input table directories."""

import os

import pytest

from claimgraph.session import build_session
from claimgraph.sources.tables import SCHEMAS
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so favour fast JIT compilation over optimised code.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    previous_settings = []

    def apply_overrides(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            previous_settings.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))
