"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.rows import DataFolder, make_edge_case_rows
from tripstrata.session import build_session
from tripstrata.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_city():
    """Return a data directory with about 5,000 trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def city():
    """Return a data directory with about 50,000 trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_city(tmp_path_factory):
    """Return a data directory in which nearly every row is an edge case and most keys collide."""
    return DataFolder(tmp_path_factory.mktemp("awkward")).deliver(
        **make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_city(tmp_path_factory):
    """Return a data directory with empty tables."""
    return DataFolder(tmp_path_factory.mktemp("empty")).deliver()


@pytest.fixture
def folder(tmp_path):
    """Return a DataFolder for the test to write input files to."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def storage(tmp_path):
    """Return the path of an unused storage directory."""
    return str(tmp_path / "storage")


@pytest.fixture
def store(spark, storage):
    """Return a Store for the tables in the storage directory."""
    return Store(spark, storage)


@pytest.fixture
def only_measured_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
