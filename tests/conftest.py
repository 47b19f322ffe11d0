from __future__ import annotations

import os

import pytest

from sensorlane import schemas
from sensorlane.session import create_session
from sensorlane.sources.streams import StreamFolder
from tests import odd_fleet
from tests.support import TINY_GROUP_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in UTC+05:45 to expose any dependence on the session time zone."""
    session = create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd-fleet"), **odd_fleet.generate_tables(seed=7)
    )


@pytest.fixture
def hot_keys(spark):
    """Force small inputs through the hot-key code paths."""
    with settings(spark, TINY_GROUP_SETTINGS):
        yield


@pytest.fixture
def new_stream(spark, tmp_path):
    return lambda name, schema=schemas.MESSAGE: StreamFolder(
        spark, str(tmp_path / name), schema
    )


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")
