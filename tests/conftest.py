"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from postfeed.operators.links import BROADCAST_BYTES_SETTING
from postfeed.operators.ordered import CHUNK_THRESHOLD_SETTING
from postfeed.session import build_session
from tests.support.forum import generate_forum_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """A session that forces the large-data code paths and uses a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set(CHUNK_THRESHOLD_SETTING, "0")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small synthetic forum dataset in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_forum_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
