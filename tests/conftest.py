"""Fixtures shared by all tests."""

import os

import pytest

from shelflists.operators import joins
from shelflists.session import build_session, session_settings
from tests.library import LibraryBuilder, add_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose any use of timezone-aware timestamps.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Disable broadcasts and force salted joins so small tables use the large-table code paths."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def library(spark, tmp_path):
    return LibraryBuilder(spark, tmp_path)


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    builder = LibraryBuilder(spark, tmp_path_factory.mktemp("hostile"))
    add_edge_case_rows(builder, seed=1)
    return builder.write()


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    builder = LibraryBuilder(spark, tmp_path_factory.mktemp("empty"))
    builder.rows.clear()
    return builder.write()
