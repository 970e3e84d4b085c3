import os
from pathlib import Path

import pytest

from fleetgauge.session import build_session
from tests.awkward import EdgeCaseTables, write_data_dir
from tests.support import lower_limits


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "fleetgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # An unusual UTC offset (+05:45) exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def small_limits(monkeypatch):
    lower_limits(monkeypatch)


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    return EdgeCaseTables(seed=1).all()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_tables) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def session_option(spark):
    """Yield a setter for Spark session options and restore the original values after the test."""
    original_values = {}

    def set_option(key: str, value) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
