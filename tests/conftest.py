"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import hypothesis
import pytest

from skyledger.session import build_session
from tests.support import invented

# Property tests check correctness, not speed, so disable timing checks that could fail on a busy machine.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_data() -> Path:
    """The folder of the shared data sets. Without it, only the tests that build their own rows run."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the shared data sets.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(shared_data) -> str:
    """The smallest of the shared data sets."""
    return str(shared_data / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write dirty multi-file tables, skewed so that one route and one flight ID account for a third of the rows."""
    return invented.write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **invented.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def degenerate_dir(tmp_path_factory) -> str:
    """Write a few flights whose measures are constant or entirely missing."""
    return invented.write_tables(
        tmp_path_factory.mktemp("degenerate"), **invented.make_degenerate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty version of every input table."""
    return invented.write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in invented.SCHEMAS}
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize over the datasets with enough rows to train a model."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
