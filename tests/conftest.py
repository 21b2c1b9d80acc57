"""Shared fixtures: one local Spark session and the test-data folder."""

import os

import pytest

from buyerlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="buyerlens-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"
