"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from chronofeat.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("chronofeat-tests", cores=8, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
