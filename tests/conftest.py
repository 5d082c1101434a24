"""Shared fixtures: one local Spark session, table folders, and a DuckDB view set."""

from __future__ import annotations

import tempfile

import pytest

from campusflow.session import local_session
from sqlcheck import data_dir


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=work, app="campusflow-tests")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
