"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from filmscope.session import build_session
from source_tables import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, tempfile.mkdtemp(prefix="filmscope-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="filmscope-case-")
