"""Shared fixtures: one local Spark session with its own state folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from reelrank.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="reelrank-test-")
    session = build_session(
        master="local[4]",
        app_name="reelrank-tests",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": ckpt, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="reelrank-run-")
