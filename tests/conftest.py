"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from casebook import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    """Folder of one dataset (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="casebook-test-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()
