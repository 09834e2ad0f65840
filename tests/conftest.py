"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from helioframe.session import build_session

    folder = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session(master="local[4]", shuffle_partitions=8, app="helioframe-tests", checkpoint_dir=folder)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]
