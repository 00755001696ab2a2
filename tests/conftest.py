"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set for tests that read those tables.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from clicktrail.session import build_session

TABLES = [
    "stored_events",
    "topic_records",
    "collect_requests",
    "delivery_log",
    "processing_log",
    "daily_user_stats",
]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "8g", "spark.sql.shuffle.partitions": "8"}
    session = build_session("local[*]", "clicktrail-tests", 8, conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clicktrail-test-"))
    yield session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="clicktrail-run-")
