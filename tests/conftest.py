"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fieldwork.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="fieldwork-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(autouse=True)
def fresh_output(spark):
    """Each test writes its jobs' outputs into a folder of its own."""
    spark.conf.set("fieldwork.output.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield
