"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from starforge.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch_root = tempfile.mkdtemp(prefix="starforge-test-session-")
    conf = {"spark.driver.memory": "8g", "spark.sql.warehouse.dir": f"{scratch_root}/warehouse",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_root}/derby.log"}
    session = build_session("local[4]", shuffle_partitions=8, conf=conf)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-test-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="starforge-test-")
