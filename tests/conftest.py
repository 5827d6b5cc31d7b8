"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from statwerk.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="statwerk-tests", shuffle_partitions=4)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="statwerk-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()
