"""Shared fixtures: one local session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from minery.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="minery-test-ckpt-")
    session = build_session("local[4]", "minery-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g", "spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
