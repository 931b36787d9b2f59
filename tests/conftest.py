"""Shared fixtures: one local session and the folders of generated test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from visterm.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="visterm-test-ckpt-")
    session = build_session(
        "local[8]",
        app_name="visterm-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="visterm-test-out-")
