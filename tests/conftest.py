from __future__ import annotations

import os
import tempfile

import pytest

from ledgerloom.session import warehouse_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd landing tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = warehouse_session(
        master="local[*]",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir(scratch) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=scratch)
