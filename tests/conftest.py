import os
import tempfile

import pytest

from shaftwatch.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment: TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("shaftwatch-tests", master="local[4]",
                            shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="shaftwatch-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
