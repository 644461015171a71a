import os
import tempfile

import pytest

from farebox.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="farebox-test-ckpt-")
    session = build_session(
        "farebox-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.driver.memory": "8g",
              "spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
