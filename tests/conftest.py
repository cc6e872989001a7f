import os

import pytest

from shelfwise.session import get_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 warehouse copies."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(master="local[4]", app_name="shelfwise-tests",
                          conf={"spark.sql.shuffle.partitions": "8",
                                "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        ckpt = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(ckpt)
        session.conf.set("spark.checkpoint.dir", ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
