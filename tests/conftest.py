import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from strata.session import build_session

    extra = {"spark.driver.memory": "4g"}
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=8, extra=extra)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck(data_dir):
    from oracle import duck as connect

    return connect(data_dir)
