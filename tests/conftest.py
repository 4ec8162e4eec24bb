import os
import tempfile

import pytest

from gaugewise.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gaugewise-test-")
    session = local_session(cores="4", shuffle_partitions=8, memory="6g",
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    return path
