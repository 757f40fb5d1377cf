import os
import tempfile

import pytest

from musterboard.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-tests-"))
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
