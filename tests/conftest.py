import os

import pytest

from revstream.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="revstream-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
