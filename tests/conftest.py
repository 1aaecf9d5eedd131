import os
import tempfile

import pytest

from boundshift.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, checkpoint_dir=tempfile.mkdtemp(prefix="boundshift-test-"), driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
