import os
import tempfile

import pytest

from unioncat.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", partitions=4, app="unioncat-tests")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        d = tempfile.mkdtemp(prefix="unioncat-ck-", dir="/tmp")
        s.sparkContext.setCheckpointDir(d)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.fail("TEST_DATA_DIR must name the folder that holds the scale-factor folders")
    return d


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="unioncat-test-", dir="/tmp")
