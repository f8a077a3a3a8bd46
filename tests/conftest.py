import os
import tempfile

import pytest

from barforge.session import local_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="barforge-test-")
    s = local_session(cores=4, shuffle_partitions=4, **{"spark.checkpoint.dir": root})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch(spark):
    return tempfile.mkdtemp(prefix="case-", dir=spark.sparkContext.getConf().get("spark.checkpoint.dir"))
