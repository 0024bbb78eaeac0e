import os
import sys
import tempfile

import pytest
from pyspark import SparkConf

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from enrollflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="enrollflow-tests-")
    set_already = SparkConf().contains("spark.checkpoint.dir")
    checkpoints = {} if set_already else {"spark.checkpoint.dir": f"{scratch}/checkpoints"}
    session = build_session(
        "local[8]",
        app_name="enrollflow-tests",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g", **checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="enrollflow-case-")
