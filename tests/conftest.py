import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from geoforge.session import RECOMMENDED_CONF


_HERE = os.path.dirname(os.path.abspath(__file__))
# Python workers import the library and test helpers by module name.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(_HERE), _HERE] + ([os.environ["PYTHONPATH"]] if os.environ.get("PYTHONPATH") else [])
)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geoforge-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="geoforge-test-")
