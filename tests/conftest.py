import os
import sys
import tempfile

import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from gpsflow.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, app="gpsflow-tests", checkpoint_dir=tempfile.mkdtemp(prefix="gpsflow-test-ckpt-"))
    s.conf.set("spark.sql.shuffle.partitions", "8")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def read_pandas(folder: str, table: str):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pandas()
