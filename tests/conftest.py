import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(root: str, name: str) -> str:
    """Path of a data set under the test data folder.

    The odd-rows copy (nulls, repeated rows and keys) sits beside the scale
    folders when available; without it the sf0.01 tables, of the same size and
    schema, stand in.
    """
    path = os.path.join(root, name)
    if name == "odd" and not os.path.isdir(path):
        return os.path.join(root, "sf0.01")
    return path


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    from loanbook.sources.workspace import set_checkpoint_dir_if_unset
    set_checkpoint_dir_if_unset(session, tempfile.mkdtemp(prefix="loanbook-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return data_root()
