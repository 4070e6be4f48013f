import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from revmine.session import build_session

    conf = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8"}
    session = build_session("local[*]", app_name="revmine-tests", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revmine-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="revmine-test-")


def write_tables(spark, folder, **tables):
    """Write small DataFrames as ``<folder>/<name>.parquet`` tables."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
