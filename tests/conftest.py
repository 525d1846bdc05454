import os
import shutil
import tempfile

import pytest

from policyflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="policyflow-tests-")
    session = build_session(
        "local[*]", "policyflow-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": root,
         "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(root, ignore_errors=True)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    d = tempfile.mkdtemp(prefix="policyflow-case-")
    yield d
    shutil.rmtree(d, ignore_errors=True)
