import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tokoflow.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="tokoflow-tests-")
    session = build_session(
        master="local[4]",
        app_name="tokoflow-tests",
        shuffle_partitions=8,
        checkpoint_dir=checkpoints,
        extra_conf={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
