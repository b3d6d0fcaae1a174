"""Shared fixtures for the Spark session and test data folders."""

import threading

import pytest

from tallyworks.operators.skew import ROWS_PER_TASK_SETTING
from tallyworks.session import build_session
from tests import awkward_data
from tests.support import data_folder, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyworks-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_tasks(spark):
    """Lower the rows-per-task limit so that small groups trigger skew handling."""
    with settings(spark, {ROWS_PER_TASK_SETTING: 4}):
        yield


@pytest.fixture
def losing_executors(spark):
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss():
        for _ in range(10):
            if stop_event.wait(0.5):
                return
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
