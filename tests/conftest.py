import os
from pathlib import Path

import pytest

from tallyhouse.session import get_session, run_concurrently
from tallyhouse.sources.scratch import SCRATCH_DIR_SETTING
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import assert_matches_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries a failed task once."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SCRATCH_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    """Provide a session without auto-broadcast or partition coalescing, in a DST time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house [1]")


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Provide a dataset large enough to evaluate estimates and models."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def largest_dir():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def check_against_sql(spark, scattered, sample_dir, awkward_dir, empty_dir):
    """Provide a check that a job matches its SQL on sample, edge-case and empty tables."""
    sessions = {
        sample_dir: spark,
        awkward_dir: scattered,
        empty_dir: spark.newSession(),
    }

    def check(job, sql):
        def check_dataset(data_dir):
            assert_matches_sql(job(sessions[data_dir], data_dir), sql, data_dir)

        run_concurrently(spark, check_dataset, sessions)

    return check


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
