import os

import pytest
from pyspark.sql import SparkSession

from tickertone.sources.workspace import Workspace

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="folder below TEST_DATA_DIR for the whole-table tests",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        # Use a time zone with DST, far from UTC, to expose accidental shifts of wall-clock times.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir(pytestconfig):
    return get_data_path(pytestconfig.getoption("--data-set", "sf0.01"))


@pytest.fixture(scope="session")
def small_data_dir():
    return get_data_path("sf0.001")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "output"))
