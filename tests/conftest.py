"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import samples
from tillcast.session import build_session

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.getbasetemp()
    conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} {FAST_JIT_OPTIONS}",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_data_dir(
        tmp_path_factory.mktemp("empty"), demand_model=samples.make_model_rows()
    )
