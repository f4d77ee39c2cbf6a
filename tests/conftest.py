"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from priceloom.session import build_session
from priceloom.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset and daylight saving time to expose time zone dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow two attempts per task so that retries can be tested.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_option(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_input_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_input_tables(
        tmp_path_factory.mktemp("empty"), only=["categories"]
    )


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return data_dirs[request.param]
