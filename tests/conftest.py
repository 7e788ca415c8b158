"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from latentshelf.session import start_session
from tests.helpers import LARGE_TABLE_CONFIG, write_data_folder
from tests.odd_rows import EDGE_CASE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Small tables only need small memory pages, and a single session needs no class loader isolation.
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_TABLE_CONFIG)


def get_test_data_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(tmp_path):
    """Return the path of a fresh output folder."""
    return str(tmp_path / "out")
