"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from sendledger import build_session
from tests import messy_data, worked_example
from tests.support import get_physical_plan, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test, including intermediate tables."""
    plans, original_write = [], DataFrame.write

    def record_and_write(df):
        plans.append(get_physical_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(DataFrame, "write", property(record_and_write))
    return plans


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("messy"), messy_data.generate_inputs(seed=1)
    )


@pytest.fixture(scope="session")
def example_tables(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), worked_example.INPUTS)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
