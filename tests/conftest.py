"""Shared fixtures for the Spark session and sample data directories."""

import os

import pytest
from tillsight.session import build_session
from tillsight.sources.tables import ShopTables


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillsight-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample dataset with about 300 customers."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample dataset with about 3,000 customers, enough to evaluate a model."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample dataset with about 30,000 customers, enough for sketches to become approximate."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def small(spark, small_dir) -> ShopTables:
    return ShopTables(spark, small_dir)
