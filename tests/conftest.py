"""Shared fixtures for the SparkSession and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lodemill.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "lodemill-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of sample tables large enough to train models on."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables, extended with invalid and edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(sample_data_dir("sf0.001"), data_dir)
    return str(data_dir)
