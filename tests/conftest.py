"""Shared fixtures for the Spark session and sample tables."""

import os

import pytest
from pyspark.sql import SparkSession

from bookfeed.sinks.run import Run
from tests.helpers import read_tables, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving time to expose accidental localization of naive timestamps.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, sample_folder, tmp_path_factory):
    """Return a data directory containing the sample tables plus synthetic edge-case rows."""
    edge_cases = generate_edge_case_tables(seed=1)
    combined = {
        name: rows + edge_cases[name]
        for name, rows in read_tables(sample_folder).items()
    }
    return write_tables(combined, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def run(spark, tmp_path):
    return Run.start(spark, str(tmp_path / "out"), load="first")
