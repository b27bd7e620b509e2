import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendlake import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.exports import write_export

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving exposes unintended conversions of wall-clock times.
        "spark.sql.session.timeZone": "Europe/Zagreb",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Retain enough stages for the cost tests to inspect an entire job.
        "spark.ui.retainedStages": "3000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the generated dataset of 50,000 loans."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small edge-case dataset of ties, nulls, orphan rows and extreme values."""
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export(tmp_path_factory) -> Callable[..., str]:
    """Return a function that exports tables to a new directory, writing omitted ones as empty."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
