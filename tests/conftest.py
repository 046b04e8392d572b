"""Shared pytest fixtures for the Spark session and test tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from abasto.session import BROADCAST_BYTES, CHECKPOINT_DIR, ROWS_PER_TASK, build_session
from tests.odd_rows import write_edge_case_tables
from tests.support import get_data_dir, session_settings


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry failed tasks once to mimic cluster behaviour.
        "local[*,2]",
        {
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and midnight DST transitions expose unintended conversions.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sf0.001 tables with edge case rows added to each."""
    output_dir = str(tmp_path_factory.mktemp("tables"))
    write_edge_case_tables(get_data_dir("sf0.001"), output_dir)
    return output_dir


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    limits = {
        ROWS_PER_TASK: 5,
        BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default thresholds and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
