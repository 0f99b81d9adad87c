"""Shared fixtures for the Spark session and test directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session
from millrace.streaming.settings import StreamSettings
from millrace.streaming.supervisor import stop_all
from tests.support.tables import EDGE_CASE_ROWS_BY_TABLE, write_data_folder

pytest.register_assert_rewrite("tests.support.oracle")


@pytest.fixture(scope="session")
def session(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Use four threads and retry failed tasks once.
    spark = build_session("millrace tests", "local[4,2]", settings)
    yield spark
    spark.stop()


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    yield session
    stop_all(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(tmp_path: Path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def data(
    session: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added to each table."""
    return write_data_folder(
        tmp_path_factory.mktemp("data"), EDGE_CASE_ROWS_BY_TABLE, data_root / "sf0.001"
    )
