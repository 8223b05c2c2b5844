import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_rows import write_edge_case_tables
from tests.rows import append_input_file
from tillhouse import commands
from tillhouse.schemas import INPUT_TABLES
from tillhouse.session import build_session
from tillhouse.sources.folders import Location
from tillhouse.streaming.runner import Mode, Runner


def _data_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from the shop's that observes DST. Neither the offset nor DST should affect results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """Return the input table directory at a scale factor large enough for models and estimates."""
    return str(_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest input tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(_data_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def runner(spark: SparkSession) -> Runner:
    """Return a runner that processes available data with the job's live watermark delay and resumes on each call."""
    return Runner.scratch(spark, Mode.CATCH_UP)


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that runs a named query on the input files in ``tmp_path``, optionally selecting columns."""
    for table_name in INPUT_TABLES:
        append_input_file(tmp_path, table_name)
    return lambda name, *columns: commands.query(
        spark, name=name, data_dir=str(tmp_path)
    ).select(*columns or "*")
