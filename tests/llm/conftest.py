from pathlib import Path

import pytest

from tillhouse.session import configured


@pytest.fixture(scope="session")
def large_tables_dir(tables_dir: str) -> str:
    """Return the input table directory at a scale factor with enough labels for every language."""
    return str(Path(tables_dir).with_name("sf0.1"))


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that test groups span multiple batches, as large groups do."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield
