import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from orderflow.session import build_session
from orderflow.sources.tables import SCHEMAS
from tests.awkward import build_edge_case_tables
from tests.builders import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # Use different JVM and session time zones, one with DST, to expose results that depend on either.
        "spark.driver.extraJavaOptions": "-Duser.timezone=Asia/Singapore -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("orderflow tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes rows as input tables in a new folder. Unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a function that builds a DataFrame from rows, using the named input table's schema."""
    return lambda table, *rows: spark.createDataFrame(
        make_arrow_table(table, rows), SCHEMAS[table]
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def tiny_hot_groups(monkeypatch) -> None:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling path."""
    monkeypatch.setattr("orderflow.operators.skew.MIN_HOT_ROWS", 0)
