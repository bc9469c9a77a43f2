"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from staylens.schemas import field_names
from staylens.session import build_session
from staylens.sources.files import Files
from staylens.sources.tables import Tables
from staylens.streaming.workspace import Workspace
from tests.awkward_tables import EdgeCaseTableGenerator, arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "staylens tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tests run many short queries, which are faster with only the C1 JIT compiler enabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so run in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory taking a DDL schema and tuples or dicts. Missing fields are null."""

    def create_df(schema: str, rows):
        columns = field_names(schema)
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        return spark.createDataFrame(arrow_table(schema, records))

    return create_df


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return the path to a sample dataset with enough bookings for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        EdgeCaseTableGenerator(seed=1).all(),
        files=3,
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def work(tmp_path) -> Workspace:
    return Workspace(Files(str(tmp_path / "output")), str(tmp_path / "checkpoints"))
