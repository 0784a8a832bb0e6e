import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from claimloom.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    build_session,
    session_settings,
)
from claimloom.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables, write_tables

# Force small tables onto the large-table code paths: disable broadcasts and treat even tiny groups as skewed.
FORCE_SHUFFLE_SETTINGS = {
    BROADCAST_BYTES: 0,
    ROWS_PER_TASK: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Without this, every streaming query recompiles its generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            session_settings(spark, {key: value})
        )


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "sf0.1"])
def staged_records(
    request: pytest.FixtureRequest, spark: SparkSession, data_root: Path
) -> DataFrame:
    return read_table(spark, str(data_root / request.param), "staged_records")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))
