from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopstrata.operators.skew import HOT_KEY_ROWS_SETTING
from shopstrata.session import build_session
from shopstrata.sinks.store import Store
from tests.awkward import write_edge_case_archive
from tests.rows import write_archive
from tests.sessions import with_settings

# On tiny datasets, code generation and plan formatting take longer than query execution.
FAST_STARTUP_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            **FAST_STARTUP_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def compiled_spark(spark: SparkSession) -> SparkSession:
    """Return a session with whole-stage code generation enabled, as in production."""
    return with_settings(spark, {"spark.sql.codegen.wholeStage": "true"})


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that triggers skew handling and shuffle joins on small tables, in a time zone with DST."""
    return with_settings(
        spark,
        {
            HOT_KEY_ROWS_SETTING: "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def archives(
    spark, compiled_spark, strained_spark, data_folder, awkward_folder, empty_folder
):
    """Return the archives that every job is tested against, as (session, folder) pairs keyed by name."""
    return {
        "sample": (compiled_spark, str(data_folder / "sf0.001")),
        "awkward": (strained_spark, awkward_folder),
        "empty": (spark, empty_folder),
    }


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
