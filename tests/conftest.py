from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tabflow.session import build_session
from tabflow.sources.frames import create_local_dataframe
from tabflow.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace.fresh(spark)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""

    def create_df(schema: str, rows) -> DataFrame:
        return create_local_dataframe(
            spark,
            [row if isinstance(row, (tuple, dict)) else (row,) for row in rows],
            schema,
        )

    return create_df


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scattered(setting: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins so that small inputs execute like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
