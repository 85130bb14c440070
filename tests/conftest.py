from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from crashlens import runtime
from crashlens.session import create_session
from tests.awkward import SyntheticDataset
from tests.support import write_data

# Thresholds low enough that a few hundred rows trigger the query plans for large, skewed data.
STRESS_CONFIG = {
    runtime.HOT_KEY_ROWS.name: "20",
    runtime.BROADCAST_ROWS.name: "0",
    runtime.PREFILTER_BYTES.name: "0",
    runtime.PAIRED_GROUP_SIZE.name: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with aggressive salting, no broadcasts and a daylight saving time zone."""
    session = spark.newSession()
    for name, value in STRESS_CONFIG.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def city() -> SyntheticDataset:
    return SyntheticDataset(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(
    city: SyntheticDataset, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_data(tmp_path_factory.mktemp("awkward"), **city.tables())
