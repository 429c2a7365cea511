"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from certfleet.operators.skew import ROWS_PER_SLICE_SETTING
from certfleet.session import build_session

# A large UTC offset and daylight saving time expose any dependence on the session time zone.
_TIME_ZONE = "Pacific/Chatham"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": _TIME_ZONE,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session that triggers key salting and range slicing even on tiny inputs."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, "4")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])
