"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from earshot.session import BLOCK_ROWS, ID_RATINGS, KEY_ROWS, create_local_session
from earshot.sources.outputs import Output
from earshot.sources.tables import TABLE_COLUMNS
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with low per-task limits, so small inputs exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BLOCK_ROWS.setting, 200)
    session.conf.set(KEY_ROWS.setting, 20)
    session.conf.set(ID_RATINGS.setting, 50)
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with learnable user preferences and edge-case rows."""
    return made_up.write_tables(tmp_path_factory.mktemp("messy"), **made_up.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every table."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_COLUMNS, [])
    )


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Output:
    """Return a fresh output location for writing a job's results and reading them back."""
    return Output(spark, str(tmp_path / "output"))
