"""Spark session and tokenizer fixtures for the text operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(params=["spark", "cramped"])
def session(request: pytest.FixtureRequest) -> SparkSession:
    """Run the test with the default session, then with broadcasts disabled and every join salted."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the directory containing the tokenizer files."""
    return Path(os.environ["TOKENIZER_DIR"])
