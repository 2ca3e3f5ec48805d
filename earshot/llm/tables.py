"""Helpers for reading text corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.files import scan
from earshot.sources.tables import DataLocation, resolve_table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, location: DataLocation, table: str) -> DataFrame:
    """Read all columns of ``table`` from a directory of tables or a name-to-path mapping."""
    return scan(spark, resolve_table_path(location, table))


def default_tokenizer() -> str:
    """Return the default tokenizer path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
