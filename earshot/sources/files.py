"""Parquet scans, JSON I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def scan(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet from the given paths without glob expansion."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(glob_literal, paths))


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker = resolve_hadoop_path(spark, f"{directory}/{SUCCESS_MARKER}")
    return fs.exists(marker)


def list_complete_tables(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of tables in ``directory`` that have a ``_SUCCESS`` marker."""
    fs, pattern = resolve_hadoop_path(
        spark, f"{glob_literal(directory)}/*/{SUCCESS_MARKER}"
    )
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def get_file_fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return the path, total size and latest mtime of a file or a directory's data files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    qualified_path = status.getPath().toString()
    if status.isFile():
        return qualified_path, status.getLen(), status.getModificationTime()
    # Directory mtimes are unreliable on object stores, so list the files. No contents are read.
    files_df = spark.read.load(
        glob_literal(path), "binaryFile", recursiveFileLookup=True
    )
    return (
        qualified_path,
        *files_df.selectExpr(
            "sum(length)", "unix_millis(max(modificationTime))"
        ).first(),
    )


def write_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small JSON record to ``path``, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(record)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON record, returning None if it is missing or malformed (e.g. a partial write)."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
