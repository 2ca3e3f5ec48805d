"""Readers for vector text files, where each vector is identified by its line number."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.vectors import is_finite, is_valid_vector, parse_numbers
from earshot.operators.numbering import number_rows
from earshot.sources.files import glob_literal
from earshot.sources.staging import stage
from earshot.sources.tables import DataLocation, read_table, resolve_table_path


class SizedVectors(NamedTuple):
    """A DataFrame of vectors with an upper bound on its row count."""

    vectors: DataFrame
    at_most: int


def read_lines(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read ``line_no`` and ``features`` from a Parquet table or a ``.csv`` export.

    CSV lines are numbered from 0 across part files in file name order, excluding headers.
    This includes blank lines, which Spark's CSV reader would skip.
    """
    path = resolve_table_path(data, table)
    if not path.endswith(".csv"):
        return read_table(spark, data, table)
    lines_df = spark.read.text(glob_literal(path)).select(
        F.regexp_replace("value", r'\A"(.*)"\z', "$1").alias("features"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    return _with_line_numbers(stage(lines_df))


def read_vectors(
    spark: SparkSession, data: DataLocation, table: str, dims: int
) -> DataFrame:
    """Read a vector file and parse it with :func:`parse_valid_vectors`."""
    return parse_valid_vectors(read_lines(spark, data, table), dims)


def read_sized_vectors(
    spark: SparkSession, data: DataLocation, table: str, dims: int
) -> SizedVectors:
    """Like :func:`read_vectors`, but also return the line count, which requires no parsing."""
    lines_df = read_lines(spark, data, table)
    return SizedVectors(parse_valid_vectors(lines_df, dims), lines_df.count())


def decode_lines(lines_df: DataFrame, dims: int) -> DataFrame:
    """Parse each line, adding ``status``, ``dims`` and ``vector`` (null unless valid) columns.

    The status is ``ok`` for exactly ``dims`` finite values, ``wrong_length`` for a finite vector of
    any other length, and ``malformed`` otherwise.
    """
    all_finite = is_finite("vector")
    is_valid = is_valid_vector("vector", dims)
    return _with_parsed_vector(lines_df).withColumns(
        {
            "status": F.when(is_valid, "ok")
            .when(all_finite, "wrong_length")
            .otherwise("malformed"),
            "dims": F.when(all_finite, F.size("vector")),
            "vector": F.when(is_valid, F.col("vector")),
        }
    )


def parse_valid_vectors(lines_df: DataFrame, dims: int) -> DataFrame:
    """Return ``id`` and ``vector`` for lines containing exactly ``dims`` finite values."""
    valid_df = _with_parsed_vector(lines_df).filter(is_valid_vector("vector", dims))
    return valid_df.selectExpr("line_no AS id", "vector")


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign line numbers. Each file split is read in order, so only split sizes are shuffled."""
    split_keys = ["file_path", "file_block_start"]
    has_header = "file_block_start = 0 AND min_by(features = 'features', read_order)"
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        F.expr(f"count(*) - int({has_header}) AS n_lines"),
        F.expr("max(read_order) AS last_read"),
    )
    end_offsets_df = number_rows(
        split_sizes_df, split_keys, "split", weight="n_lines"
    ).rows
    joined_df = lines_df.join(F.broadcast(end_offsets_df), split_keys).selectExpr(
        "*", "last_read - read_order AS later"
    )
    data_lines_df = joined_df.filter("later < n_lines")
    return data_lines_df.selectExpr(
        "running_n_lines - later - 1 AS line_no", "features"
    )


def _with_parsed_vector(lines_df: DataFrame) -> DataFrame:
    # explode() blocks predicate pushdown, which would re-parse the line for each filter condition.
    return lines_df.withColumn("vector", F.explode(F.array(parse_numbers("features"))))
