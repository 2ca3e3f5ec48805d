"""Input table schemas, path resolution and schema-validated reads."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.frames import union_with_label
from earshot.session import map_concurrently
from earshot.sources.files import scan

DataLocation = str | os.PathLike | Mapping[str, str | os.PathLike]

SPLITS = ("train", "validation", "test")
HELD_OUT_SPLITS = ("validation", "test")
PLAY_TABLES = ("plays_train", "plays_validation", "plays_test")

# Row index column that pandas adds when exporting a plays file.
EXPORT_INDEX_COLUMN = "__index_level_0__"

_PLAY_COLUMNS = {"user_id": "string", "track_id": "string", "count": "bigint"}
_VECTOR_COLUMNS = {"features": "array<float>", "count_features": "array<float>"}
_LINE_COLUMNS = {"line_no": "bigint", "features": "string"}
TABLE_COLUMNS = {
    "plays_train": _PLAY_COLUMNS,
    "plays_validation": _PLAY_COLUMNS,
    "plays_test": _PLAY_COLUMNS,
    "play_feed": {"event_id": "bigint", **_PLAY_COLUMNS, "played_at": "timestamp_ntz"},
    "user_factors": {"id": "bigint", "user_id": "string", **_VECTOR_COLUMNS},
    "track_factors": {"id": "bigint", "track_id": "string", **_VECTOR_COLUMNS},
    "query_lines": _LINE_COLUMNS,
    "corpus_lines": _LINE_COLUMNS,
    "served_lists": {
        "user_id": "string",
        "recommendations": "array<struct<track_id:string,rating:float>>",
    },
    "tuning_runs": {
        "run_id": "bigint",
        "model": "string",
        "rank": "int",
        "reg_param": "double",
        "alpha": "double",
        "mean_ap": "double",
        "precision_at_500": "double",
        "rmse": "double",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def resolve_table_path(data: DataLocation, table: str) -> str:
    """Resolve the path of ``table`` from a base directory or a mapping of table names to paths."""
    if not isinstance(data, Mapping):
        return f"{os.fspath(data).rstrip('/')}/{table}.parquet"
    if table not in data:
        raise ValueError(f"this job reads {table}, but no path was given for it")
    return os.fspath(data[table]).rstrip("/")


def get_declared_schema(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_COLUMNS[table].items())


def read_table(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read the declared columns of ``table``, raising :class:`SchemaError` on a schema mismatch."""
    return read_validated_parquet(
        spark, resolve_table_path(data, table), table
    ).selectExpr(*TABLE_COLUMNS[table])


def read_tables(
    spark: SparkSession, data: DataLocation, *tables: str
) -> list[DataFrame]:
    """Read multiple tables, listing their files and validating their schemas concurrently."""
    return map_concurrently(spark, lambda table: read_table(spark, data, table), tables)


def read_splits(
    spark: SparkSession, data: DataLocation, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read and union the plays from the given splits, adding a ``split`` column."""
    split_dfs = read_tables(spark, data, *(f"plays_{split}" for split in splits))
    return union_with_label("split", dict(zip(splits, split_dfs)))


def read_train_and_held_out(
    spark: SparkSession, data: DataLocation
) -> tuple[DataFrame, DataFrame]:
    """Return the training plays and the union of both held-out splits, labeled by ``split``."""
    train_df, *held_out_dfs = read_tables(spark, data, *PLAY_TABLES)
    return train_df, union_with_label("split", dict(zip(HELD_OUT_SPLITS, held_out_dfs)))


def read_plays_with_lineage(
    spark: SparkSession, data: DataLocation, table: str = "plays_train"
) -> DataFrame:
    """Read plays with row-level lineage columns.

    ``source_row`` is the row index from the original export and is preserved in written samples. It
    is null if the file has no index. ``place`` is a hash of the file name and the row's position in
    that file. It distinguishes exact duplicates and is independent of input partitioning.
    """
    plays_df = read_validated_parquet(spark, resolve_table_path(data, table), table)
    index_columns = [
        name for name in (EXPORT_INDEX_COLUMN, "source_row") if name in plays_df.columns
    ]
    return plays_df.select(
        *_PLAY_COLUMNS,
        F.expr(
            f"bigint({index_columns[0] if index_columns else 'NULL'}) AS source_row"
        ),
        F.expr("xxhash64(_metadata.file_name, _metadata.row_index) AS place"),
    )


def read_validated_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet, raising :class:`SchemaError` if a column of ``table`` is missing or mistyped."""
    # Passing the declared schema to the reader would silently fill missing columns with nulls.
    df = scan(spark, path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in TABLE_COLUMNS[table].items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{path} is not a {table} table: {'; '.join(mismatches)}")
    return df
