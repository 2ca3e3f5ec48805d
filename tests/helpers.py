"""Helpers for reading and comparing results, and reference implementations of job logic."""

from __future__ import annotations

import csv
import json
import tracemalloc
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from math import isclose, isnan, sqrt
from pathlib import Path
from statistics import fmean
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from earshot.operators.frames import create_literal_frame
from earshot.sources.tables import TABLE_COLUMNS, resolve_table_path

# Disable disk spills and join reordering: DuckDB might otherwise build a hash table of all scored pairs.
_DUCKDB_SETTINGS = {
    "temp_directory": "",
    "disabled_optimizers": "build_side_probe_side,join_order",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config=_DUCKDB_SETTINGS) as connection:
        for table in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{resolve_table_path(data_dir, table)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def measure_shuffle_bytes(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the total size of the shuffle files left by ``func`` in a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(str(local_dir)).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    func()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak Python and NumPy memory usage of ``func``, in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def make_vector_df(
    spark: SparkSession, vectors: Mapping[Any, Sequence[float]]
) -> DataFrame:
    """Build a query or corpus DataFrame from a mapping of IDs to vectors."""
    id_type = "string" if isinstance(next(iter(vectors), 0), str) else "bigint"
    rows = [(key, list(map(float, vector))) for key, vector in vectors.items()]
    return create_literal_frame(
        spark, rows, f"id {id_type}, vector array<float>"
    ).coalesce(2)


def read_vector_file(export_dir: str) -> list[list[float]]:
    """Read exported vectors in file order, validating the header of each part file."""
    vectors = []
    for part_file in sorted(Path(export_dir).glob("part-*.csv")):
        header, *lines = csv.reader(part_file.read_text().splitlines())
        assert header == ["features"]
        vectors += [np.float32(json.loads(line)).tolist() for (line,) in lines]
    return vectors


def brute_force_top_k(
    query: Sequence[float],
    corpus: Mapping[Any, Sequence[float]],
    k: int,
    excluded_ids: Collection = (),
) -> list[tuple[Any, float]]:
    """Return the top ``k`` (ID, score) pairs by scoring and sorting the entire corpus."""
    scores = (np.array(list(corpus.values()), float) * query).sum(axis=1).tolist()
    ranked = sorted(zip(corpus, scores), key=lambda match: (-match[1], match[0]))
    return [match for match in ranked if match[0] not in excluded_ids][:k]


def group_tracks_by_user(plays: Iterable[tuple]) -> dict[str, set[str]]:
    """Return the distinct tracks played by each user."""
    tracks_by_user = defaultdict(set)
    for user, track, *_ in plays:
        tracks_by_user[user].add(track)
    return dict(tracks_by_user)


def average_precision(listed: Sequence[str], true: Collection[str]) -> float:
    """Compute the average precision of a ranked list, which must not contain duplicates."""
    hit_positions = [
        position for position, track in enumerate(listed, 1) if track in true
    ]
    return sum(hits / position for hits, position in enumerate(hit_positions, 1)) / len(
        true
    )


def root_mean_square(values: Iterable[float]) -> float:
    """Compute the root mean square of a non-empty iterable."""
    return sqrt(fmean(value * value for value in values))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_sort_key(row: tuple) -> str:
        return repr(sorted(row, key=lambda value: isinstance(value, float)))

    return sorted(zip(*table.to_pydict().values()), key=floats_last_sort_key)


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, abs_tol=1e-12) or (isnan(found) and isnan(wanted))
    return found == wanted
