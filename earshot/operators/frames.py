"""General-purpose DataFrame helpers shared across pipeline steps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.session import map_concurrently


def create_literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python task to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the key of each row's source."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def fill_missing_groups(
    summary: DataFrame, count_cols: Sequence[str], **labels: Sequence[object]
) -> DataFrame:
    """Return a grouped summary with a row for every listed value of its single label column.

    Missing groups get 0 in ``count_cols`` and null in the other columns.
    """
    ((label_col, values),) = labels.items()
    schema = f"{label_col} {dict(summary.dtypes)[label_col]}"
    expected_groups = create_literal_frame(
        summary.sparkSession, [(value,) for value in values], schema
    )
    return expected_groups.join(summary, label_col, "left").fillna(0, list(count_cols))


def top_n_rows(
    df: DataFrame, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, prepending a 1-based ``pos`` column."""
    # Each task emits only its local top rows. At most ``limit`` rows are then numbered in a single
    # partition, where the generated ids are consecutive from 0.
    top_rows = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.selectExpr("int(monotonically_increasing_id() + 1) AS pos", "*")


def row_counts(*dfs: DataFrame) -> list[int]:
    """Count the rows of several DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, lambda df: df.count(), dfs)


def elementwise_sum(
    df: DataFrame, key: str, array_col: str, n_partitions: int
) -> DataFrame:
    """Sum equal-length ``array_col`` arrays element-wise per ``key``, into ``n_partitions``."""
    exploded = df.selectExpr(key, f"posexplode({array_col}) AS (place, number)")
    sums = exploded.groupBy(key, "place").agg(F.expr("sum(number) AS number"))
    ordered_sums = F.expr(
        f"sort_array(collect_list(struct(place, number))).number AS {array_col}"
    )
    return sums.repartition(n_partitions, key).groupBy(key).agg(ordered_sums)
