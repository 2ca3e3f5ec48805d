"""Global row numbers and running totals, without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.vectors import array_literal
from earshot.sources.staging import stage

# monotonically_increasing_id() stores the row's position in its partition in this many low bits.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """A numbered DataFrame with its row count and total weight."""

    rows: DataFrame
    size: int
    weight: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    weight: str | None = None,
) -> NumberedRows:
    """Add ``output_col`` with consecutive zero-based row numbers, ordered by ``order_by``.

    If a ``weight`` column is given, also add its inclusive cumulative sum as ``running_<weight>``.

    The sorted rows are staged so that the range partitions stay stable across task retries. One
    count and one sum per partition are then enough to convert local positions to global ones.
    """
    sorted_df = stage(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.selectExpr(
        "* EXCEPT (_id)",
        f"int(shiftright(_id, {_POSITION_BITS})) AS _range",
        f"_id & {2**_POSITION_BITS - 1} AS _place",
    )
    totals = (
        sorted_df.groupBy("_range")
        .agg(F.count("*"), F.sum(weight or F.lit(1)))
        .collect()
    )
    row_offsets = _cumulative_offsets({index: size for index, size, _ in totals})
    weight_offsets = _cumulative_offsets(
        {index: total or 0 for index, _, total in totals}
    )

    exprs = [f"{array_literal(row_offsets, 'bigint')}[_range] + _place AS {output_col}"]
    if weight:
        local_sum = f"sum({weight}) OVER (PARTITION BY _range ORDER BY _place)"
        offset = f"{array_literal(weight_offsets, 'bigint')}[_range]"
        exprs.append(f"{offset} + {local_sum} AS running_{weight}")
    numbered_df = sorted_df.selectExpr("* EXCEPT (_range, _place)", *exprs)
    return NumberedRows(numbered_df, row_offsets[-1], weight_offsets[-1])


def _cumulative_offsets(partition_totals: dict[int, int]) -> list[int]:
    partitions = range(max(partition_totals, default=0) + 1)
    return list(
        accumulate((partition_totals.get(index, 0) for index in partitions), initial=0)
    )
