"""Test that results are unchanged when shuffle output is lost and recomputed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from earshot.llm.census import KeyAggregator
from earshot.llm.hashing import mix64
from earshot.llm.queries import packed_pieces
from tests.helpers import assert_same_table, simulate_executor_loss


def test_packing_is_deterministic_after_executor_loss(cramped, samples):
    result = packed_pieces(cramped, samples / "sf0.001")
    before = result.toArrow()
    simulate_executor_loss(cramped)
    assert_same_table(result.toArrow(), before)


def test_aggregation_with_hot_key_is_correct_after_executor_loss(cramped):
    def sum_by_key(counts, offsets):
        return np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))

    def count_keys(batch):
        return np.unique_counts(mix64(batch["key"].to_numpy().view(np.uint64)))

    def attach_totals(batch, totals):
        key_indices = np.unique_inverse(
            mix64(batch["key"].to_numpy().view(np.uint64))
        ).inverse_indices
        return pa.table({"key": batch["key"], "count": totals[key_indices]})

    input_df = cramped.range(3000).selectExpr(
        "int(id % 7) AS bundle", "id % 3 * (id DIV 9) AS key"
    )
    result = KeyAggregator(np.uint64, np.int64, sum_by_key).take(
        input_df, 5, count_keys, attach_totals, "key long, count long"
    )
    expected = (
        input_df.select("key").join(input_df.groupBy("key").count(), "key").toArrow()
    )
    assert_same_table(result.toArrow(), expected)
    simulate_executor_loss(cramped)
    assert_same_table(result.toArrow(), expected)
