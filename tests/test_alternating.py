"""Tests for ALS shuffle volume and per-task memory usage."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.arrays import unpack_arrays
from earshot.functions.sides import InteractionMatrix
from earshot.operators import alternating
from earshot.operators.alternating import PairBlocks
from earshot.operators.plays import pair_totals
from earshot.session import ceil_div, get_task_slots
from earshot.settings import EXPLICIT_CONFIG, IMPLICIT_CONFIG
from earshot.sources.staging import stage
from tests.helpers import measure_peak_memory, measure_shuffle_bytes, make_vector_df


def make_pair_totals(spark, n_users, n_tracks):
    track_expr = (
        f"bigint(pow(pmod(hash(id), 10000) / 10000, 3) * {n_tracks}) AS track_id"
    )
    plays = spark.range(0, 10 * n_users, 1, 2)
    return stage(
        pair_totals(
            plays.selectExpr("id DIV 10 AS user_id", track_expr, "id % 7 + 1 count")
        )
    )


def start(spark, n_tracks, rank):
    return make_vector_df(
        spark, dict(enumerate(np.random.default_rng(1).random((n_tracks, rank))))
    )


def test_iteration_shuffles_less_than_one_copy_of_user_vectors(spark):
    config = replace(EXPLICIT_CONFIG, iterations=1)
    initial_tracks = start(spark, 50, EXPLICIT_CONFIG.rank)
    partitioned = PairBlocks.deal(
        make_pair_totals(spark, 10_000, 50), at_once=ceil_div(get_task_slots(spark), 2)
    )
    with partitioned.cached() as blocks:
        assert blocks.last_sweep(initial_tracks, config).users.count() == 10_000
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: blocks.last_sweep(initial_tracks, config)
        )
    assert shuffle_bytes < 10_000 * config.rank * 8 / 4


def test_splitting_block_into_bounded_chunks_preserves_result(spark, monkeypatch):
    pairs = make_pair_totals(spark, 300, 400)
    config = replace(IMPLICIT_CONFIG, rank=4, iterations=2)

    def run_fit():
        with PairBlocks.deal(pairs).cached() as blocks:
            factors = blocks.last_sweep(start(spark, 400, 4), config)
            chunks = blocks.slabs.toArrow()["tracks"]
        vectors = np.array(
            [row.vector for factor_df in factors for row in sorted(factor_df.collect())]
        )
        return vectors, max(
            InteractionMatrix(*unpack_arrays(chunk)).sizes.sum() for chunk in chunks
        )

    unchunked_vectors, total_pairs = run_fit()
    monkeypatch.setattr(alternating, "_SLAB_PAIRS", 200)
    monkeypatch.setattr(alternating, "_MOST_BLOCK_VECTORS", 1500)
    chunked_vectors, max_chunk_pairs = run_fit()
    assert total_pairs == pairs.count() and max_chunk_pairs < 400
    assert chunked_vectors == pytest.approx(unchunked_vectors, abs=1e-9)


def test_shuffle_messages_are_built_without_copying_all_block_vectors(spark):
    schema = to_arrow_schema(
        StructType.fromDDL(alternating._STEP_SCHEMA.format("bigint"))
    )
    partials = alternating._PartialProblems(
        alternating._SolverStep("user", IMPLICIT_CONFIG, 16, schema), []
    )
    n = 5000
    vectors = np.random.default_rng(1).random((8, n, IMPLICIT_CONFIG.rank))
    ones = np.ones(n, int)
    for chunk_idx, user_vectors in enumerate(vectors):
        partials.add(
            InteractionMatrix(
                chunk_idx * n + np.arange(n),
                ones,
                ones / 1,
                np.arange(n),
                ones,
                ones,
                user_vectors,
            )
        )

    def iter_matrices():
        for message in partials.parcels(
            0, *np.zeros((2, IMPLICIT_CONFIG.rank, IMPLICIT_CONFIG.rank))
        ):
            yield InteractionMatrix(*unpack_arrays(message["content"][0])[3:])

    assert (
        measure_peak_memory(lambda: sum(len(matrix.ids) for matrix in iter_matrices()))
        < vectors.nbytes * 0.75
    )
    assert sorted(np.concatenate([matrix.ids for matrix in iter_matrices()])) == list(
        range(8 * n)
    )
    for matrix in iter_matrices():
        sent_vectors = matrix.partners.reshape(-1, IMPLICIT_CONFIG.rank)[matrix.others]
        assert (sent_vectors == np.vstack(vectors)[matrix.ids]).all()


def test_final_iteration_writes_each_track_vector_once(spark, monkeypatch):
    blocks = PairBlocks.deal(make_pair_totals(spark, 300, 20))
    staged_row_counts = []

    def stage_and_count(df):
        staged_row_counts.append((staged_df := stage(df)).count())
        return staged_df

    monkeypatch.setattr(alternating, "stage", stage_and_count)
    factors = blocks.last_sweep(
        start(spark, 20, EXPLICIT_CONFIG.rank), replace(EXPLICIT_CONFIG, iterations=1)
    )
    assert staged_row_counts[-1] == factors.tracks.count() == 20
