"""Partition a corpus into blocks of similar vectors, with an upper bound on each block's scores.

Vectors are sorted by norm bucket, largest first, and within a bucket by their cell in a PCA tree
over the normalized vectors. The tree is built level by level from aggregates over all vectors. A
vector's cell is the leaf with the nearest mean, which regroups clusters split by a hyperplane.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import rows_to_lists, to_matrix
from earshot.functions.vectors import norm
from earshot.operators.frames import elementwise_sum
from earshot.operators.numbering import number_rows
from earshot.session import BLOCK_ROWS, ceil_div
from earshot.sources.staging import stage, staging_scope

# Limit the data collected and sent to tasks: one bounding ball per norm bucket (band) and cell,
# plus one per region.
_NUM_BANDS = 32
_MAX_LEVELS = 10
_MAX_REGIONS = 1 << 12

_BANDS_PER_DOUBLING = 4
_CELLS_PER_BLOCK = 4
_SKETCH_COLUMNS = 8
_LOWEST_IDS = 1 << 10
# Allows for floating-point error in the score bounds.
_BOUND_TOLERANCE = 1e-9


class BlockSummary(NamedTuple):
    """Block statistics used to rank and prune blocks during a search.

    A region is ``region_blocks`` consecutive blocks. Each of its cells has a bounding ball around
    its normalized vectors. A row of ``balls`` holds the region, the maximum norm, the maximum and
    RMS distance from the centroid, and then the centroid. Block 0 also holds all ids up to
    ``low_id``, which win the tie-break for an all-zero query.
    """

    n_blocks: int
    region_blocks: int = 1
    low_id: object = None
    balls: Sequence[Sequence[float]] = ()

    def bounds(self, spreads: float | None) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes an upper bound on each query's score in each region.

        If ``spreads`` is set, the bound is capped that many standard deviations above a ball's mean.
        """
        regions, max_norms, radii, rms_distances, *centres = np.array(self.balls).T
        if spreads is not None:
            radii = np.minimum(radii, spreads * rms_distances / len(centres) ** 0.5)
        starts = np.flatnonzero(np.diff(regions, prepend=-1))
        return partial(
            _compute_region_bounds, starts, max_norms, radii, np.column_stack(centres)
        )


def partition_into_blocks(
    corpus: DataFrame, n_rows: int
) -> tuple[DataFrame, BlockSummary]:
    """Return ``block``, ``id`` and ``vector`` for a corpus of at most ``n_rows``, and a summary."""
    block_rows = BLOCK_ROWS.of(corpus.sparkSession)
    if n_rows <= block_rows:
        return corpus.selectExpr("0 AS block", "id", "vector"), BlockSummary(n_blocks=1)

    with staging_scope() as scope:
        with_norms = stage(
            corpus.select("id", "vector", norm("vector").alias("length"))
        )
        n_rows, max_norm = with_norms.selectExpr("count(*)", "max(length)").first()
        if n_rows <= block_rows:
            return partition_into_blocks(corpus, n_rows)
        n_blocks = ceil_div(n_rows, block_rows)
        depth = min((_CELLS_PER_BLOCK * n_blocks - 1).bit_length(), _MAX_LEVELS)
        means = _compute_leaf_means(with_norms.select("vector"), depth)
        lowest_ids = (
            with_norms.select("id")
            .orderBy("id")
            .limit(min(_LOWEST_IDS, block_rows // 2))
        )
        (low_id,) = lowest_ids.agg(F.max("id")).first()

        @F.arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            chunks = np.array_split(_directions(vectors), ceil_div(len(means), 64))
            similarities = (
                chunk @ means.T - (means**2).sum(axis=1) / 2 for chunk in chunks
            )
            return pa.array(
                np.concatenate([sim.argmax(axis=1) for sim in similarities]), pa.int32()
            )

        log_norm_ratio = F.log2(F.try_divide(F.lit(max_norm), "length"))
        norm_bucket = F.least(
            F.round(_BANDS_PER_DOUBLING * log_norm_ratio), F.lit(_NUM_BANDS - 1)
        )
        with_cells = stage(with_norms.withColumn("cell", assign_cell("vector")))
        numbered = number_rows(
            with_cells, [F.col("id") > low_id, norm_bucket, "cell", "id"], "place"
        ).rows
        rows = scope.keep(
            stage(numbered.selectExpr(f"int(place DIV {block_rows}) AS block", "*"))
        )

    region_blocks = ceil_div(n_blocks, _MAX_REGIONS)
    ball_id_sql = f"shiftleft(block DIV {region_blocks}, {_MAX_LEVELS}) + cell AS ball"
    balls = _compute_bounding_balls(rows.selectExpr(ball_id_sql, "vector", "length"))
    return rows.select("block", "id", "vector"), BlockSummary(
        n_blocks, region_blocks, low_id, balls
    )


def _compute_leaf_means(vectors: DataFrame, depth: int) -> np.ndarray:
    """Split each node at its mean on its first principal component and return the leaf means."""
    dims = len(vectors.first()[0])
    sketch = np.random.default_rng(0).standard_normal((dims, _SKETCH_COLUMNS))
    levels: list[np.ndarray] = []
    for level in range(depth + 1):
        nodes, sums = _summed(
            vectors, partial(_compute_node_moments, [*levels], sketch)
        )
        moments = sums.reshape(len(nodes), dims + 1, -1) / sums[:, -1:, None]
        means = moments[:, :-1, -1]
        sketched_means = moments[:, -1, :-1]
        covariances = moments[:, :-1, :-1] - means[:, :, None] * sketched_means[:, None]
        # Round so that the hyperplanes do not depend on the order in which task results are summed.
        normals = np.linalg.svd(covariances.round(9), full_matrices=False).U[:, :, 0]
        levels.append(np.zeros((2**level, dims + 1)))
        levels[-1][nodes] = np.column_stack(
            [normals, (normals * means).sum(axis=1).round(9)]
        )
    return means.round(9)


def _compute_node_moments(
    levels: list[np.ndarray], sketch: np.ndarray, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    unit_vectors = _directions(batch["vector"])
    ones = np.ones(len(batch))
    left = np.column_stack([unit_vectors, ones])
    right = np.column_stack([unit_vectors @ sketch, ones])
    for node, indices in _group_indices_by_key(_assign_nodes(levels, unit_vectors)):
        yield node, (left[indices].T @ right[indices]).ravel()


def _compute_bounding_balls(df: DataFrame) -> list[list[float]]:
    def sum_by_ball(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        unit_vectors = _directions(batch["vector"])
        for ball_id, indices in _group_indices_by_key(batch["ball"].to_numpy()):
            yield ball_id, np.append(unit_vectors[indices].sum(axis=0), len(indices))

    ball_ids, sums = _summed(df, sum_by_ball)
    centres = (sums[:, :-1] / sums[:, -1:]).round(9)

    @F.arrow_udf("double")
    def distance_to_centre(balls: pa.Array, vectors: pa.Array) -> pa.Array:
        offsets = (
            _directions(vectors) - centres[np.searchsorted(ball_ids, balls.to_numpy())]
        )
        return pa.array(np.linalg.norm(offsets, axis=1))

    ball_stats = (
        df.withColumn("distance", distance_to_centre("ball", "vector"))
        .groupBy("ball")
        .agg(
            F.max("length"),
            F.max("distance"),
            F.expr("round(sqrt(avg(distance * distance)), 9)"),
        )
    )
    stats_matrix = np.array(sorted(ball_stats.collect()))[:, 1:]
    return np.column_stack([ball_ids >> _MAX_LEVELS, stats_matrix, centres]).tolist()


def _summed(
    df: DataFrame,
    aggregate_fn: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the per-batch arrays from ``aggregate_fn`` by key and return the sorted keys and sums."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, arrays = map(np.array, zip(*aggregate_fn(batch)))
            yield pa.record_batch({"key": keys, "sums": rows_to_lists(arrays)})

    partial_sums = df.mapInArrow(aggregate_batches, "key bigint, sums array<double>")
    totals = elementwise_sum(partial_sums, "key", "sums", 1).toArrow().sort_by("key")
    return totals["key"].to_numpy(), to_matrix(totals["sums"])


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def _directions(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def _assign_nodes(levels: list[np.ndarray], unit_vectors: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(unit_vectors), np.int32)
    for level in levels:
        nodes = 2 * nodes + (
            np.einsum("nd,nd->n", unit_vectors, level[nodes, :-1]) > level[nodes, -1]
        )
    return nodes


def _compute_region_bounds(
    starts: np.ndarray,
    longest: np.ndarray,
    radii: np.ndarray,
    centres: np.ndarray,
    queries: np.ndarray,
) -> np.ndarray:
    # Unlike matmul, einsum gives identical results for a query regardless of its batch.
    norms = np.sqrt(np.einsum("qd,qd->q", queries, queries))[:, None]
    unit_bounds = np.minimum(
        np.einsum("qd,bd->qb", queries, centres) + radii * norms, norms
    )
    return np.maximum.reduceat(
        longest * np.maximum(unit_bounds + _BOUND_TOLERANCE * norms, 0), starts, axis=1
    )
