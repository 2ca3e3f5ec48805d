"""Latent semantic analysis of passages using a distributed randomised SVD.

The matrix has one row of TF-IDF weights per corpus or query passage. Only terms that occur in the
queries contribute to cosine similarity with a query, so only those columns are decomposed. Each
task multiplies its own rows, and the size of the partial sums depends only on the queries. See
Halko, Martinsson and Tropp, "Finding Structure with Randomness", SIAM Review 2011.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.passages import (
    BATCH_BYTES,
    BATCH_PASSAGES,
    N_TERMS,
    Passages,
    SparseMatrix,
)
from earshot.llm.texts import rebatch_by_bytes, flat_bytes, to_binary

_OVERSAMPLING = 8
_CELLS_PER_ROW = 1 << 14
_TASKS_PER_SUM = 1 << 10
_PARTIAL_SUM_SCHEMA = "part int, cells binary"


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages in the ``text`` column, and the passage count."""

    def accumulate(totals: np.ndarray, counts: SparseMatrix) -> None:
        np.add.at(totals, counts.columns, np.int64(1))
        totals[-1] += counts.n_rows

    totals = _sum_over_passages(texts, accumulate, (N_TERMS + 1,), np.int64)
    return (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1).astype(np.float32), int(
        totals[-1]
    )


@dataclass(frozen=True)
class TermSpace:
    """The ``idf`` and column index of each term. Out-of-vocabulary terms have index -1."""

    idf: np.ndarray
    columns: np.ndarray
    size: int

    @classmethod
    def of(cls, queries: SparseMatrix, idf: np.ndarray) -> TermSpace:
        """Build a term space from the vocabulary of the queries."""
        vocabulary = np.unique(queries.columns)
        columns = np.full(N_TERMS, -1, np.int32)
        columns[vocabulary] = np.arange(len(vocabulary))
        return cls(idf, columns, len(vocabulary))

    def vectors(self, counts: SparseMatrix) -> SparseMatrix:
        """Return TF-IDF vectors L2-normalised over all terms, then restricted to the vocabulary."""
        weights = np.sqrt(counts.values) * self.idf[counts.columns]
        norms = np.sqrt(np.bincount(counts.rows, weights * weights)).astype(np.float32)
        columns = self.columns[counts.columns]
        in_vocab = np.flatnonzero(columns >= 0)
        rows = counts.rows[in_vocab]
        return SparseMatrix(
            rows, columns[in_vocab], weights[in_vocab] / norms[rows], counts.n_rows
        )

    def gram_times(self, counts: SparseMatrix, block: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ block``, where ``A`` is the TF-IDF matrix for ``counts``."""
        vectors = self.vectors(counts)
        return vectors.transposed(self.size).times(vectors.times(block))


def randomised_svd(
    texts: DataFrame,
    n_passages: int,
    queries: SparseMatrix,
    terms: TermSpace,
    rank: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` right singular vectors, as columns, and their singular values.

    The queries and the corpus get equal total weight so that a large corpus does not dominate.
    Each of the ``passes`` over the corpus is one step of randomly initialised subspace iteration,
    and the last one also gives the Nyström approximation.
    """
    shape = terms.size, min(rank + _OVERSAMPLING, terms.size)
    sketch = terms.gram_times(
        queries, np.random.default_rng(0).standard_normal(shape, np.float32)
    )
    for _ in range(passes):
        block = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)

        def accumulate(
            totals: np.ndarray, counts: SparseMatrix, block: np.ndarray = block
        ) -> None:
            totals += terms.gram_times(counts, block)

        corpus_sketch = _sum_over_passages(texts, accumulate, shape, np.float64) / max(
            n_passages, 1
        )
        sketch = corpus_sketch + terms.gram_times(queries, block) / queries.n_rows

    eigenvalues, eigenvectors = np.linalg.eigh(block.T @ sketch)
    above_tolerance = eigenvalues > 1e-5 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    return vectors[:, :rank], values[:rank]


def _sum_over_passages(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, SparseMatrix], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Accumulate term counts into one array per partition, then sum the arrays chunk by chunk.

    Uses a two-level tree aggregation so that no reducer has to read a chunk from every map task.
    """
    n_cells = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, dtype)
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            passages = Passages.of(batch["text"])
            for start in range(0, len(passages.starts), BATCH_PASSAGES):
                accumulate(
                    totals, passages.term_counts(slice(start, start + BATCH_PASSAGES))
                )
        if totals.any():
            cells = to_binary(
                totals.ravel(), [*range(0, n_cells, _CELLS_PER_ROW), n_cells]
            )
            yield pa.record_batch(
                {"part": np.arange(len(cells), dtype=np.int32), "cells": cells}
            )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                flat_bytes(batch["cells"])[0]
                .view(dtype)
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        cells = to_binary(total, [0, len(total)])
        yield pa.record_batch({"part": batch["part"][:1], "cells": cells})

    partial_sums = texts.select("text").mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
    bucketed = partial_sums.withColumn(
        "team", F.expr(f"spark_partition_id() div {_TASKS_PER_SUM}")
    )
    by_chunk = (
        bucketed.groupBy("part", "team")
        .applyInArrow(sum_chunks, _PARTIAL_SUM_SCHEMA)
        .groupBy("part")
    )
    summed = flat_bytes(
        by_chunk.applyInArrow(sum_chunks, _PARTIAL_SUM_SCHEMA)
        .toArrow()
        .sort_by("part")["cells"]
    )[0]
    return summed.view(dtype).reshape(shape) if len(summed) else np.zeros(shape, dtype)
