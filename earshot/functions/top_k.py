"""Top-k dot-product search for a batch of queries against a block of vectors.

Results are two matrices with one row per query, sorted by descending score: block row indices and
their float64 scores. Ties are broken by lowest row index. Empty slots have a score of ``-inf``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.functions.arrays import batches_by_size, list_sizes, padded_batches

Matches = tuple[np.ndarray, np.ndarray]

_SCREEN_CELLS = 1 << 21
_RESCORE_CELLS = 1 << 12

# How many of a block's largest-norm vectors are used to set the initial thresholds.
_HEAD_FRACTION = 1 / 8
_MIN_HEAD_ROWS = 256


def empty_matches(n_queries: int, k: int) -> Matches:
    """Create result matrices with every slot empty."""
    return np.zeros((n_queries, k), np.int32), np.full((n_queries, k), -np.inf)


def rank_candidates(
    queries: np.ndarray,
    block: np.ndarray,
    candidates: np.ndarray,
    sizes: np.ndarray,
    k: int,
) -> Matches:
    """Return each query's top ``k`` candidates, given ``sizes[i]`` distinct block rows for query i.

    All dot products use the same summation order, so equal vectors tie exactly at any position.
    """
    top_rows, scores = empty_matches(len(queries), k)
    for batch, indices, valid_mask in padded_batches(sizes, _RESCORE_CELLS):
        rows = np.sort(np.where(valid_mask, candidates[indices], len(block)), axis=1)
        products = np.einsum(
            "qcd,qd->qc", block.take(rows, axis=0, mode="clip"), queries[batch]
        )
        products[~valid_mask] = -np.inf
        order = np.argsort(-products, axis=1, kind="stable")[:, :k]
        top_rows[batch, : order.shape[1]] = np.take_along_axis(rows, order, axis=1)
        scores[batch, : order.shape[1]] = np.take_along_axis(products, order, axis=1)
    return top_rows, scores


def top_k_matches(
    queries: np.ndarray,
    block: np.ndarray,
    k: int,
    excluded: pa.ListArray | None = None,
    floors: np.ndarray | None = None,
) -> Matches:
    """Return the exact top ``k`` block rows for each query, skipping its ``excluded`` rows.

    Rows that score below a query's threshold in ``floors`` may also be omitted.

    A float32 matrix product selects candidates, with a margin for rounding error, and only those
    are rescored exactly. A dot product never exceeds the product of the norms, so once the
    largest-norm vectors have set a threshold, vectors whose norm is too small are pruned.
    """
    if not (k := min(k, len(block))):
        return empty_matches(len(queries), 0)
    prefilter = _CandidateFilter(queries, block, k, excluded, floors)
    n_vectors = len(prefilter.order)
    head_size = min(
        max(2 * k, _MIN_HEAD_ROWS, int(n_vectors * _HEAD_FRACTION)), n_vectors
    )
    for batch in batches_by_size(np.full(len(queries), head_size), _SCREEN_CELLS):
        prefilter.raise_bars(batch, head_size)

    top_rows, scores = empty_matches(len(queries), k)
    scan_widths = prefilter.reach()
    for batch in batches_by_size(scan_widths, _SCREEN_CELLS):
        rows, sizes = prefilter.candidates(batch, scan_widths[batch].max())
        top_rows[batch], scores[batch] = rank_candidates(
            queries[batch], block, rows, sizes, k
        )
    return top_rows, scores


def sure_scores(queries: np.ndarray, block: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each query's k-th best score that holds for any summation order."""
    scores = np.empty(len(queries))
    for batch in batches_by_size(np.full(len(queries), len(block)), _SCREEN_CELLS):
        scores[batch] = _kth_largest_lower_bound(queries[batch] @ block.T, k)
    upper_bounds = np.linalg.norm(queries, axis=1) * np.linalg.norm(block, axis=1).max()
    return scores - 2 * (block.shape[1] + 2) * np.finfo(np.float64).eps * upper_bounds


class _CandidateFilter:
    """Selects candidates by comparing approximate float32 scores to per-query top-k thresholds.

    Queries are normalized to unit length, and the block is scaled so its largest norm is 1. Block
    vectors are stored as columns by descending norm, so each query only scans a prefix of them.
    """

    def __init__(
        self,
        queries: np.ndarray,
        block: np.ndarray,
        k: int,
        excluded: pa.ListArray | None,
        floors: np.ndarray | None,
    ) -> None:
        self.k, self.excluded = k, excluded
        self.error = 2 * (block.shape[1] + 2) * np.finfo(np.float32).eps

        max_excluded = list_sizes(excluded).max() if excluded else 0
        self.order, norms = _sort_by_norm_desc(block, copies=k + max_excluded)
        scale = norms[0] or 1.0
        self.lengths = norms / scale
        self.columns = np.ascontiguousarray(
            block[self.order].T / scale, dtype=np.float32
        )
        self.column_of = np.full(len(block), len(self.order))
        self.column_of[self.order] = np.arange(len(self.order))

        query_norms = np.linalg.norm(queries, axis=1)
        self.blank = query_norms == 0
        query_norms[self.blank] = 1.0
        self.directions = (queries / query_norms[:, None]).astype(np.float32)
        self.bars = np.full(len(queries), -float(len(block) + 1))
        if floors is not None:
            self.bars[~self.blank] = np.clip(floors / query_norms / scale, -2, 2)[
                ~self.blank
            ]

    def raise_bars(self, batch: np.ndarray, width: int) -> np.ndarray:
        """Return a batch's scores on the first ``width`` columns and tighten its thresholds."""
        scores = self.directions[batch] @ self.columns[:, :width]
        # All rows tie for an all-zero query, so rank them by row index.
        scores[self.blank[batch]] = -self.order[:width]
        if self.excluded:
            exclusions = self.excluded.take(batch)
            query = pc.list_parent_indices(exclusions).to_numpy()
            column = self.column_of[exclusions.flatten().to_numpy()]
            scores[query[column < width], column[column < width]] = -np.inf
        self.bars[batch] = np.maximum(
            self.bars[batch], _kth_largest_lower_bound(scores, self.k)
        )
        return scores

    def reach(self) -> np.ndarray:
        """Count the columns whose norm is large enough to meet each query's threshold."""
        return np.searchsorted(
            -self.lengths, self.error - self.bars, side="right"
        ).clip(min=1)

    def candidates(
        self, batch: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block rows that may meet a batch's thresholds, and their count per query."""
        scores = self.raise_bars(batch, width)
        passed = np.flatnonzero(
            scores >= (self.bars[batch, None] - self.error).astype(np.float32)
        )
        query, column = np.divmod(passed.astype(np.int32), np.int32(width))
        return self.order[column], np.bincount(query, minlength=len(batch))


def _sort_by_norm_desc(block: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and norms by descending norm, capping runs of duplicates at ``copies``."""
    norms = np.linalg.norm(block, axis=1)
    order = np.argsort(-norms, kind="stable").astype(np.int32)
    positions = np.arange(len(order))
    is_run_start = np.append(True, np.diff(block[order], axis=0).any(axis=1))
    order = order[positions - np.maximum.accumulate(positions * is_run_start) < copies]
    return order, norms[order]


def _kth_largest_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on the k-th largest value in each row."""
    n_rows, width = scores.shape
    if width < k:
        return np.full(n_rows, -np.inf)
    n_groups = max(4 * k, 128)
    if width >= 2 * n_groups:
        scores = (
            scores[:, : width - width % n_groups]
            .reshape(n_rows, -1, n_groups)
            .max(axis=1)
        )
    return np.partition(scores, -k, axis=1)[:, -k]
