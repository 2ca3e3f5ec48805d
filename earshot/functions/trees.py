"""Random projection trees for approximate top-k search over a block of vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from earshot.functions.top_k import Matches, empty_matches

# More power iterations give tighter leaves; fewer keep the trees in a forest diverse.
_POWER_STEPS = 2
_SCORE_BATCH_SIZE = 1 << 21
_RESCORE_BATCH_SIZE = 1 << 12
_MAX_LEAVES_PER_ROUND = 32
# Sentinels for leaf padding and for no threshold. Approximate scores lie between -1 and 1.
_PADDING, _NO_FLOOR = -4.0, -2.0
# Widening float32 to float64 leaves the low 29 bits free to store the block row index.
_ROW_MASK = (1 << 29) - 1
_APPROX_SCORE_TOLERANCE = 1e-5


class Tree(NamedTuple):
    """Block row indices grouped by leaf, and the size of each leaf."""

    rows: np.ndarray
    sizes: np.ndarray

    def moments(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's centroid and standard deviations, per axis and along the centroid.

        The latter captures differing norms within a leaf, which make all coordinates covary.
        """
        members = block[self.rows]
        centroids = _node_sums(members, self.sizes) / self.sizes[:, None]
        residuals = members - np.repeat(centroids, self.sizes, axis=0)
        radial = _project(
            residuals, np.repeat(_normalize(centroids), self.sizes, axis=0)
        )
        squares = np.column_stack([residuals, radial]) ** 2
        return centroids, np.sqrt(_node_sums(squares, self.sizes) / self.sizes[:, None])


def build_tree(block: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Build a balanced binary tree of the given depth over at least ``2 ** depth`` block rows.

    Each node is split at its median along a random direction, refined towards the direction of
    maximum variance by power iteration. Splitting by position balances leaves even with duplicates.
    """
    points = (block / (np.abs(block).max() or 1.0)).astype(np.float32)
    rows = rng.permutation(len(block))
    sizes = np.array([len(block)])
    for _ in range(depth):
        node = np.repeat(np.arange(len(sizes)), sizes)
        members = points[rows]
        centred = (
            members - (_node_sums(members, sizes) / np.float32(sizes[:, None]))[node]
        )
        normals = rng.standard_normal((len(sizes), block.shape[1]), dtype=np.float32)
        for _ in range(_POWER_STEPS):
            normals = _node_sums(
                centred * _project(centred, normals[node])[:, None], sizes
            )
            normals /= (
                np.abs(normals).max(axis=1, keepdims=True) + np.finfo(np.float32).tiny
            )
        order = np.lexsort((_project(members, normals[node]), node))
        rows = rows[order]
        sizes = np.column_stack([sizes // 2, sizes - sizes // 2]).ravel()
    return Tree(rows, sizes)


class LeafIndex:
    """A search index over the leaves of all of a block's trees, stored in tree order."""

    def __init__(
        self,
        block: np.ndarray,
        trees: Tree,
        centroids: np.ndarray,
        deviations: np.ndarray,
    ) -> None:
        n_trees = len(trees.rows) // len(block)
        self._block = block
        self._scale = np.sqrt(_project(block, block).max()) or 1.0

        # Pad leaves to equal size with a sentinel point whose last coordinate makes it rank last.
        self._points = np.zeros((len(block) + 1, block.shape[1] + 1), np.float32)
        self._points[:-1, :-1], self._points[-1, -1] = block / self._scale, _PADDING
        members = np.full((len(trees.sizes), trees.sizes.max()), len(block), np.int32)
        members[np.arange(members.shape[1]) < trees.sizes[:, None]] = trees.rows
        self._members = members.reshape(n_trees, -1, members.shape[1])
        variances = (deviations[:, :-1] / self._scale) ** 2
        radial_deviations = _normalize(centroids) * deviations[:, -1:] / self._scale
        self._centroids, self._variances, self._stretches = (
            matrix.astype(np.float32).reshape(n_trees, -1, block.shape[1])
            for matrix in (centroids / self._scale, variances, radial_deviations)
        )

    def search(
        self, queries: np.ndarray, floors: np.ndarray, k: int, spreads: float
    ) -> Matches:
        """Return the approximate top ``k`` rows meeting each query's threshold, with exact scores.

        Each query searches only the tree with its best-scoring leaf, so no vector is visited twice.
        Leaves are probed by descending bound (the centroid's score plus ``spreads`` standard
        deviations) until the next bound falls below the query's k-th best score.
        """
        k = min(k, len(self._block))
        norms = np.sqrt(_project(queries, queries))
        norms[norms == 0] = 1.0
        directions = np.column_stack([queries / norms[:, None], np.ones(len(queries))])
        directions = directions.astype(np.float32)
        cutoffs = np.maximum(
            floors / norms / self._scale - _APPROX_SCORE_TOLERANCE, _NO_FLOOR
        )
        tree_scores = [
            (centroids @ directions[:, :-1].T).max(axis=0)
            for centroids in self._centroids
        ]
        best_trees = np.argmax(tree_scores, axis=0)

        top_rows, scores = empty_matches(len(queries), k)
        batch_size = (
            _SCORE_BATCH_SIZE // (k + _MAX_LEAVES_PER_ROUND * self._members.shape[2])
            + 1
        )
        for tree in range(len(self._members)):
            for batch in _batches(np.flatnonzero(best_trees == tree), batch_size):
                keys = self._open(tree, directions[batch], cutoffs[batch], k, spreads)
                for part in _batches(
                    np.arange(len(batch)), _RESCORE_BATCH_SIZE // k + 1
                ):
                    idx = batch[part]
                    width = (keys[part] >= cutoffs[batch[part], None]).sum(1).max()
                    rows = (keys[part, :width].view(np.int64) & _ROW_MASK) ^ _ROW_MASK
                    top_rows[idx, :width], scores[idx, :width] = self._rescored(
                        queries[idx], rows
                    )
        return top_rows, scores

    def _open(
        self,
        tree: int,
        directions: np.ndarray,
        cutoffs: np.ndarray,
        k: int,
        spreads: float,
    ) -> np.ndarray:
        """Probe one tree and return each query's top ``k`` packed score keys, sorted descending."""
        members = self._members[tree]
        queries = directions[:, :-1]
        variances = (
            queries**2 @ self._variances[tree].T
            + (queries @ self._stretches[tree].T) ** 2
        )
        bounds = queries @ self._centroids[tree].T + spreads * np.sqrt(variances)
        order = np.argsort(-bounds, axis=1)

        top_keys = _pack_score_keys(
            np.full((len(cutoffs), k), _PADDING), len(self._block)
        )
        active = np.arange(len(cutoffs))
        n_probed = 0
        width = 2 * k // members.shape[1] + 1
        while n_probed < len(members):
            thresholds = np.maximum(cutoffs, top_keys[:, 0])
            active = active[
                np.maximum(bounds[active, order[active, n_probed]], -1)
                > thresholds[active]
            ]
            if not len(active):
                break
            leaves = order[active, n_probed : n_probed + width]
            approx_scores = self._screen(members, leaves, directions[active])
            if n_probed:
                keys = _keys_above_threshold(
                    approx_scores, thresholds[active], members, leaves
                )
            else:
                keys = _pack_score_keys(approx_scores, members[leaves]).reshape(
                    len(active), -1
                )
            merged = np.hstack([top_keys[active], keys])
            merged.partition(-k, axis=1)
            top_keys[active] = merged[:, -k:]
            n_probed += width
            width = min(n_probed, _MAX_LEAVES_PER_ROUND)
        return np.sort(top_keys, axis=1)[:, ::-1]

    def _screen(
        self, members: np.ndarray, leaves: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Approximately score each query's ``leaves`` with one matrix product per distinct leaf."""
        pairs = np.argsort(leaves, axis=None)
        unique_leaves, starts = np.unique(leaves.ravel()[pairs], return_index=True)
        probes = queries[pairs // leaves.shape[1]]
        ends = [*starts[1:].tolist(), len(pairs)]
        scores = np.empty((len(pairs), members.shape[1]), np.float32)
        for leaf, start, end in zip(unique_leaves.tolist(), starts.tolist(), ends):
            scores[pairs[start:end]] = (
                probes[start:end] @ self._points.take(members[leaf], 0).T
            )
        return scores.reshape(*leaves.shape, -1)

    def _rescored(self, queries: np.ndarray, rows: np.ndarray) -> Matches:
        """Rescore rows exactly. They arrive in approximate order, so few lists need re-sorting."""
        scores = np.einsum(
            "qcd,qd->qc", self._block.take(rows, axis=0, mode="clip"), queries
        )
        scores[rows == len(self._block)] = -np.inf
        left, right = scores[:, :-1], scores[:, 1:]
        unsorted = (
            (left < right) | (left == right) & (rows[:, :-1] > rows[:, 1:])
        ).any(axis=1)
        for query in np.flatnonzero(unsorted):
            order = np.lexsort((rows[query], -scores[query]))
            rows[query], scores[query] = rows[query, order], scores[query, order]
        return rows, scores


def _pack_score_keys(scores: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
    """Pack approximate ``scores`` into float64 sort keys with the row index in the low bits."""
    keys = scores.astype(np.float64)
    keys.view(np.int64)[...] |= rows ^ _ROW_MASK
    return keys


def _keys_above_threshold(
    scores: np.ndarray, thresholds: np.ndarray, members: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Return a padded :func:`_pack_score_keys` matrix of scores above each query's threshold."""
    passed = np.flatnonzero(scores > thresholds.astype(np.float32)[:, None, None])
    pairs = passed // members.shape[1]
    rows = members.ravel()[passed + (leaves.ravel()[pairs] - pairs) * members.shape[1]]
    counts = np.diff(
        np.searchsorted(pairs, np.arange(len(leaves) + 1) * leaves.shape[1])
    )
    keys = np.full((len(leaves), counts.max()), -np.inf)
    keys[np.arange(keys.shape[1]) < counts[:, None]] = _pack_score_keys(
        scores.ravel()[passed], rows
    )
    return keys


def _batches(indices: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    ]


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


def _project(points: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", points, directions)


def _node_sums(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(points, np.cumsum(sizes) - sizes)
