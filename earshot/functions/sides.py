"""A task's user-track interactions, grouped by user or track, and their least-squares problems."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.functions.least_squares import build_loss_matrices
from earshot.settings import ModelConfig

_BATCH_PAIRS = 1 << 11
_BATCH_CELLS = 800_000


class InteractionMatrix(NamedTuple):
    """A sparse matrix of user-track pairs, stored contiguously by id.

    The first three arrays have one entry per id, and the next three one per pair. ``others`` holds
    row indices into ``partners``, the opposite side's factors, which each training step populates.
    """

    ids: np.ndarray
    sizes: np.ndarray
    squares: np.ndarray
    others: np.ndarray
    n_rows: np.ndarray
    counts: np.ndarray
    partners: np.ndarray = np.empty((0, 0))

    @classmethod
    def without_pairs(cls, ids: np.ndarray, rank: int) -> InteractionMatrix:
        """Create a matrix with the given ids and no pairs."""
        empty, n = np.empty(0, np.uint8), len(ids)
        return cls(
            ids, np.zeros(n, int), np.zeros(n), empty, empty, empty, np.empty((0, rank))
        )

    @classmethod
    def joined(cls, matrices: Sequence[InteractionMatrix]) -> InteractionMatrix:
        """Concatenate matrices, offsetting indices so each still points to its own ``partners``."""
        offsets = accumulate((len(m.partners) for m in matrices), initial=0)
        shifted = (
            m._replace(others=m.others + np.int64(n)) for m, n in zip(matrices, offsets)
        )
        return cls(*map(np.concatenate, zip(*shifted)))

    def grouped(self, ids: np.ndarray, id_indices: np.ndarray) -> InteractionMatrix:
        """Regroup the pairs by ``ids``. ``id_indices`` gives each current id's index in ``ids``."""
        groups = np.repeat(id_indices, self.sizes)
        order = np.argsort(groups, kind="stable")
        per_id = np.bincount(groups, minlength=len(ids)), np.bincount(
            id_indices, self.squares
        )
        per_pair = (
            _downcast_if_lossless(values)[order]
            for values in (self.others, self.n_rows, self.counts)
        )
        return InteractionMatrix(ids, *per_id, *per_pair, self.partners)

    def select(self, id_mask: np.ndarray) -> InteractionMatrix:
        """Return the ids selected by ``id_mask``, with their pairs."""
        pair_mask = np.repeat(id_mask, self.sizes)
        per_id = (values[id_mask] for values in (self.ids, self.sizes, self.squares))
        per_pair = (
            values[pair_mask] for values in (self.others, self.n_rows, self.counts)
        )
        return InteractionMatrix(*per_id, *per_pair, self.partners)

    def trimmed(self) -> InteractionMatrix:
        """Drop the rows of ``partners`` that no pair references."""
        used_rows, others = np.unique(self.others, return_inverse=True)
        return self._replace(
            others=_downcast_if_lossless(others), partners=self.partners[used_rows]
        )

    def problems(
        self, config: ModelConfig
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield batches of consecutive ids, with each id's loss matrix and ridge coefficient.

        Adjacent ids with equal pair counts are vectorized together, so sort ids by size for speed.
        """
        step = _BATCH_CELLS // (config.rank + 1) ** 2 + 1
        end = 0
        for rows in (
            slice(start, start + step) for start in range(0, len(self.ids), step)
        ):
            sizes = self.sizes[rows]
            batch_pairs = slice(end, end := end + sizes.sum())
            others = self.others[batch_pairs]
            counts = self.counts[batch_pairs].astype(float)
            if config.implicit:
                weights = config.alpha * counts
                targets = 1 + weights
                constants = _sums(targets, sizes)
                reg_weights = sizes.astype(float)
            else:
                weights = self.n_rows[batch_pairs].astype(float)
                targets = counts
                constants = self.squares[rows]
                reg_weights = _sums(weights, sizes)

            problems = np.empty((len(sizes), config.rank + 1, config.rank + 1))
            for ids, pairs, shape in _equal_size_batches(sizes):
                fixed_factors = self.partners.take(others[pairs].reshape(shape), axis=0)
                per_pair = weights[pairs].reshape(shape), targets[pairs].reshape(shape)
                build_loss_matrices(
                    fixed_factors, *per_pair, constants[ids], out=problems[ids]
                )
            yield rows, problems, config.reg_param * reg_weights


def sort_ids_by_weight(
    ids: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids by descending total weight, and each input id's index among them."""
    encoded = pa.array(ids).dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes, weights), kind="stable")
    return (
        np.asarray(encoded.dictionary)[order],
        _downcast_if_lossless(np.argsort(order))[codes],
    )


def _equal_size_batches(
    sizes: np.ndarray,
) -> Iterator[tuple[slice, slice, tuple[int, int]]]:
    """Yield ``(id slice, pair slice, (n_ids, size))`` for batches of adjacent, equal-size ids."""
    boundaries = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    end = 0
    for run_start, run_end in pairwise(boundaries):
        size = int(sizes[run_start])
        step = _BATCH_PAIRS // max(size, 1) + 1
        for start in range(run_start, run_end, step):
            n = min(step, run_end - start)
            yield slice(start, start + n), slice(end, end := end + n * size), (n, size)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums, nonempty = np.zeros(len(sizes)), sizes > 0
    sums[nonempty] = np.add.reduceat(
        values, (np.cumsum(sizes, dtype=int) - sizes)[nonempty]
    )
    return sums


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return downcast if (downcast == values).all() else values
