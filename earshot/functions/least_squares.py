"""Batched least-squares solvers, with one problem per user or track in a block.

A problem is a symmetric matrix ``[[A, b], [b, c]]`` that represents the loss ``xAx - 2bx + c`` of
a vector ``x``. Partial matrices over disjoint subsets of a user's plays sum to the full matrix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WARM_START_PASSES = 6
_FULL_EXCHANGES = 3
_MAX_EXCHANGES = 10_000
_TOLERANCE = 1e-11
# Below this batch size, it is faster to solve each problem individually.
_MIN_VECTORIZED_BATCH = 32


class Solutions(NamedTuple):
    """The optimal vector for each problem, with its loss and regularization penalty."""

    vectors: np.ndarray
    errors: np.ndarray
    penalties: np.ndarray


def build_loss_matrices(
    fixed_factors: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    constants: np.ndarray,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Build the matrices for the losses ``sum(weight * (x.y)^2 - 2 * target * x.y) + constant``.

    ``fixed_factors`` holds the vectors ``y`` to sum over for each problem.
    """
    n, _, rank = fixed_factors.shape
    problems = np.empty((n, rank + 1, rank + 1)) if out is None else out
    weighted = np.einsum("npk,np->npk", fixed_factors, weights)
    np.matmul(fixed_factors.transpose(0, 2, 1), weighted, out=problems[:, :-1, :-1])
    np.matmul(targets[:, None], fixed_factors, out=problems[:, -1:, :-1])
    problems[:, :-1, -1] = problems[:, -1, :-1]
    problems[:, -1, -1] = constants
    return problems


def pack_problems(problems: np.ndarray, ridges: np.ndarray) -> np.ndarray:
    """Pack each problem into one row: its upper triangle followed by its ridge coefficient."""
    upper = np.flatnonzero(np.triu(np.ones(problems.shape[1:])))
    return np.column_stack(
        [problems.reshape(len(problems), -1).take(upper, axis=1), ridges]
    )


def unpack_problems(packed: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Restore the problems and ridge coefficients from the output of :func:`pack_problems`."""
    rows, columns = np.triu_indices(rank + 1)
    indices = np.empty((rank + 1, rank + 1), int)
    indices[rows, columns] = indices[columns, rows] = np.arange(len(rows))
    return packed.take(indices, axis=1), packed[:, -1]


def solve_least_squares(
    problems: np.ndarray, shared_gram: np.ndarray, ridges: np.ndarray, nonnegative: bool
) -> Solutions:
    """Minimize each loss plus the penalty ``ridge * x.x``, with ``shared_gram`` added to ``A``."""
    systems = _LinearSystems(problems, np.pad(shared_gram, (0, 1)), ridges)
    b = problems[:, -1, :-1]
    x = (
        systems.solve_nonnegative()
        if nonnegative
        else systems.solve(np.ones(b.shape, bool))
    )
    penalties = ridges * np.einsum("nk,nk->n", x, x)
    # At the minimum, constrained or not, xAx equals bx, so loss plus penalty reduces to c - bx.
    return Solutions(
        x, problems[:, -1, -1] - np.einsum("nk,nk->n", b, x) - penalties, penalties
    )


def solve_nonnegative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimize each ``xAx - 2bx`` exactly, subject to ``x >= 0``, for positive definite ``A``."""
    problems = np.pad(a, ((0, 0), (0, 1), (0, 1)))
    problems[:, -1, :-1] = problems[:, :-1, -1] = b
    return solve_least_squares(
        problems, np.zeros(a.shape[1:]), np.zeros(len(a)), nonnegative=True
    ).vectors


class _LinearSystems(NamedTuple):
    """A batch of problems, with a ``shared`` matrix and a per-problem ridge added to each ``A``."""

    problems: np.ndarray
    shared: np.ndarray
    ridges: np.ndarray

    def solve_nonnegative(self) -> np.ndarray:
        """Return the exact minimizers subject to ``x >= 0``.

        Uses block principal pivoting (Kim and Park, 2011): guess which coordinates are positive,
        solve for those, and exchange all infeasible ones. Falls back to exchanging one coordinate
        at a time when full exchanges stop making progress.
        """
        with np.errstate(all="ignore"):
            systems, free = self, self._likely_positive()
        n, rank = free.shape
        solutions = np.zeros((n, rank))
        unsolved = np.arange(n)
        min_infeas = np.full(n, rank + 1)
        retries = np.full(n, _FULL_EXCHANGES)
        for _ in range(_MAX_EXCHANGES):
            solutions[unsolved] = x = systems.solve(free)
            infeas = np.where(free, x < 0, systems._falling(x))
            n_infeas = infeas.sum(axis=1)
            if not len(idx := np.flatnonzero(n_infeas)):
                return np.abs(solutions)
            retries = np.where(n_infeas < min_infeas, _FULL_EXCHANGES, retries - 1)[idx]
            min_infeas = np.minimum(min_infeas, n_infeas)[idx]
            unsolved = unsolved[idx]
            infeas = infeas[idx]
            free = free[idx] ^ (
                infeas & ((retries >= 0)[:, None] | (infeas.cumsum(axis=1) == 1))
            )
            systems = _LinearSystems(
                systems.problems[idx], self.shared, systems.ridges[idx]
            )
        raise ArithmeticError(
            "a non-negative least-squares problem is too ill-conditioned"
        )

    def solve(self, free: np.ndarray) -> np.ndarray:
        """Solve ``Ax = b`` for the ``free`` coordinates, fixing the others at zero.

        The LDL factorization covers only the free coordinates, so its cost depends on their count
        rather than the rank. Problems are stacked on the last axis by descending free count, and
        each step is vectorized across them.
        """
        n, rank = free.shape
        if n < _MIN_VECTORIZED_BATCH:
            a = (self.problems + self.shared)[:, :-1, :-1]
            np.einsum("nii->ni", a)[:] += self.ridges[:, None]
            a = np.where(free[:, None] & free[:, :, None], a, np.eye(rank))
            return np.linalg.solve(a, self.problems[:, :-1, -1:] * free[:, :, None])[
                :, :, 0
            ]

        sizes = free.sum(axis=1)
        order = np.argsort(-sizes, kind="stable")
        width = sizes.max()
        # Pad each problem's free coordinates with the index of b, so the last row is always b.
        coordinates = np.full((width + 1, n), rank)
        valid = np.arange(width) < sizes[order, None]
        coordinates[:-1].T[valid] = np.flatnonzero(free[order]) % rank
        starts = order * self.shared.size
        ridges = self.ridges[order]
        batch_sizes = valid.sum(axis=0)

        lower, (inv_d, x) = np.empty((width, width + 1, n)), np.zeros((2, width, n))
        for j, m in enumerate(batch_sizes.tolist()):
            indices = coordinates[j:, :m] + coordinates[j, :m] * (rank + 1)
            column = lower[j, j:, :m]
            np.add(
                self.shared.take(indices),
                self.problems.take(indices + starts[:m]),
                out=column,
            )
            column[0] += ridges[:m]
            column -= np.einsum(
                "kin,kn->in", lower[:j, j:, :m], lower[:j, j, :m] * inv_d[:j, :m]
            )
            np.divide(1, column[0], out=inv_d[j, :m])
        if not np.isfinite(inv_d).all():
            raise np.linalg.LinAlgError("a least-squares problem is singular")
        for j, m in reversed(list(enumerate(batch_sizes.tolist()))):
            solved_terms = np.einsum(
                "in,in->n", lower[j, j + 1 : -1, :m], x[j + 1 :, :m]
            )
            x[j, :m] = (lower[j, -1, :m] - solved_terms) * inv_d[j, :m]

        solutions = np.zeros((n, rank + 1))
        solutions.put(order * (rank + 1) + coordinates[:-1], x)
        return solutions[:, :-1].copy()

    def _falling(self, x: np.ndarray) -> np.ndarray:
        """Flag the coordinates with a negative loss gradient. Only valid where ``x`` is zero."""
        a = self.problems[:, :-1, :-1]
        b = self.problems[:, -1, :-1]
        gradients = (a @ x[:, :, None])[:, :, 0] + x @ self.shared[:-1, :-1] - b
        return gradients < -_TOLERANCE * np.abs(b.T, order="C").max(axis=0)[:, None]

    def _likely_positive(self) -> np.ndarray:
        """Estimate which coordinates are positive using a few passes of coordinate descent.

        A wrong estimate only affects run time, so single precision suffices even if it overflows.
        """
        rows = np.ascontiguousarray(
            self.problems[:, :-1].astype(np.float32).transpose(1, 2, 0)
        )
        rows += self.shared[:-1, :, None].astype(np.float32)
        diagonal = np.einsum("iin->in", rows[:, :-1])
        steps = -1 / (diagonal + self.ridges.astype(np.float32))
        diagonal[:] = 0
        x = np.zeros(rows.shape[1:], np.float32)
        x[-1] = -1
        for _ in range(_WARM_START_PASSES):
            for row, step, x_i in zip(rows, steps, x):
                np.maximum(np.einsum("jn,jn->n", row, x) * step, 0, out=x_i)
        return np.ascontiguousarray(x[:-1].T > 0)
