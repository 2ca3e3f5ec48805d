"""Tests comparing executor-side NumPy kernels with naive reference implementations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.functions.arrays import padded_batches, to_matrix
from earshot.functions.least_squares import (
    build_loss_matrices,
    solve_least_squares,
    solve_nonnegative,
)
from earshot.functions.top_k import top_k_matches
from earshot.functions.trees import LeafIndex, build_tree
from tests.helpers import brute_force_top_k, measure_peak_memory

hypothesis_settings = settings(
    deadline=None, max_examples=40, derandomize=True, database=None
)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)


def matches_to_lists(matches):
    return [
        [
            (row, score)
            for row, score in zip(rows.tolist(), scores.tolist())
            if score > -np.inf
        ]
        for rows, scores in zip(*matches)
    ]


@hypothesis_settings
@given(
    rng_strategy,
    st.integers(1, 1500),
    st.integers(1, 600),
    st.integers(1, 6),
    st.booleans(),
)
def test_top_k_matches_agree_with_brute_force(rng, size, k, dims, use_exclusions):
    block = rng.integers(-2, 3, (size, dims)) * 2.0 ** rng.integers(-3, 3, (size, 1))
    queries = np.vstack([rng.integers(-2, 3, (6, dims)), np.zeros(dims)])
    exclusions = [
        rng.permutation(size)[: rng.integers(size + 1) * use_exclusions]
        for _ in queries
    ]
    exclusion_array = (
        pa.array(exclusions, pa.list_(pa.int32())) if use_exclusions else None
    )

    corpus = dict(enumerate(block))
    expected = [
        brute_force_top_k(query, corpus, k, set(excluded))
        for query, excluded in zip(queries, exclusions)
    ]
    assert (
        matches_to_lists(top_k_matches(queries, block, k, exclusion_array)) == expected
    )


@pytest.mark.parametrize("scale", [2.0**-120, 1.0, 2.0**120])
def test_top_k_orders_scores_that_tie_in_float32(scale):
    block = np.column_stack([np.ones(900), np.arange(900) * 2.0**-20]) * scale
    query = np.array([[1.0, 2.0**-20]]) * scale
    assert top_k_matches(query, block, 3)[0].tolist() == [[899, 898, 897]]


def test_top_k_orders_tiny_vectors_despite_large_outlier():
    block = np.vstack([[[1e38]], np.arange(1, 400)[:, None] * 1e-38])
    assert top_k_matches(np.array([[1.0]]), block, 3)[0].tolist() == [[0, 399, 398]]


@hypothesis_settings
@given(rng_strategy)
def test_top_k_keeps_matches_at_or_above_score_threshold(rng):
    block = rng.integers(-4, 5, (700, 4)) / 1
    queries = rng.integers(-4, 5, (5, 4)) / 1
    thresholds = rng.integers(-5, 30, 5) / 1
    pruned = matches_to_lists(top_k_matches(queries, block, 50, floors=thresholds))
    for actual, unpruned, threshold in zip(
        pruned, matches_to_lists(top_k_matches(queries, block, 50)), thresholds
    ):
        expected = [match for match in unpruned if match[1] >= threshold]
        assert actual[: len(expected)] == expected


@hypothesis_settings
@given(rng_strategy, st.integers(1, 5))
def test_nonnegative_solution_is_optimal_over_all_supports(rng, rank):
    factors = rng.normal(size=(4, rank + 1, rank))
    matrices = factors.transpose(0, 2, 1) @ factors + 0.01 * np.eye(rank)
    targets = rng.normal(size=(4, rank))
    for a, b, actual in zip(matrices, targets, solve_nonnegative(matrices, targets)):
        feasible = []
        for support in map(np.array, product([False, True], repeat=rank)):
            x = np.zeros(rank)
            x[support] = np.linalg.solve(a[support][:, support], b[support])
            feasible += [x] * bool((x >= 0).all())
        expected = min(feasible, key=lambda x: x @ a @ x - 2 * b @ x)
        assert actual == pytest.approx(expected, abs=1e-8)


def test_summed_partial_losses_give_ridge_regression_solution():
    rng = np.random.default_rng(1)
    fixed_factors = rng.normal(size=(3, 10, 4))
    counts = rng.normal(size=(3, 10))
    partials = build_loss_matrices(
        fixed_factors, np.ones((3, 10)), counts, (counts**2).sum(axis=1)
    )
    solution = solve_least_squares(
        partials.sum(axis=0, keepdims=True), np.zeros((4, 4)), np.array([2.0]), False
    )

    design = fixed_factors.reshape(30, 4)
    targets = counts.ravel()
    expected = np.linalg.solve(design.T @ design + 2 * np.eye(4), design.T @ targets)
    assert solution.vectors[0] == pytest.approx(expected)
    assert solution.errors[0] == pytest.approx(
        ((design @ expected - targets) ** 2).sum()
    )
    assert solution.penalties[0] == pytest.approx(2 * expected @ expected)


@hypothesis_settings
@given(st.lists(st.integers(0, 40), min_size=1), st.integers(1, 100))
def test_padded_batches_cover_each_index_once(sizes, max_cells):
    batches = padded_batches(np.array(sizes), max_cells)
    seen = np.concatenate([indices[valid_mask] for _, indices, valid_mask in batches])
    assert sorted(seen) == list(range(sum(sizes)))


@pytest.mark.parametrize(
    "odd", [None, [], [1.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
)
def test_to_matrix_rejects_invalid_vectors(odd):
    with pytest.raises(ValueError, match="same length"):
        to_matrix(pa.array([[1.0, 2.0], odd]))


def test_tree_leaves_are_balanced_for_identical_vectors():
    tree = build_tree(np.ones((1001, 3)), 4, np.random.default_rng(0))
    assert sorted(tree.rows) == list(range(1001))
    assert set(tree.sizes) == {62, 63}


@hypothesis_settings
@given(rng_strategy, st.integers(8, 900), st.integers(1, 300))
def test_leaf_search_with_wide_margin_returns_exact_scores(rng, size, k):
    block = rng.integers(-9, 10, (size, 4)) / 1
    queries = np.vstack([rng.integers(-9, 10, (6, 4)), np.zeros(4)])
    tree = build_tree(block, 3, rng)
    leaf_index = LeafIndex(block, tree, *tree.moments(block))
    neighbor_indices, scores = leaf_index.search(
        queries, np.full(7, -np.inf), k, spreads=99
    )
    assert scores.tolist() == top_k_matches(queries, block, k)[1].tolist()
    assert all(len(set(rows)) == min(k, size) for rows in neighbor_indices)


@pytest.mark.parametrize("nonnegative", [False, True])
@pytest.mark.parametrize("rank", [1, 10, 30])
def test_batched_least_squares_is_exact_and_vectorized(rank, nonnegative, monkeypatch):
    rng = np.random.default_rng(rank)
    fallback_counts = []
    original_solve = np.linalg.solve
    fixed_factors = rng.random((500, 15, rank))
    targets = rng.normal(1, size=(500, 15))
    loss_matrices = build_loss_matrices(
        fixed_factors, np.ones((500, 15)), targets, np.zeros(500)
    )
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda a, b: fallback_counts.append(len(a)) or original_solve(a, b),
    )
    x = solve_least_squares(
        loss_matrices, np.zeros((rank, rank)), np.full(500, 0.1), nonnegative
    ).vectors

    gradients = (
        np.einsum("nij,nj->ni", loss_matrices[:, :-1, :-1], x)
        + 0.1 * x
        - loss_matrices[:, -1, :-1]
    )
    assert np.abs(gradients[x != 0]).max() < 1e-9 and gradients.min() > -1e-9
    assert x.min() >= 0 or not nonnegative
    assert sum(fallback_counts) < 250


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_batched_sparse_solutions_are_exact_with_bounded_memory(scale):
    rng, n, rank = np.random.default_rng(3), 500, 30
    track_factors = rng.random((300, rank)) * (rng.random((300, rank)) < 0.3) * scale
    weights = rng.integers(1, 40, (n, 6)) / 1
    targets = (1 + weights) * (np.arange(n) > 0)[:, None]
    loss_matrices = build_loss_matrices(
        track_factors[rng.integers(300, size=(n, 6))], weights, targets, 0.0
    )
    gram = track_factors.T @ track_factors
    reg_params = rng.random(n) * scale**2

    x = solve_least_squares(loss_matrices, gram, reg_params, True).vectors
    a = loss_matrices[:, :-1, :-1] + gram + reg_params[:, None, None] * np.eye(rank)
    gradients = (np.einsum("nij,nj->ni", a, x) - loss_matrices[:, -1, :-1]) / scale
    assert x.min() == 0 and not x[0].any()
    assert np.abs(gradients[x > 0]).max() < 1e-9 and gradients.min() > -1e-8
    assert (
        measure_peak_memory(
            lambda: solve_least_squares(loss_matrices, gram, reg_params, True)
        )
        < 2.5 * loss_matrices.nbytes
    )
