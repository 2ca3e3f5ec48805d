"""Test warm-start refits and user fold-in against a dense ALS reference implementation."""

from __future__ import annotations

from dataclasses import replace
from itertools import islice

import numpy as np
import pytest

from earshot.operators.alternating import PairBlocks
from earshot.operators.models import FactorModel
from earshot.plans import refits
from earshot.settings import EXPLICIT_CONFIG, IMPLICIT_CONFIG
from tests.made_up import TABLES, get_valid_plays, get_valid_vectors


def build_count_matrix(plays, users, tracks):
    """Return a dense user-by-track matrix of total play counts."""
    counts = np.zeros((len(users), len(tracks)))
    for user, track, count in plays:
        counts[users.index(user), tracks.index(track)] += count
    return counts


def solve_implicit_vectors(counts, fixed_factors):
    """Solve non-negative factors for each row of ``counts`` by coordinate descent to convergence."""
    confidence = 1 + 10 * counts
    preference = counts > 0
    regularization = 0.1 * preference.sum(axis=1)[:, None, None] * np.eye(20)
    a = (
        np.einsum("nt,ti,tj->nij", confidence, fixed_factors, fixed_factors)
        + regularization
    )
    b = (confidence * preference) @ fixed_factors
    x, prev_x = np.zeros_like(b), np.ones_like(b)
    while np.abs(x - prev_x).max() > 1e-12:
        prev_x = x.copy()
        for i in range(20):
            x[:, i] = np.maximum(
                0, x[:, i] + (b[:, i] - (a[:, i] * x).sum(axis=1)) / a[:, i, i]
            )
    return x


def compute_implicit_errors(counts, user_vectors, track_vectors):
    return (
        (1 + 10 * counts) * ((counts > 0) - user_vectors @ track_vectors.T) ** 2
    ).sum(axis=1)


def compute_implicit_penalties(counts, vectors):
    return 0.1 * (counts > 0).sum(axis=1) * (vectors**2).sum(axis=1)


def build_warm_start(column):
    track_vectors = get_valid_vectors("track", column)
    plays = [
        play for play in get_valid_plays("plays_train") if play[1] in track_vectors
    ]
    users, tracks = (sorted({play[position] for play in plays}) for position in (0, 1))
    return plays, users, tracks, np.array([track_vectors[track] for track in tracks])


def assert_stored_factors(output, users, user_vectors, tracks, track_vectors):
    model = FactorModel.load(output.child("model"))
    cases = [(model.users, users, user_vectors), (model.tracks, tracks, track_vectors)]
    for factors_df, expected_ids, expected_vectors in cases:
        actual_ids, actual_vectors = zip(*sorted(factors_df.collect()))
        assert list(actual_ids) == expected_ids
        assert np.array(actual_vectors) == pytest.approx(expected_vectors, abs=1e-5)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_explicit_refit_matches_per_row_ridge_regression(
    request, session, messy, output
):
    plays, users, tracks, y = build_warm_start("count_features")
    user_idx = np.array([users.index(user) for user, _, _ in plays])
    track_idx = np.array([tracks.index(track) for _, track, _ in plays])
    counts = np.array([count for _, _, count in plays])

    def solve_ridge(indices, fixed_factors):
        for mask in (indices == index for index in range(indices.max() + 1)):
            normal_matrix = fixed_factors[mask].T @ fixed_factors[
                mask
            ] + 0.4 * mask.sum() * np.eye(10)
            yield np.linalg.solve(normal_matrix, fixed_factors[mask].T @ counts[mask])

    expected = []
    for iteration in (1, 2):
        x = np.array(list(solve_ridge(user_idx, y[track_idx])))
        y = np.array(list(solve_ridge(track_idx, x[user_idx])))
        squared_errors = (counts - (x[user_idx] * y[track_idx]).sum(axis=1)) ** 2
        loss = squared_errors.sum() + 0.4 * (
            (x[user_idx] ** 2).sum() + (y[track_idx] ** 2).sum()
        )
        expected.append((iteration, len(plays), loss, squared_errors.mean() ** 0.5))

    options = {
        "setting": replace(EXPLICIT_CONFIG, iterations=2),
        "output_dir": output.folder,
    }
    history_df = refits.explicit_warm_refit(
        request.getfixturevalue(session), messy, **options
    )
    assert np.array(history_df.collect()) == pytest.approx(np.array(expected), rel=1e-9)
    assert_stored_factors(output, users, x, tracks, y)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_interrupted_implicit_refit_resumes_and_matches_dense_reference(
    request, session, messy, output, monkeypatch
):
    plays, users, tracks, y = build_warm_start("features")
    counts = build_count_matrix(plays, users, tracks)
    expected = []
    for iteration in (1, 2, 3):
        x = solve_implicit_vectors(counts, y)
        y = solve_implicit_vectors(counts.T, x)
        penalty = (
            compute_implicit_penalties(counts, x).sum()
            + compute_implicit_penalties(counts.T, y).sum()
        )
        expected.append(
            (
                iteration,
                (counts > 0).sum(),
                compute_implicit_errors(counts, x, y).sum() + penalty,
            )
        )

    original_sweeps = PairBlocks.sweeps
    requested_iterations = []

    def interrupt_after_two_sweeps(blocks, start, setting):
        requested_iterations.append(setting.iterations)
        yield from islice(original_sweeps(blocks, start, setting), 2)
        if setting.iterations > 2:
            raise InterruptedError

    monkeypatch.setattr(refits, "SAVE_EVERY", 2)
    monkeypatch.setattr(PairBlocks, "sweeps", interrupt_after_two_sweeps)
    spark = request.getfixturevalue(session)
    options = {
        "setting": replace(IMPLICIT_CONFIG, iterations=3),
        "output_dir": output.folder,
    }
    with pytest.raises(InterruptedError):
        refits.implicit_warm_refit(spark, messy, **options)
    history_df = refits.implicit_warm_refit(spark, messy, **options)

    assert requested_iterations == [3, 1]
    assert np.array(history_df.collect()) == pytest.approx(np.array(expected), rel=1e-8)
    assert_stored_factors(output, users, x, tracks, y)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_fold_in_solves_new_users_and_preserves_existing_factors(
    request, session, messy, output
):
    track_vectors = get_valid_vectors("track", "features")
    existing_users = {user: index for index, user, *_ in TABLES["user_factors"]}
    events = (
        event[1:4] for event in set(TABLES["play_feed"]) if None not in event[1:4]
    )
    plays = [
        play
        for play in events
        if play[0] not in existing_users and play[1] in track_vectors and play[2] > 0
    ]
    new_users = sorted({user for user, _, _ in plays})
    y = np.array(list(track_vectors.values()))
    counts = build_count_matrix(plays, new_users, list(track_vectors))
    x = solve_implicit_vectors(counts, y)

    spark = request.getfixturevalue(session)
    rows = refits.fold_in_new_users(spark, messy, output_dir=output.folder).collect()
    actual_users, n_tracks, features, losses = map(list, zip(*sorted(rows)))
    assert (actual_users, n_tracks) == (new_users, (counts > 0).sum(axis=1).tolist())
    assert np.array(features) == pytest.approx(x, abs=1e-6)
    assert losses == pytest.approx(
        compute_implicit_errors(counts, x, y) + compute_implicit_penalties(counts, x)
    )

    updated_df = output.read("user_factors")
    added_rows = sorted(
        updated_df.exceptAll(
            spark.read.parquet(f"{messy}/user_factors.parquet")
        ).collect()
    )
    assert updated_df.count() == len(existing_users) + len(new_users)
    next_index = max(existing_users.values()) + 1
    assert added_rows == [
        (next_index + i, user, features[i], None) for i, user in enumerate(new_users)
    ]
