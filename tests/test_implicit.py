"""Tests that the implicit model fits synthetic preferences and its jobs report correct metrics."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from earshot.operators.forest import LEAF_ROWS
from earshot.operators.models import FactorModel
from earshot.operators.plays import usable
from earshot.operators.ranking import RankingEvaluator
from earshot.operators.training import TrainingSet
from earshot.plans import implicit
from earshot.plans.baselines import compare_models
from earshot.settings import IMPLICIT_CONFIG
from earshot.sources.tables import read_tables
from tests.helpers import (
    average_precision,
    brute_force_top_k,
    read_vector_file,
    group_tracks_by_user,
)
from tests.made_up import NUM_GENRES, get_valid_plays

# One latent factor per genre in the synthetic data.
SMALL_CONFIG = replace(IMPLICIT_CONFIG, rank=NUM_GENRES, iterations=4)

TRAIN = get_valid_plays("plays_train")
TRAIN_TRACKS_BY_USER = group_tracks_by_user(TRAIN)
LISTENER_COUNTS = Counter(
    track for tracks in TRAIN_TRACKS_BY_USER.values() for track in tracks
)
TRACKS_BY_POPULARITY = sorted(
    LISTENER_COUNTS, key=lambda track: (-LISTENER_COUNTS[track], track)
)
VALIDATION_USERS = TRAIN_TRACKS_BY_USER.keys() & group_tracks_by_user(
    get_valid_plays("plays_validation")
)


def truth(table, users=TRAIN_TRACKS_BY_USER, tracks=LISTENER_COUNTS):
    plays = get_valid_plays(table)
    return group_tracks_by_user(
        play for play in plays if play[0] in users and play[1] in tracks
    )


def mean_ap(recommend, ground_truth):
    return fmean(
        average_precision(recommend(user), tracks)
        for user, tracks in ground_truth.items()
    )


def expected_sample_size(percent):
    return (
        len(VALIDATION_USERS)
        + (len(TRAIN_TRACKS_BY_USER) - len(VALIDATION_USERS)) * percent // 100
    )


def load_stored_factors(output):
    model = FactorModel.load(output.child("model"))
    return dict(model.users.collect()), dict(model.tracks.collect())


def test_model_run_samples_recommends_evaluates_and_exports(spark, messy, output):
    rows = implicit.implicit_model_run(spark, messy, output_dir=output.folder).collect()
    user_factors, track_factors = load_stored_factors(output)
    assert user_factors.keys() >= VALIDATION_USERS and len(
        user_factors
    ) == expected_sample_size(30)
    assert track_factors.keys() == set().union(
        *(TRAIN_TRACKS_BY_USER[user] for user in user_factors)
    )

    ground_truth = truth("plays_test", user_factors, track_factors)
    assert sorted(row.user_id for row in rows) == sorted(ground_truth)
    for user, recommended, relevant_tracks, precision, user_ap in rows:
        assert relevant_tracks == sorted(ground_truth[user])
        assert recommended == [
            track
            for track, _ in brute_force_top_k(user_factors[user], track_factors, 500)
        ]
        assert precision == len(ground_truth[user]) / 500
        assert user_ap == pytest.approx(
            average_precision(recommended, ground_truth[user])
        )

    report = output.noted("implicit_model_run")
    assert report["mean_ap"] == pytest.approx(
        fmean(row.average_precision for row in rows)
    )
    assert report["mean_ap"] > mean_ap(lambda _: TRACKS_BY_POPULARITY, ground_truth)
    assert sorted(read_vector_file(output.path("all_users.csv"))) == sorted(
        user_factors.values()
    )
    assert sorted(read_vector_file(output.path("test_users.csv"))) == sorted(
        map(user_factors.get, ground_truth)
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_stored_factors_beat_popularity_baseline_on_holdout(
    request, session, messy, output
):
    spark = request.getfixturevalue(session)
    options = {"setting": SMALL_CONFIG, "output_dir": output.folder}
    rows = implicit.implicit_factors(spark, messy, **options).collect()
    user_factors, track_factors = load_stored_factors(output)
    assert FactorModel.load(output.child("model")).setting == SMALL_CONFIG
    assert (user_factors.keys(), track_factors.keys()) == (
        TRAIN_TRACKS_BY_USER.keys(),
        LISTENER_COUNTS.keys(),
    )
    assert len(rows) == len(user_factors) + len(track_factors)
    for kind, label, features in rows:
        assert features == {"user": user_factors, "track": track_factors}[kind][label]
        assert (
            len(features) == SMALL_CONFIG.rank
            and min(features) >= 0
            and np.isfinite(features).all()
        )

    ground_truth = truth("plays_validation")
    model_mean_ap = mean_ap(
        lambda user: [
            track
            for track, _ in brute_force_top_k(user_factors[user], track_factors, 500)
        ],
        ground_truth,
    )
    assert output.noted("implicit_factors")["mean_ap"] == pytest.approx(model_mean_ap)
    assert model_mean_ap > 1.5 * mean_ap(lambda _: TRACKS_BY_POPULARITY, ground_truth)


def test_precision_distinguishes_fitted_from_reversed_ranking(spark, samples):
    train_df, test_df = map(
        usable, read_tables(spark, samples / "sf0.01", "plays_train", "plays_test")
    )
    training = TrainingSet.of(train_df)
    assert training.n_tracks > 4 * 500
    model = training.fit(replace(IMPLICIT_CONFIG, iterations=4), 1)
    evaluator = RankingEvaluator.of(test_df, training)
    negated = model.users.selectExpr("id", "transform(vector, x -> -x) AS vector")
    fitted_metrics = evaluator.measure(model)
    reversed_metrics = evaluator.measure(replace(model, users=negated))
    random_precision = evaluator.truth.count() / evaluator.n_users / training.n_tracks
    assert (
        fitted_metrics["precision_at_500"]
        > 4 * random_precision
        > 4 * reversed_metrics["precision_at_500"]
    )


def test_neighbor_search_has_high_recall_on_multi_leaf_corpus(spark, samples):
    options = {
        "setting": replace(IMPLICIT_CONFIG, iterations=2),
        "user_fraction": 1.0,
        "k": 50,
    }
    result_pdf = implicit.train_then_search(
        spark, samples / "sf0.1", **options
    ).toPandas()
    corpus = result_pdf[result_pdf.in_corpus].set_index("user_idx").features
    assert len(corpus) > 8 * LEAF_ROWS
    scores = np.stack(result_pdf.features[::50]).astype(float) @ np.stack(corpus).T
    neighbor_indices = np.stack(
        result_pdf.neighbors[::50].map(corpus.index.get_indexer)
    )
    neighbor_scores = np.take_along_axis(scores, neighbor_indices, axis=1)
    assert (neighbor_scores >= np.sort(scores)[:, [-50]] - 1e-12).mean() >= 0.8


def test_unplayed_recommendations_beat_unplayed_popularity_baseline(spark, messy):
    rows = implicit.implicit_recommend_unheard(
        spark, messy, setting=SMALL_CONFIG, k=30
    ).collect()
    recommendations = {row.user_id: row.tracks for row in rows}
    assert recommendations.keys() == TRAIN_TRACKS_BY_USER.keys() & group_tracks_by_user(
        get_valid_plays("plays_test")
    )
    for user, tracks, n_tracks in rows:
        unplayed = LISTENER_COUNTS.keys() - TRAIN_TRACKS_BY_USER[user]
        assert set(tracks) <= unplayed
        assert n_tracks == len(set(tracks)) == min(30, len(unplayed))

    ground_truth = truth("plays_test")
    baseline_mean_ap = mean_ap(
        lambda user: [
            track
            for track in TRACKS_BY_POPULARITY
            if track not in TRAIN_TRACKS_BY_USER[user]
        ],
        ground_truth,
    )
    assert mean_ap(recommendations.get, ground_truth) > 3 * baseline_mean_ap


def test_sample_size_curve_trains_on_exact_user_percentages(spark, messy):
    options = {"user_percents": (10, 100), "setting": SMALL_CONFIG}
    sampled_run, full_run = implicit.implicit_sample_size_curve(
        spark, messy, **options
    ).collect()
    ground_truth = truth("plays_validation")
    assert sampled_run[:2] == (10, expected_sample_size(10))
    assert full_run[:3] == (100, len(TRAIN_TRACKS_BY_USER), len(ground_truth))
    assert full_run.precision_at_500 == pytest.approx(
        fmean(map(len, ground_truth.values())) / 500
    )
    assert full_run.mean_ap > mean_ap(lambda _: TRACKS_BY_POPULARITY, ground_truth)


def test_train_then_search_finds_nearest_test_users(spark, messy, output):
    options = {
        "setting": SMALL_CONFIG,
        "user_fraction": 0.8,
        "k": 15,
        "output_dir": output.folder,
    }
    rows = (
        implicit.train_then_search(spark, messy, **options)
        .orderBy("user_idx")
        .collect()
    )
    users = [row.user_id for row in rows]
    rows_per_user = Counter(user for user, _, _ in TRAIN)
    assert len(users) == expected_sample_size(80)
    assert users == sorted(users, key=lambda user: (-rows_per_user[user], user))
    assert [row.user_idx for row in rows] == list(range(len(rows)))

    ground_truth = truth(
        "plays_test", users, set().union(*map(TRAIN_TRACKS_BY_USER.get, users))
    )
    assert {row.user_id for row in rows if row.in_corpus} == ground_truth.keys()
    corpus = {row.user_idx: row.features for row in rows if row.in_corpus}
    for row in rows:
        assert row.neighbors == [
            user_idx for user_idx, _ in brute_force_top_k(row.features, corpus, 15)
        ]
    assert output.noted("train_then_search")["mean_recall"] == 1
    assert output.read("corpus_lines").count() == len(corpus)


def test_models_are_compared_on_the_same_users(spark, messy):
    metrics = {row.model: row for row in compare_models(spark, messy).collect()}
    ground_truth = truth("plays_test")
    assert {row.n_users for row in metrics.values()} == {len(ground_truth)}
    assert metrics["popular"].mean_ap == pytest.approx(
        mean_ap(lambda _: TRACKS_BY_POPULARITY, ground_truth)
    )
    assert metrics["implicit"].mean_ap > max(
        metrics["explicit"].mean_ap, metrics["popular"].mean_ap
    )
