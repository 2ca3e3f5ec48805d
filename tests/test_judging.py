"""Tests that model evaluation gives correct metrics without shuffling recommendation lists."""

from __future__ import annotations

import numpy as np
import pytest

from earshot.operators import ranking
from earshot.operators.models import FactorModel
from earshot.operators.training import TrainingSet
from earshot.plans import publishing
from earshot.session import KEY_ROWS
from earshot.settings import IMPLICIT_CONFIG
from tests.helpers import average_precision, measure_shuffle_bytes, make_vector_df

N_USERS, N_TRACKS, K = 600, 700, 500


@pytest.fixture(scope="module")
def case(spark):
    """Return plays with one hot user key to split, a model, and its mean average precision."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(KEY_ROWS.setting, 100)
    plays = session.range(N_USERS + N_TRACKS).selectExpr(
        f"if(id < {N_USERS}, id, 0) AS user_id",
        f"id % {N_TRACKS} AS track_id",
        "1L AS count",
    )
    user_factors, track_factors = (
        np.random.default_rng(n).normal(size=(n, 3)) for n in (N_USERS, N_TRACKS)
    )
    factor_dfs = (
        make_vector_df(session, dict(enumerate(factors)))
        for factors in (user_factors, track_factors)
    )
    recommendations = np.argsort(-user_factors @ track_factors.T, axis=1)[
        :, :K
    ].tolist()
    ground_truth = [set(range(N_TRACKS)), *({user} for user in range(1, N_USERS))]
    return (
        plays,
        FactorModel(*factor_dfs, IMPLICIT_CONFIG),
        np.mean([*map(average_precision, recommendations, ground_truth)]),
    )


def test_ranking_evaluator_does_not_shuffle_recommendations(spark, case):
    (plays, model, mean_ap), metrics = case, {}
    evaluator = ranking.RankingEvaluator.of(plays, TrainingSet.of(plays))
    assert (
        measure_shuffle_bytes(
            spark, lambda: metrics.update(evaluator.measure(model, K))
        )
        < N_USERS * K
    )
    assert (metrics["n_users"], metrics["mean_ap"]) == (N_USERS, pytest.approx(mean_ap))


def test_model_comparison_does_not_shuffle_recommendations(spark, case):
    (plays, model, mean_ap), rows = case, []
    ground_truth = ranking.build_ground_truth(
        plays, plays.select("track_id").distinct()
    )
    stored_model = FactorModel(
        model.users.filter("id > 0"), model.tracks, IMPLICIT_CONFIG
    )

    def compare():
        rows.extend(
            sorted(
                publishing._compare_models(
                    ground_truth, model, stored_model, K
                ).collect()
            )
        )

    assert measure_shuffle_bytes(spark, compare) < N_USERS * K
    assert np.mean([row.new_ap for row in rows]) == pytest.approx(mean_ap)
    assert [row.stored_ap for row in rows] == [None, *(row.new_ap for row in rows[1:])]


def test_evaluate_model_does_not_shuffle_recommendations(spark, case):
    (plays, model, mean_ap), rows = case, []

    def evaluate():
        rows.extend(ranking.evaluate_model(model, plays, K).collect())

    assert measure_shuffle_bytes(spark, evaluate) < N_USERS * K
    assert sorted(row.n_true for row in rows) == [1] * (N_USERS - 1) + [N_TRACKS]
    assert np.mean([row.average_precision for row in rows]) == pytest.approx(mean_ap)
