"""Tests comparing metrics with hand-computed values and Spark ML evaluators."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from earshot.functions.measures import predicted_count, rmse, score_recall
from earshot.operators.frames import create_literal_frame
from earshot.operators.ranking import evaluate_recommendations, average_metrics


def compute_ranking_metrics(spark, recommendations, ground_truth, k):
    recommendations_df = create_literal_frame(
        spark, enumerate(recommendations), "user_id int, tracks array<int>"
    )
    plays = [
        (user, track) for user, tracks in enumerate(ground_truth) for track in tracks
    ]
    held_out_df = create_literal_frame(spark, plays, "user_id int, track_id int")
    return tuple(
        average_metrics(
            evaluate_recommendations(recommendations_df, held_out_df, k), k
        ).first()
    )


def test_ranking_metrics_match_hand_computed_values(spark):
    recommendations = [[1, 6, 2, 7, 8], [4, 1, 5], [1, 2]]
    ground_truth = [[1, 2, 3, 3], [1, 2, 3], []]
    mean_ap = ((1 + 2 / 3) / 3 + (1 / 2) / 3) / 2
    assert compute_ranking_metrics(
        spark, recommendations, ground_truth, 10
    ) == pytest.approx((2, 0.15, mean_ap))


def test_duplicate_track_counts_once_and_null_occupies_a_rank(spark):
    metrics = compute_ranking_metrics(spark, [[None, 1, 1, 2]], [[1, 2, None]], 2)
    assert metrics == pytest.approx((1, 1 / 2, (1 / 2 + 2 / 4) / 2))


def test_ranking_metrics_match_spark_ml(spark):
    rng = random.Random(3)
    recommendations = [rng.sample(range(40), rng.randrange(30)) for _ in range(25)]
    ground_truth = [rng.choices(range(40), k=rng.randint(1, 12)) for _ in range(25)]
    predictions_df = create_literal_frame(
        spark,
        zip(recommendations, ground_truth),
        "prediction array<double>, label array<double>",
    )
    expected = [
        RankingEvaluator(metricName=name, k=10).evaluate(predictions_df)
        for name in ("precisionAtK", "meanAveragePrecision")
    ]
    assert compute_ranking_metrics(
        spark, recommendations, ground_truth, 10
    ) == pytest.approx((25, *expected))


def test_predicted_count_is_absolute_value_of_rounded_score(spark):
    scores = [(-0.4,), (2.5,), (-2.5,), (0.49999999999999994,), (None,)]
    counts_df = create_literal_frame(spark, scores, "score double").select(
        predicted_count("score")
    )
    assert [count for (count,) in counts_df.collect()] == [0, 3, 3, 0, None]


def test_predicted_count_matches_decimal_rounding(spark):
    scores_df = spark.range(-4000, 4000).selectExpr(
        "explode(array(id / 8, id / 2 + 4e15D)) AS score"
    )
    assert scores_df.filter(
        predicted_count("score") != F.abs(F.round("score"))
    ).isEmpty()


def test_rmse_skips_cold_starts_and_matches_spark_ml(spark):
    df = create_literal_frame(
        spark, [(1.0, 2), (3.0, 5), (None, 90)], "prediction double, count bigint"
    )
    (actual,) = df.agg(rmse("prediction")).first()
    assert actual == pytest.approx(2.5**0.5)
    assert actual == pytest.approx(
        RegressionEvaluator(labelCol="count").evaluate(df.dropna())
    )


def test_recall_divides_by_retrieved_count_and_includes_ties(spark):
    rows = [([5.0, 3.0, 2.0, 1.0], 3.0), ([], 3.0)]
    df = create_literal_frame(spark, rows, "scores array<double>, bar double")
    assert df.select(score_recall("scores", "bar")).collect() == [(0.5,), (None,)]
