"""Baselines that a trained model should outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.measures import rmse
from earshot.operators.frames import create_literal_frame, fill_missing_groups
from earshot.operators.plays import (
    KINDS,
    drop_cold_start_rows,
    join_user_and_track_tables,
    aggregate_by_user_and_track,
    aggregate_track_stats,
    usable,
)
from earshot.operators.ranking import (
    RankingEvaluator,
    get_top_tracks,
    evaluate_top_tracks,
    average_metrics_by_split,
)
from earshot.operators.training import TrainingSet
from earshot.session import run_concurrently
from earshot.settings import EXPLICIT_CONFIG, IMPLICIT_CONFIG, LIST_LENGTH, SEED
from earshot.sources.tables import (
    HELD_OUT_SPLITS,
    DataLocation,
    read_tables,
    read_train_and_held_out,
)

_COMPARED_MODELS = ("implicit", "explicit", "popular")


def popularity_baseline(
    spark: SparkSession, data: DataLocation, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate recommending the top ``k`` tracks by listeners to all users, per held-out split."""
    train, held_out = map(usable, read_train_and_held_out(spark, data))
    top_tracks = get_top_tracks(aggregate_track_stats(train).drop("plays"), k)
    return average_metrics_by_split(
        evaluate_top_tracks(
            top_tracks, drop_cold_start_rows(held_out, train), k, "split"
        ),
        k,
    )


def average_baseline_rmse(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the RMSE of predicting the global, per-user and per-track mean play count."""
    train, held_out = map(usable, read_train_and_held_out(spark, data))
    scored = join_user_and_track_tables(
        held_out, *aggregate_by_user_and_track(train, "avg(count) AS {kind}_mean")
    )
    scored = scored.withColumn("global_mean", train.agg(F.avg("count")).scalar())

    rmse_exprs = [rmse(f"{method}_mean").alias(method) for method in ("global", *KINDS)]
    per_split = scored.groupBy("split").agg(F.expr("count(*) AS n_scored"), *rmse_exprs)
    per_split = fill_missing_groups(per_split, ["n_scored"], split=HELD_OUT_SPLITS)
    per_method = per_split.unpivot(["split", "n_scored"], None, "method", "rmse")
    return per_method.select("split", "method", "n_scored", "rmse")


def compare_models(
    spark: SparkSession, data: DataLocation, *, k: int = LIST_LENGTH, seed: int = SEED
) -> DataFrame:
    """Compare the implicit, explicit and popularity models on the same test users."""
    train, held_out = map(usable, read_tables(spark, data, "plays_train", "plays_test"))
    training = TrainingSet.of(train)
    evaluator, (implicit, explicit) = run_concurrently(
        spark,
        lambda: RankingEvaluator.of(held_out, training),
        lambda: training.fit_each((IMPLICIT_CONFIG, EXPLICIT_CONFIG), seed),
    )
    listener_counts = (
        training.pairs.groupBy("track_id").count().toDF("track_idx", "listeners")
    )
    top_tracks = get_top_tracks(
        listener_counts.join(training.dictionaries.side("track"), "track_idx"), k
    )
    model_metrics = run_concurrently(
        spark,
        lambda: evaluator.measure(implicit, k),
        lambda: evaluator.measure(explicit, k),
        lambda: evaluator.measure_chart(
            top_tracks.selectExpr("pos", "track_idx AS track_id"), k
        ),
    )
    rows = [
        (model, *metrics.values())
        for model, metrics in zip(_COMPARED_MODELS, model_metrics)
    ]
    schema = f"model string, n_users bigint, precision_at_{k} double, mean_ap double"
    return create_literal_frame(spark, rows, schema)
