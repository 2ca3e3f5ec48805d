"""Train and apply the explicit-feedback model, which predicts a user's play count for a track."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.measures import rmse
from earshot.functions.vectors import array_literal
from earshot.operators.exact_search import search_one
from earshot.operators.frames import create_literal_frame
from earshot.operators.plays import pair_totals, usable
from earshot.operators.training import Holdout, TrainingSet
from earshot.session import run_concurrently
from earshot.settings import EXPLICIT_CONFIG, SEED, NUM_SUGGESTIONS, ModelConfig
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.tables import (
    HELD_OUT_SPLITS,
    DataLocation,
    read_table,
    read_tables,
    read_plays_with_lineage,
    read_train_and_held_out,
)

_SUGGESTIONS_SCHEMA = (
    "pos int, user_id string, track_id string, score double, "
    "user_vector array<float>, track_vector array<float>"
)


def explicit_model_run(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = EXPLICIT_CONFIG,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Fit on the training split and predict the held-out rows, dropping cold starts.

    Writes ``predictions`` and reports the RMSE of both held-out splits.
    """
    train, held_out = map(usable, read_train_and_held_out(spark, data))
    training = TrainingSet.of(train)
    predictions = training.labelled(training.fit(setting, seed)).predict(
        held_out, cold="drop"
    )
    output = Output.of(spark, "explicit_model_run", data, output_dir)
    return _write_with_rmse(predictions, output, **asdict(setting))


def explicit_holdout_run(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = EXPLICIT_CONFIG,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Randomly split one play file 60/20/20, fit on the first split and predict the other two.

    Writes ``predictions`` (null for cold starts) and reports the three split sizes and both RMSEs.
    """
    holdout = Holdout.of(usable(read_plays_with_lineage(spark, data)), seed)
    model = holdout.training.labelled(holdout.training.fit(setting, seed))
    output = Output.of(spark, "explicit_holdout_run", data, output_dir)
    predictions = model.predict(holdout.held_out)
    return _write_with_rmse(predictions, output, **asdict(setting), **holdout.sizes)


def explicit_factors(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = EXPLICIT_CONFIG,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Fit on the full training split, save the ``model``, and report its validation RMSE."""
    output = Output.of(spark, "explicit_factors", data, output_dir)
    train, validation = map(
        usable, read_tables(spark, data, "plays_train", "plays_validation")
    )
    training = TrainingSet.of(train)
    saved_model = training.labelled(training.fit(setting, seed)).save(
        output.child("model")
    )
    (validation_rmse,) = saved_model.predict(validation).agg(rmse("prediction")).first()
    output.report(**asdict(setting), validation_rmse=validation_rmse)
    return saved_model.entries()


def explicit_user_suggestions(
    spark: SparkSession,
    data: DataLocation,
    *,
    user_number: int = 13,
    k: int = NUM_SUGGESTIONS,
    setting: ModelConfig = EXPLICIT_CONFIG,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Fit on one play file and recommend ``k`` unplayed tracks to one user.

    Users are indexed from 0 in descending order of row count. Writes the user's ``history``.
    """
    output = Output.of(spark, "explicit_user_suggestions", data, output_dir)
    plays = usable(read_table(spark, data, "plays_train"))
    training = TrainingSet.of(plays)
    user = (
        training.dictionaries.side("user")
        .filter(F.col("user_idx") == user_number)
        .first()
    )
    if user is None:
        output.report(user_number=user_number, user_id=None)
        return create_literal_frame(spark, [], _SUGGESTIONS_SCHEMA)

    history = pair_totals(plays.filter(F.col("user_id") == user.user_id)).select(
        plays.columns
    )
    history, model = run_concurrently(
        spark,
        lambda: output.table("history", history),
        lambda: training.fit(setting, seed),
    )
    history_stats = history.selectExpr(
        "count(*) AS n_tracks_heard", "sum(count) AS plays"
    ).first()
    output.report(
        user_number=user_number, user_id=user.user_id, **history_stats.asDict()
    )

    user_vector = model.users.filter(F.col("id") == user_number).first().vector
    tracks = training.labelled(model).tracks
    unplayed_tracks = tracks.join(history.selectExpr("track_id AS id"), "id", "anti")
    return search_one(unplayed_tracks, user_vector, k).select(
        "pos",
        F.lit(user.user_id).alias("user_id"),
        F.expr("id AS track_id"),
        "score",
        F.expr(f"{array_literal(user_vector, 'float')} AS user_vector"),
        F.expr("vector AS track_vector"),
    )


def _write_with_rmse(
    predictions: DataFrame, output: Output, **report_fields: object
) -> DataFrame:
    """Write the predictions, report each split's RMSE, and add it to the split's rows."""
    predictions = output.table("predictions", predictions.drop("score"))
    rmse_by_split = dict(predictions.groupBy("split").agg(rmse("prediction")).collect())
    output.report(
        **report_fields,
        **{f"{split}_rmse": rmse_by_split.get(split) for split in HELD_OUT_SPLITS},
    )
    rmse_exprs = [
        F.when(F.col("split") == split, rmse_by_split.get(split))
        for split in HELD_OUT_SPLITS
    ]
    return predictions.withColumn("split_rmse", F.coalesce(*rmse_exprs).cast("double"))
