"""Warm-start and fold-in jobs that update a stored model from its track vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.alternating import PairBlocks, Sweep
from earshot.operators.dictionaries import Dictionaries
from earshot.operators.frames import create_literal_frame
from earshot.operators.models import FactorModel, filter_by_tracks, select_valid_vectors
from earshot.operators.numbering import number_rows
from earshot.operators.plays import pair_totals, usable
from earshot.operators.skew import skew_join
from earshot.operators.training import TrainingSet
from earshot.session import run_concurrently
from earshot.settings import EXPLICIT_CONFIG, IMPLICIT_CONFIG, ModelConfig
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.staging import stage
from earshot.sources.tables import DataLocation, read_tables

SAVE_EVERY = 5


def explicit_warm_refit(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = EXPLICIT_CONFIG,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Refit the explicit ``model`` on the training split and save it; return loss and RMSE history."""
    output = Output.of(spark, "explicit_warm_refit", data, output_dir)
    training, trace = _refit(output, data, "count_features", setting)
    rows = [
        (iteration, training.n_rows, loss, sqrt(squared_error / training.n_rows))
        for iteration, (loss, squared_error) in enumerate(trace, start=1)
    ]
    return create_literal_frame(
        spark, rows, "round_no int, n_rows bigint, loss double, rmse double"
    )


def implicit_warm_refit(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = IMPLICIT_CONFIG,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Refit the implicit ``model`` on the training split and save it; return the loss history.

    State is checkpointed periodically; a rerun with the same ``output_dir`` resumes from the
    latest checkpoint.
    """
    output = Output.of(spark, "implicit_warm_refit", data, output_dir)
    training, trace = _refit(output, data, "features", setting)
    rows = [
        (iteration, training.n_pairs, loss)
        for iteration, (loss, _) in enumerate(trace, start=1)
    ]
    return create_literal_frame(
        spark, rows, "round_no int, n_pairs bigint, loss double"
    )


def fold_in_new_users(
    spark: SparkSession,
    data: DataLocation,
    *,
    setting: ModelConfig = IMPLICIT_CONFIG,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Compute implicit vectors for users in the feed who are missing from the stored model.

    Track vectors are held fixed. Writes ``user_factors``: the existing rows unchanged, plus the
    new users with indices starting after the largest existing index.
    """
    feed, existing_users, tracks = read_tables(
        spark, data, "play_feed", "user_factors", "track_factors"
    )
    tracks = select_valid_vectors(tracks, "track", "features", setting.rank)
    events = filter_by_tracks(usable(feed).drop("played_at"), tracks)
    events = skew_join(
        events, existing_users.select("user_id"), "user_id", "anti", like=feed
    ).distinct()
    pairs = stage(pair_totals(events))
    new_factors = PairBlocks.deal(pairs).solve_users(tracks, setting)
    new_factors = new_factors.selectExpr(
        "id AS user_id", "CAST(vector AS array<float>) AS features", "loss"
    )

    indexed_users, (index_offset,) = run_concurrently(
        spark,
        lambda: number_rows(
            new_factors.select("user_id", "features"), ["user_id"], "id"
        ).rows,
        existing_users.selectExpr("coalesce(max(id) + 1, 0)").first,
    )
    new_users = indexed_users.withColumn("id", F.col("id") + index_offset)
    output = Output.of(spark, "fold_in_new_users", data, output_dir)
    output.table(
        "user_factors", existing_users.unionByName(new_users, allowMissingColumns=True)
    )
    return (
        pairs.groupBy("user_id")
        .agg(F.expr("count(*) AS n_tracks"))
        .join(new_factors, "user_id")
    )


def _refit(
    output: Output, data: DataLocation, vector_col: str, setting: ModelConfig
) -> tuple[TrainingSet, list[Sequence[float]]]:
    """Refit and save the model; return its training set and per-iteration loss and squared error."""
    table_names = ("plays_train", "track_factors")
    train, factors = read_tables(output.spark, data, *table_names)
    stored_tracks = select_valid_vectors(factors, "track", vector_col, setting.rank)
    plays = usable(train)
    training = TrainingSet.of(
        plays, Dictionaries.fit(plays).only("track", stored_tracks.select("id"))
    )
    if not training.n_pairs:
        output.report(**asdict(setting), loss=None)
        return training, []

    checkpoint_root = output.progress(data, table_names, setting)
    checkpoint_iterations = [
        *range(SAVE_EVERY, setting.iterations, SAVE_EVERY),
        setting.iterations,
    ]
    checkpoints = {
        iteration: checkpoint_root.child(f"after_{iteration}")
        for iteration in checkpoint_iterations
    }
    tracks = training.numbered_tracks(stored_tracks)
    trace = []
    for checkpoint in checkpoints.values():
        if state := checkpoint.noted("state"):
            tracks = checkpoint.read("tracks")
            trace = state["trace"]

    if remaining_iterations := setting.iterations - len(trace):
        with PairBlocks.deal(training.pairs).cached() as blocks:
            for sweep in blocks.sweeps(
                tracks, replace(setting, iterations=remaining_iterations)
            ):
                trace.append(sweep.losses())
                if checkpoint := checkpoints.get(len(trace)):
                    _save_checkpoint(checkpoint, sweep, trace)

    final_checkpoint = checkpoints[setting.iterations]
    model = FactorModel(
        final_checkpoint.read("users"), final_checkpoint.read("tracks"), setting
    )
    training.labelled(model).save(output.child("model"))
    output.report(**asdict(setting), loss=trace[-1][0])
    return training, trace


def _save_checkpoint(
    checkpoint: Output, sweep: Sweep, trace: list[Sequence[float]]
) -> None:
    run_concurrently(
        checkpoint.spark,
        lambda: checkpoint.table("users", sweep.users),
        lambda: checkpoint.table("tracks", sweep.tracks),
    )
    checkpoint.note("state", {"trace": trace})
