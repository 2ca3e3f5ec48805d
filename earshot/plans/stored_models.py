"""Inference and evaluation with the two pretrained models in ``user_factors`` and ``track_factors``.

Only vectors with exactly ``dims`` finite values are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.measures import rmse
from earshot.functions.vectors import format_vector, parse_numbers
from earshot.operators.exact_search import exact_search
from earshot.operators.forest import Forest
from earshot.operators.frames import fill_missing_groups, union_with_label
from earshot.operators.models import (
    FactorModel,
    export_users,
    select_valid_vectors,
    user_ids,
    filter_user_vectors,
)
from earshot.operators.ranking import evaluate_model, average_metrics_by_split
from earshot.operators.tiles import explode_results, remove_self_matches
from earshot.settings import (
    EXPLICIT_CONFIG,
    IMPLICIT_CONFIG,
    LIST_LENGTH,
    SEED,
    NUM_SUGGESTIONS,
    NUM_TREES,
)
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.tables import (
    HELD_OUT_SPLITS,
    SPLITS,
    DataLocation,
    read_splits,
    read_table,
    read_tables,
)


def score_pairs(
    spark: SparkSession, data: DataLocation, *, dims: int = EXPLICIT_CONFIG.rank
) -> DataFrame:
    """Predict held-out play counts with the explicit model. Cold-start rows get null."""
    held_out_df = read_splits(spark, data, HELD_OUT_SPLITS).withColumn(
        "count", F.expr("double(count)")
    )
    return FactorModel.stored_explicit(spark, data, dims).predict(held_out_df)


def stored_model_rmse(
    spark: SparkSession, data: DataLocation, *, dims: int = EXPLICIT_CONFIG.rank
) -> DataFrame:
    """Compute the explicit model's RMSE per split, for integer predictions and raw scores."""
    plays_df = read_splits(spark, data).withColumn(
        "count", F.expr("if(count >= 1, count, NULL)")
    )
    metrics = (
        FactorModel.stored_explicit(spark, data, dims)
        .predict(plays_df)
        .groupBy("split")
    )
    metrics = metrics.agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(score, count) AS n_scored"),
        rmse("prediction").alias("rmse"),
        rmse("score").alias("raw_rmse"),
    )
    return fill_missing_groups(metrics, ["n_rows", "n_scored"], split=SPLITS)


def recommend_top500(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    dims: int = IMPLICIT_CONFIG.rank,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Recommend the implicit model's top ``k`` tracks to each test user, including played tracks.

    Writes ``recommendations`` with one ranked list per user. Returns one row per user and position.
    """
    model = FactorModel.stored_implicit(spark, data, dims)
    top_k_df = model.recommend(k, audience=read_table(spark, data, "plays_test"))
    lists_df = top_k_df.selectExpr(
        "id AS user_id", "neighbors AS track_id", "scores AS score"
    )
    lists_df = lists_df.selectExpr(
        "user_id", "arrays_zip(track_id, score) AS recommendations"
    )
    lists_df = Output.of(spark, "recommend_top500", data, output_dir).table(
        "recommendations", lists_df
    )
    exploded_df = lists_df.selectExpr(
        "user_id", "posexplode(recommendations) AS (place, entry)"
    )
    return exploded_df.selectExpr(
        "user_id", "place + 1 AS pos", "entry.track_id", "entry.score"
    )


def approx_recommend_top500(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    n_trees: int = NUM_TREES,
    dims: int = IMPLICIT_CONFIG.rank,
    seed: int = SEED,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Recommend ``k`` tracks to each test user using an ANN index, saved as ``track_forest``."""
    output = Output.of(spark, "approx_recommend_top500", data, output_dir)
    model = FactorModel.stored_implicit(spark, data, dims)
    forest = Forest.build(model.tracks, output.child("track_forest"), n_trees, seed)
    top_k_df = forest.search(
        filter_user_vectors(model.users, read_table(spark, data, "plays_test")), k
    )
    return top_k_df.selectExpr(
        "id AS user_id", "neighbors AS tracks", "get(scores, 0) AS best_score"
    )


def stored_model_ranking_metrics(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    dims: int = IMPLICIT_CONFIG.rank,
) -> DataFrame:
    """Evaluate the implicit model's top ``k`` tracks per user on both held-out splits."""
    model = FactorModel.stored_implicit(spark, data, dims)
    return average_metrics_by_split(
        evaluate_model(model, read_splits(spark, data, HELD_OUT_SPLITS), k, "split"), k
    )


def suggest_unheard(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = NUM_SUGGESTIONS,
    dims: int = EXPLICIT_CONFIG.rank,
) -> DataFrame:
    """Recommend the top ``k`` unplayed tracks to each user in the explicit model."""
    model = FactorModel.stored_explicit(spark, data, dims)
    top_k_df = model.recommend(k, heard=read_table(spark, data, "plays_train"))
    return explode_results(top_k_df, "user_id", "track_id")


def similar_tracks(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = NUM_SUGGESTIONS,
    dims: int = IMPLICIT_CONFIG.rank,
) -> DataFrame:
    """Find each track's top ``k`` neighbors by dot product, excluding the track itself."""
    tracks_df = select_valid_vectors(
        read_table(spark, data, "track_factors"), "track", "features", dims
    )
    top_k_df = remove_self_matches(exact_search(tracks_df, tracks_df, k + 1), k)
    return explode_results(top_k_df, "track_id", "neighbor_id")


def top_users_per_track(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = NUM_SUGGESTIONS,
    dims: int = IMPLICIT_CONFIG.rank,
) -> DataFrame:
    """Find the ``k`` highest-scoring users for each track."""
    model = FactorModel.stored_implicit(spark, data, dims)
    return explode_results(
        exact_search(model.tracks, model.users, k), "track_id", "user_id"
    )


def export_user_vectors(
    spark: SparkSession,
    data: DataLocation,
    *,
    dims: int = IMPLICIT_CONFIG.rank,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Export the implicit user vectors as ``all_users.csv`` and ``test_users.csv``.

    Returns each line with its user, and the vector that the line reads back as.
    """
    factors_df, test_df = read_tables(spark, data, "user_factors", "plays_test")
    output = Output.of(spark, "export_user_vectors", data, output_dir)
    users_df = select_valid_vectors(factors_df, "user", "features", dims)
    lines_df = union_with_label(
        "output_name", export_users(users_df, user_ids(test_df), output)
    ).select(
        "output_name", F.expr("id AS user_id"), format_vector("vector").alias("line")
    )
    return lines_df.withColumn("features", parse_numbers("line"))
