"""User-based collaborative filtering: recommend tracks played by a user's nearest neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.measures import hit_positions
from earshot.operators.exact_search import exact_search
from earshot.operators.models import select_valid_vectors
from earshot.operators.numbering import number_rows
from earshot.operators.plays import PAIR_KEY, distinct_ids, usable
from earshot.operators.ranking import (
    average_metrics,
    build_ground_truth,
    with_ranking_metrics,
)
from earshot.operators.skew import collect_distinct_values, join_popular_keys
from earshot.operators.tiles import remove_self_matches
from earshot.operators.votes import map_indices_to_labels, rank_tracks_by_votes
from earshot.settings import IMPLICIT_CONFIG, LIST_LENGTH
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.staging import stage
from earshot.sources.tables import DataLocation, read_tables


def recommend_from_neighbors(
    spark: SparkSession,
    data: DataLocation,
    *,
    n_neighbors: int = LIST_LENGTH,
    k: int = LIST_LENGTH,
    dims: int = IMPLICIT_CONFIG.rank,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Recommend the top ``k`` tracks per test user, ranked by how many neighbors played them.

    Similarity is the dot product of the stored implicit vectors; ties go to the smaller id. Writes
    ``neighbor_lists``, and reports mean precision and mean average precision.
    """
    output = Output.of(spark, "recommend_from_neighbors", data, output_dir)
    factors, *splits = read_tables(
        spark, data, "user_factors", "plays_train", "plays_test"
    )
    (train, test), users = map(usable, splits), select_valid_vectors(
        factors, "user", "features", dims
    )
    # Integer indices assigned in id order preserve tie-breaking and are much cheaper to count.
    tracks = number_rows(distinct_ids(train, "track"), ["track_id"], "track").rows
    users = number_rows(users.toDF("user_id", "vector"), ["user_id"], "id").rows
    ground_truth = build_ground_truth(test, tracks).withColumnRenamed("id", "user_id")
    neighbors = exact_search(
        stage(ground_truth.join(users, "user_id")), users, n_neighbors + 1
    )
    neighbors = remove_self_matches(neighbors, n_neighbors).select(
        "user_id", "true_tracks", "neighbors"
    )

    encoded_plays = join_popular_keys(
        train.select(*PAIR_KEY), tracks, "track_id", like=train
    ).drop("track_id")
    histories = collect_distinct_values(
        encoded_plays, "track", "tracks", like=train
    ).hint("merge")
    histories = histories.join(users, "user_id").select("id", "tracks")
    top_tracks = rank_tracks_by_votes(neighbors, histories, n_neighbors, k)
    recommendations = map_indices_to_labels(
        top_tracks, "tracks", k, tracks.select("track", "track_id")
    ).selectExpr(
        "user_id",
        "tracks AS recommended",
        "votes",
        "true_tracks",
        "size(true_tracks) AS n_true",
    )
    hits = recommendations.withColumn(
        "hit_positions", hit_positions("recommended", "true_tracks")
    )
    results = with_ranking_metrics(hits, k).drop(
        "true_tracks", "n_true", "hit_positions"
    )
    saved_results = output.table("neighbor_lists", results)
    output.report(**average_metrics(saved_results, k).first().asDict())
    return saved_results.drop(f"precision_at_{k}")
