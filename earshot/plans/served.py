"""Evaluation and post-processing of served recommendation lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.measures import hits_at_k
from earshot.functions.vectors import array_literal
from earshot.operators.exact_search import exact_search
from earshot.operators.frames import fill_missing_groups
from earshot.operators.models import FactorModel
from earshot.operators.plays import distinct_pairs
from earshot.operators.ranking import (
    evaluate_recommendations,
    average_metrics,
    extract_served_tracks,
    average_metrics_by_split,
    remove_played_tracks,
)
from earshot.operators.skew import apply_bloom_filter
from earshot.settings import IMPLICIT_CONFIG, LIST_LENGTH
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.tables import (
    HELD_OUT_SPLITS,
    DataLocation,
    read_splits,
    read_table,
    read_tables,
)

CUTOFFS = (1, 5, 10, 20, 50, 100, 200, 500)


def flatten_served_lists(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Explode the served lists into one row per user and position."""
    served_df = read_table(spark, data, "served_lists")
    exploded_df = served_df.selectExpr(
        "user_id", "posexplode(recommendations) AS (place, entry)"
    )
    return exploded_df.selectExpr(
        "user_id", "place + 1 AS pos", "entry.track_id", "entry.rating"
    )


def ranking_metrics(
    spark: SparkSession, data: DataLocation, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision@k and mean average precision of the served lists per held-out split."""
    lists_df = extract_served_tracks(read_table(spark, data, "served_lists"))
    return average_metrics_by_split(
        evaluate_recommendations(
            lists_df, read_splits(spark, data, HELD_OUT_SPLITS), k, "split"
        ),
        k,
    )


def ranking_metrics_per_user(
    spark: SparkSession, data: DataLocation, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute hits, precision@k and average precision for each test user's served list."""
    served_df, test_df = read_tables(spark, data, "served_lists", "plays_test")
    return evaluate_recommendations(extract_served_tracks(served_df), test_df, k)


def ranking_metrics_by_cutoff(
    spark: SparkSession, data: DataLocation, *, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute mean precision, mean recall and hit rate on the test split at each cutoff."""
    cutoffs = sorted(set(cutoffs))
    user_metrics_df = ranking_metrics_per_user(spark, data)
    by_cutoff_df = user_metrics_df.selectExpr(
        "*", f"explode({array_literal(cutoffs, 'int')}) AS k"
    )
    metrics = by_cutoff_df.withColumn("hits", hits_at_k("hit_positions", "k")).groupBy(
        "k"
    )
    metrics = metrics.agg(
        F.expr("count(*) AS n_users"),
        F.expr("avg(hits / k) AS mean_precision"),
        F.expr("avg(hits / n_true) AS mean_recall"),
        F.expr("avg(int(hits > 0)) AS hit_rate"),
    )
    return fill_missing_groups(metrics, ["n_users"], k=cutoffs)


def ranking_metrics_by_activity(
    spark: SparkSession, data: DataLocation, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Aggregate test metrics by training history size, to identify poorly served user segments.

    ``band`` is the user's distinct track count rounded down to a power of two, or 0 for no history.
    """
    served_df, train_df, test_df = read_tables(
        spark, data, "served_lists", "plays_train", "plays_test"
    )
    history_by_user = distinct_pairs(
        apply_bloom_filter(train_df, test_df.select("user_id"))
    ).groupBy("user_id")
    bands_df = history_by_user.agg(
        F.expr("shiftleft(1L, length(bin(count(*))) - 1) AS band")
    )
    user_metrics_df = evaluate_recommendations(
        extract_served_tracks(served_df), test_df, k
    ).join(bands_df, "user_id", "left")
    return average_metrics(user_metrics_df.fillna(0, ["band"]), k, "band")


def drop_heard_from_lists(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Remove already played tracks from each user's served list, preserving order."""
    served_df, train_df = read_tables(spark, data, "served_lists", "plays_train")
    return remove_played_tracks(extract_served_tracks(served_df), train_df)


def catalog_exposure(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each track's served list count, best position and distinct listener count."""
    served_df, train_df = read_tables(spark, data, "served_lists", "plays_train")
    lists_df = extract_served_tracks(served_df)
    positions_df = lists_df.selectExpr("posexplode(tracks) AS (place, track_id)")
    appearances_df = lists_df.selectExpr(
        "explode(array_distinct(tracks)) AS track_id", "true AS listed"
    )
    listener_counts_df = train_df.groupBy("track_id").agg(
        F.expr("count(DISTINCT user_id) AS listeners")
    )
    combined_df = positions_df.unionByName(appearances_df, allowMissingColumns=True)
    combined_df = combined_df.unionByName(
        listener_counts_df, allowMissingColumns=True
    ).filter("track_id IS NOT NULL")
    return combined_df.groupBy("track_id").agg(
        F.expr("count(listed) AS n_lists"),
        F.expr("min(place) + 1 AS best_pos"),
        F.expr("coalesce(max(listeners), 0) AS listeners"),
    )


def served_list_recall(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    dims: int = IMPLICIT_CONFIG.rank,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Compute the fraction of each served list found in the stored model's exact top ``k``.

    Writes ``list_recall`` and reports the mean recall.
    """
    lists_df = extract_served_tracks(read_table(spark, data, "served_lists"))
    model = FactorModel.stored_implicit(spark, data, dims)
    queries_df = lists_df.join(model.users.hint("merge"), F.expr("user_id = id"))
    overlap_df = exact_search(queries_df, model.tracks, k).selectExpr(
        "user_id",
        "bigint(size(array_compact(array_distinct(tracks)))) AS n_predicted",
        "bigint(size(array_intersect(neighbors, tracks))) AS n_common",
    )
    recall_df = overlap_df.selectExpr(
        "*", "try_divide(n_common, n_predicted) AS recall"
    )
    output = Output.of(spark, "served_list_recall", data, output_dir)
    recall_df = output.table("list_recall", recall_df)
    output.report(mean_recall=recall_df.agg(F.avg("recall")).first()[0])
    return recall_df
