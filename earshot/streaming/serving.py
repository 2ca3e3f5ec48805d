"""Streaming jobs that refresh track suggestions and serve vector search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.exact_search import ExactIndex
from earshot.operators.models import FactorModel, build_exclusions, filter_user_vectors
from earshot.operators.plays import PAIR_KEY, distinct_pairs, identified
from earshot.operators.tiles import explode_results
from earshot.settings import (
    EXPLICIT_CONFIG,
    IMPLICIT_CONFIG,
    LIST_LENGTH,
    NUM_SUGGESTIONS,
)
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.staging import stage
from earshot.sources.tables import DataLocation, read_table
from earshot.sources.vector_files import read_vectors, parse_valid_vectors
from earshot.sources.versions import VersionedTable
from earshot.streaming.feed import Feed
from earshot.streaming.parts import (
    USER_BUCKET_COLUMN,
    BatchUsers,
    cluster_by_user_bucket,
    with_user_bucket,
)


def stream_refresh_suggestions(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = NUM_SUGGESTIONS,
    dims: int = EXPLICIT_CONFIG.rank,
    files_per_batch: int | None = None,
    follow: str | None = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Refresh each active user's top ``k`` ``suggestions``, excluding tracks they have played.

    Play history from the feed is stored in the ``heard`` table because per-user streaming state would
    grow too large for shared accounts. Each micro-batch reads and recomputes only for its own users.
    """
    output = Output.of(spark, "stream_refresh_suggestions", data, output_dir)
    history_table = VersionedTable(
        output.child("heard"),
        f"user_id string, track_id string, {USER_BUCKET_COLUMN} int",
        keys=[*PAIR_KEY, USER_BUCKET_COLUMN],
        sorted_by=USER_BUCKET_COLUMN,
    )
    suggestions_table = VersionedTable(
        output.child("suggestions"),
        "id string, neighbors array<string>, scores array<double>, batch bigint",
        keys=["id"],
        merge={
            name: f"max_by({name}, batch)" for name in ("neighbors", "scores", "batch")
        },
    )
    model = FactorModel.stored_explicit(spark, data, dims)
    track_index = ExactIndex.build(model.tracks)
    user_factors_df = cluster_by_user_bucket(model.users, "id")
    train_plays_df = model.on_known_tracks(read_table(spark, data, "plays_train"))
    train_pairs_df = cluster_by_user_bucket(distinct_pairs(train_plays_df), "user_id")

    def refresh_suggestions(batch_df: DataFrame, batch_id: int) -> None:
        history_table.commit(
            batch_id, with_user_bucket(identified(batch_df), "user_id")
        )
        active_users = BatchUsers.of(batch_df)
        history_df = active_users.pick(
            train_pairs_df.unionByName(history_table.unmerged()), "user_id"
        )
        queries_df = filter_user_vectors(
            active_users.pick(user_factors_df, "id"), batch_df
        )
        results_df = track_index.search(
            queries_df, k, excluded=build_exclusions(history_df, audience=batch_df)
        )
        suggestions_table.commit(
            batch_id,
            results_df.selectExpr("* EXCEPT (vector)", f"{batch_id}L AS batch"),
        )

    feed = Feed.open(output, data, "play_feed", files_per_batch, follow)
    feed.run(feed.rows().select(*PAIR_KEY), refresh_suggestions)
    return explode_results(suggestions_table.read(), "user_id", "track_id")


def stream_vector_search(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    dims: int = IMPLICIT_CONFIG.rank,
    files_per_batch: int | None = None,
    follow: str | None = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Append the exact top ``k`` matches for each incoming query vector to ``answers``."""
    output = Output.of(spark, "stream_vector_search", data, output_dir)
    answers_table = VersionedTable(
        output.child("answers"),
        "query_line bigint, neighbors array<bigint>, best_score double",
    )
    corpus_index = ExactIndex.build(
        stage(read_vectors(spark, data, "corpus_lines", dims))
    )

    def search_batch(batch_df: DataFrame) -> DataFrame:
        results_df = corpus_index.search(batch_df, k)
        return results_df.selectExpr(
            "id AS query_line", "neighbors", "get(scores, 0) AS best_score"
        )

    feed = Feed.open(output, data, "query_lines", files_per_batch, follow)
    return feed.into(
        answers_table, parse_valid_vectors(feed.rows(), dims), search_batch
    )
