"""Streaming jobs that maintain running totals and daily metrics from the play feed.

Each event is counted once, even if it is late or duplicated, and is attributed to its play date.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.models import FactorModel
from earshot.operators.plays import PAIR_KEY, usable
from earshot.operators.ranking import join_list_positions, extract_served_tracks
from earshot.settings import EXPLICIT_CONFIG, LIST_LENGTH
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.tables import DataLocation, read_table
from earshot.sources.versions import VersionedTable
from earshot.streaming.feed import Feed, deduplicate_events, deduplicate_skewed_stream
from earshot.streaming.parts import BatchUsers, cluster_by_user_bucket


def stream_play_totals(
    spark: SparkSession,
    data: DataLocation,
    *,
    files_per_batch: int | None = None,
    follow: str | None = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Incrementally update ``play_totals`` per user and track for the next training run."""
    output = Output.of(spark, "stream_play_totals", data, output_dir)
    totals_table = VersionedTable(
        output.child("play_totals"),
        "user_id string, track_id string, count bigint, n_events bigint, last_played timestamp_ntz",
        keys=PAIR_KEY,
        merge=_sums("count", "n_events") | {"last_played": "max(last_played)"},
    )
    feed = Feed.open(output, data, "play_feed", files_per_batch, follow)

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            *PAIR_KEY, "count", "1L AS n_events", "played_at AS last_played"
        )

    return feed.into(
        totals_table, deduplicate_events(usable(feed.rows())), compute_updates
    )


def stream_daily_profile(
    spark: SparkSession,
    data: DataLocation,
    *,
    files_per_batch: int | None = None,
    follow: str | None = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Maintain ``daily_profile``: exact distinct event, user and track counts, and min/max play count."""
    output = Output.of(spark, "stream_daily_profile", data, output_dir)
    profile_table = VersionedTable(
        output.child("daily_profile"),
        "play_date date, n_events bigint, n_users bigint, n_tracks bigint, "
        "min_count bigint, max_count bigint",
        keys=["play_date"],
        merge={
            **_sums("n_events", "n_users", "n_tracks"),
            "min_count": "min(min_count)",
            "max_count": "max(max_count)",
        },
    )
    feed = Feed.open(output, data, "play_feed", files_per_batch, follow)
    # Unpivot each event into event, user and track rows, then deduplicate them per day. This turns
    # distinct counts into sums and avoids storing a set of IDs for each day.
    unpivoted_df = _with_play_date(feed.rows()).selectExpr(
        "play_date",
        """stack(3, 'event', string(event_id), count,
                    'user', user_id, NULL,
                    'track', track_id, NULL) AS (kind, label, count)""",
    )
    deduplicated_df = deduplicate_skewed_stream(
        unpivoted_df.filter("label IS NOT NULL")
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        indicator_exprs = [
            f"bigint(kind = '{kind}') AS n_{kind}s"
            for kind in ("event", "user", "track")
        ]
        return batch_df.selectExpr(
            "play_date", *indicator_exprs, "count AS min_count", "count AS max_count"
        )

    return feed.into(profile_table, deduplicated_df, compute_updates)


def stream_prediction_error(
    spark: SparkSession,
    data: DataLocation,
    *,
    dims: int = EXPLICIT_CONFIG.rank,
    files_per_batch: int | None = None,
    follow: str | None = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Monitor the stored explicit model's daily RMSE and the number of events it can score."""
    output = Output.of(spark, "stream_prediction_error", data, output_dir)
    errors_table = VersionedTable(
        output.child("daily_errors"),
        "play_date date, n_events bigint, n_scored bigint, squared_error double",
        keys=["play_date"],
        merge=_sums("n_events", "n_scored", "squared_error"),
    )
    feed = Feed.open(output, data, "play_feed", files_per_batch, follow)
    model = FactorModel.stored_explicit(spark, data, dims)
    user_factors_df = cluster_by_user_bucket(model.users, "id")

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        predictions_df = replace(
            model, users=BatchUsers.of(batch_df).pick(user_factors_df, "id")
        ).predict(batch_df)
        return predictions_df.selectExpr(
            "play_date",
            "1L AS n_events",
            "bigint(score IS NOT NULL) AS n_scored",
            "pow(prediction - count, 2) AS squared_error",
        )

    daily_df = feed.into(errors_table, _read_dated_plays(feed), compute_updates)
    return daily_df.selectExpr(
        "play_date",
        "n_events",
        "n_scored",
        "sqrt(try_divide(squared_error, n_scored)) AS rmse",
    )


def stream_list_hits(
    spark: SparkSession,
    data: DataLocation,
    *,
    k: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    follow: str | None = None,
    output_dir: OutputDir = None,
) -> DataFrame:
    """Monitor the daily hit rate: the fraction of plays in the top ``k`` of the user's served list."""
    output = Output.of(spark, "stream_list_hits", data, output_dir)
    hits_table = VersionedTable(
        output.child("daily_hits"),
        "play_date date, n_events bigint, n_hits bigint",
        keys=["play_date"],
        merge=_sums("n_events", "n_hits"),
    )
    feed = Feed.open(output, data, "play_feed", files_per_batch, follow)
    served_df = cluster_by_user_bucket(
        extract_served_tracks(read_table(spark, data, "served_lists")), "user_id"
    )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        positions_df = join_list_positions(
            batch_df, BatchUsers.of(batch_df).pick(served_df, "user_id")
        )
        return positions_df.selectExpr(
            "play_date", "1L AS n_events", f"if(pos <= {k}, 1L, 0L) AS n_hits"
        )

    daily_df = feed.into(hits_table, _read_dated_plays(feed), compute_updates)
    return daily_df.selectExpr("*", "n_hits / n_events AS hit_rate")


def _with_play_date(events_df: DataFrame) -> DataFrame:
    timestamped_df = events_df.filter("played_at IS NOT NULL")
    return timestamped_df.selectExpr(
        "* EXCEPT (played_at)", "date(played_at) AS play_date"
    )


def _read_dated_plays(feed: Feed) -> DataFrame:
    return deduplicate_events(_with_play_date(usable(feed.rows())))


def _sums(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}
