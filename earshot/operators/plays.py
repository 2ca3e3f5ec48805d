"""Cleaning and aggregation of plays: rows of ``user_id``, ``track_id`` and ``count``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.skew import skew_join, join_popular_keys, stage_if_large
from earshot.session import map_concurrently

KINDS = ("user", "track")
PAIR_KEY = ("user_id", "track_id")
TOTAL_AGGREGATES = (
    "count(*) AS n_rows",
    "sum(count) AS count",
    "sum(double(count) * count) AS squares",
)


def identified(plays: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``track_id``."""
    return plays.filter("user_id IS NOT NULL AND track_id IS NOT NULL")


def usable(plays: DataFrame) -> DataFrame:
    """Return the rows that are valid for training: non-null ids and at least one play."""
    return identified(plays).filter("count >= 1")


def with_status(plays: DataFrame) -> DataFrame:
    """Add a ``status`` column with ``ok`` or the first validation check that the row fails."""
    status = """CASE WHEN user_id IS NULL THEN 'no_user'
                     WHEN track_id IS NULL THEN 'no_track'
                     WHEN count IS NULL OR count < 1 THEN 'bad_count'
                     ELSE 'ok' END"""
    return plays.withColumn("status", F.expr(status))


def distinct_ids(plays: DataFrame, kind: str) -> DataFrame:
    """Return the distinct non-null user or track ids."""
    return plays.select(f"{kind}_id").filter(f"{kind}_id IS NOT NULL").distinct()


def distinct_pairs(plays: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct non-null user-track pairs within each ``group_cols`` group."""
    return identified(plays).select(*group_cols, *PAIR_KEY).distinct()


def pair_totals(plays: DataFrame) -> DataFrame:
    """Aggregate ``n_rows``, total ``count`` and sum of squared counts (``squares``) per pair."""
    return plays.groupBy(*PAIR_KEY).agg(*map(F.expr, TOTAL_AGGREGATES))


def join_user_and_track_tables(
    plays: DataFrame, users: DataFrame, tracks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join plays to user and track lookup tables, using each table's first column as join key."""
    with_users = skew_join(plays, users, users.columns[0], how)
    return join_popular_keys(with_users, tracks, tracks.columns[0], how, like=plays)


def aggregate_by_user_and_track(plays: DataFrame, agg_expr: str) -> list[DataFrame]:
    """Build per-user and per-track lookup tables. ``agg_expr`` may use a ``{kind}`` placeholder."""

    def aggregate_by(kind: str) -> DataFrame:
        return stage_if_large(
            plays.groupBy(f"{kind}_id").agg(F.expr(agg_expr.format(kind=kind)))
        )

    return map_concurrently(plays.sparkSession, aggregate_by, KINDS)


def drop_cold_start_rows(plays: DataFrame, train: DataFrame) -> DataFrame:
    """Keep only the rows whose user and track both appear in ``train``."""
    return join_user_and_track_tables(
        plays, *aggregate_by_user_and_track(train, "true AS known"), "semi"
    )


def aggregate_track_stats(plays: DataFrame) -> DataFrame:
    """Count the distinct ``listeners`` and total ``plays`` of each track."""
    return plays.groupBy("track_id").agg(
        F.expr("count(DISTINCT user_id) AS listeners"), F.expr("sum(count) AS plays")
    )


def build_user_histories(plays: DataFrame) -> DataFrame:
    """Return each user's distinct ``tracks`` (most played first), ``n_tracks`` and total ``plays``.

    Plays are pre-aggregated per pair, so even the most active user has only one entry per track.
    """
    sorted_entries = "sort_array(collect_list(struct(-count AS fewest, track_id)))"
    return (
        pair_totals(plays)
        .groupBy("user_id")
        .agg(
            F.expr(f"{sorted_entries}.track_id AS tracks"),
            F.expr("count(*) AS n_tracks"),
            F.expr("sum(count) AS plays"),
        )
    )
