"""Exploratory analysis and data profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.vectors import is_finite, norm
from earshot.operators.frames import top_n_rows, fill_missing_groups, union_with_label
from earshot.operators.numbering import number_rows
from earshot.operators.plays import (
    KINDS,
    PAIR_KEY,
    build_user_histories,
    identified,
    join_user_and_track_tables,
    aggregate_by_user_and_track,
    aggregate_track_stats,
    usable,
)
from earshot.operators.skew import apply_bloom_filter
from earshot.sources.tables import (
    HELD_OUT_SPLITS,
    SPLITS,
    DataLocation,
    read_splits,
    read_table,
    read_tables,
    read_plays_with_lineage,
    read_train_and_held_out,
)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def preview_rows(
    spark: SparkSession, data: DataLocation, *, n_rows: int = 10
) -> DataFrame:
    """Return the first rows of a play file in their original export order."""
    plays = read_plays_with_lineage(spark, data).drop("place")
    sort_keys = [F.asc_nulls_last(name) for name in ("source_row", *PAIR_KEY, "count")]
    return top_n_rows(plays, sort_keys, n_rows)


def profile_splits(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each split's row, user and track counts and its play count range."""
    profile = read_splits(spark, data).groupBy("split")
    profile = profile.agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("count(DISTINCT track_id) AS n_tracks"),
        F.expr("min(count) AS min_count"),
        F.expr("max(count) AS max_count"),
    )
    return fill_missing_groups(profile, ["n_rows", "n_users", "n_tracks"], split=SPLITS)


def approx_profile_splits(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate each split's distinct users, tracks and pairs and its play count percentiles.

    Runs in a single pass and shuffles only small sketches, so prefer it for very large splits.
    """
    keys = {"n_users": ["user_id"], "n_tracks": ["track_id"], "n_pairs": PAIR_KEY}
    estimates = []
    for name, columns in keys.items():
        # Hash first, because the sketch would ignore empty-string ids.
        is_not_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in columns)
        )
        sketch = F.hll_sketch_agg(
            F.when(is_not_null, F.xxhash64(*columns)), _SKETCH_BITS
        )
        estimates.append(F.hll_sketch_estimate(sketch).alias(name))
    percentiles = F.expr(
        "percentile_approx(count, array(0.5, 0.9, 0.99)) AS percentiles"
    )

    profile = read_splits(spark, data).groupBy("split")
    profile = profile.agg(
        F.expr("count(*) AS n_rows"), *estimates, percentiles
    ).selectExpr(
        "* EXCEPT (percentiles)",
        "percentiles[0] AS count_p50",
        "percentiles[1] AS count_p90",
        "percentiles[2] AS count_p99",
    )
    return fill_missing_groups(profile, ["n_rows", *keys], split=SPLITS)


def play_count_histogram(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the play count distribution, which shows how much a count filter would remove."""
    plays = read_splits(spark, data).filter("count IS NOT NULL")
    histogram = plays.groupBy("split", "count").agg(
        F.expr("count(*) AS n_rows"), F.expr("count(DISTINCT user_id) AS n_users")
    )
    # Window partitions stay small: n distinct counts require on the order of n^2 plays.
    window = Window.partitionBy("split")
    cumulative_share = F.sum("n_rows").over(window.orderBy("count")) / F.sum(
        "n_rows"
    ).over(window)
    return histogram.withColumn("share_at_most", cumulative_share)


def user_split_membership(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flag which of the three splits each user appears in."""
    plays = read_splits(spark, data).filter("user_id IS NOT NULL")
    flags = [F.expr(f"any(split = '{split}') AS in_{split}") for split in SPLITS]
    membership = plays.groupBy("user_id").agg(*flags)
    return membership.selectExpr(
        "*", "in_train AND NOT in_validation AS train_not_validation"
    )


def split_leakage(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find held-out pairs that also appear in the training split and inflate evaluation metrics."""
    train, held_out = map(identified, read_train_and_held_out(spark, data))
    train = apply_bloom_filter(train, held_out.select(*PAIR_KEY)).selectExpr(
        "*", "'train' AS split"
    )
    plays = held_out.unionByName(train)
    count_exprs = [
        F.expr(f"count_if(split = '{split}') AS {split}") for split in SPLITS
    ]
    train_pairs = plays.groupBy(*PAIR_KEY).agg(*count_exprs).filter("train > 0")
    per_split = train_pairs.unpivot(
        [*PAIR_KEY, "train"], list(HELD_OUT_SPLITS), "split", "heldout_rows"
    )
    leaked = per_split.filter("heldout_rows > 0")
    return leaked.selectExpr("split", *PAIR_KEY, "train AS train_rows", "heldout_rows")


def cold_start_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the share of each held-out split with users or tracks unseen in training."""
    train, held_out = read_train_and_held_out(spark, data)
    held_out = join_user_and_track_tables(
        held_out, *aggregate_by_user_and_track(train, "true AS {kind}_seen"), "left"
    )
    outcome = """CASE WHEN user_id IS NULL OR track_id IS NULL THEN 'null_id'
                      WHEN user_seen AND track_seen THEN 'kept'
                      WHEN user_seen THEN 'track_unseen'
                      WHEN track_seen THEN 'user_unseen'
                      ELSE 'both_unseen' END AS outcome"""
    report = held_out.groupBy("split", F.expr(outcome)).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("count(DISTINCT track_id) AS n_tracks"),
    )
    return report.selectExpr(
        "*", "n_rows / sum(n_rows) OVER (PARTITION BY split) AS share"
    )


def user_histories(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List every user's tracks, most played first."""
    return build_user_histories(usable(read_table(spark, data, "plays_train")))


def track_popularity(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank all tracks by listener count, with the cumulative share of total plays."""
    track_stats = aggregate_track_stats(usable(read_table(spark, data, "plays_train")))
    ranked = number_rows(
        track_stats, [F.desc("listeners"), "track_id"], "place", weight="plays"
    )
    return ranked.rows.selectExpr(
        *track_stats.columns,
        "place + 1 AS pos",
        f"try_divide(running_plays, {ranked.weight}) AS cumulative_share",
    )


def factor_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile the stored vectors by dimension: total, invalid and zero counts, and norm statistics."""
    tables = read_tables(spark, data, "user_factors", "track_factors")
    columns = ["features", "count_features"]
    factors = union_with_label(
        "kind", {kind: table.select(columns) for kind, table in zip(KINDS, tables)}
    )
    vector_stats = factors.unpivot("kind", columns, "column_name", "vector").select(
        "kind",
        "column_name",
        F.expr("coalesce(array_size(vector), -1) AS dims"),
        F.when(is_finite("vector"), norm("vector")).alias("norm"),
    )
    return vector_stats.groupBy("kind", "column_name", "dims").agg(
        F.expr("count(*) AS n_vectors"),
        F.expr("count_if(norm IS NULL) AS n_broken"),
        F.expr("count_if(norm = 0) AS n_zero"),
        F.expr("min(norm) AS min_norm"),
        F.expr("avg(norm) AS mean_norm"),
        F.expr("max(norm) AS max_norm"),
    )
