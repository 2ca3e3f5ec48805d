"""Data preparation jobs that validate raw play files and encode ids as integer indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.dictionaries import Dictionaries
from earshot.operators.plays import PAIR_KEY, identified, with_status
from earshot.session import run_concurrently
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.tables import (
    HELD_OUT_SPLITS,
    SPLITS,
    DataLocation,
    read_splits,
    read_table,
    read_plays_with_lineage,
    read_train_and_held_out,
)


def load_plays(
    spark: SparkSession, data: DataLocation, *, output_dir: OutputDir = None
) -> DataFrame:
    """Load the three splits into one table and quarantine invalid rows.

    Writes ``plays``, partitioned by split, and ``quarantine``. Returns every row with its status.
    """
    output = Output.of(spark, "load_plays", data, output_dir)
    plays = with_status(read_splits(spark, data))
    valid_plays, invalid_plays = run_concurrently(
        spark,
        lambda: output.table(
            "plays", plays.filter("status = 'ok'").drop("status"), "split"
        ),
        lambda: output.table("quarantine", plays.filter("status != 'ok'")),
    )
    return valid_plays.selectExpr("*", "'ok' AS status").unionByName(invalid_plays)


def drop_single_plays(
    spark: SparkSession, data: DataLocation, *, least_count: int = 2
) -> DataFrame:
    """Keep rows with at least ``least_count`` plays, since a single play is a weak signal."""
    return (
        read_plays_with_lineage(spark, data)
        .filter(F.col("count") >= least_count)
        .drop("place")
    )


def id_dictionaries(
    spark: SparkSession, data: DataLocation, *, output_dir: OutputDir = None
) -> DataFrame:
    """Index the training users and tracks by descending frequency and write ``dictionaries``."""
    entries = Dictionaries.fit(read_table(spark, data, "plays_train")).entries()
    output = Output.of(spark, "id_dictionaries", data, output_dir)
    return output.table("dictionaries", entries, partition_by="kind")


def encode_splits(
    spark: SparkSession, data: DataLocation, *, strict: bool = False
) -> DataFrame:
    """Add user and track indices, fitted on the training split, to all three splits.

    Rows with a null or unseen id are dropped, or raise an error if ``strict`` is set.
    """
    plays = read_splits(spark, data)
    return Dictionaries.fit(plays.filter("split = 'train'")).encode(plays, strict)


def compact_plays(
    spark: SparkSession, data: DataLocation, *, output_dir: OutputDir = None
) -> DataFrame:
    """Write integer-encoded plays for tools that do not support string ids, and read them back.

    Writes ``numbered_plays`` and their ``dictionaries``. Returns the rows that have both ids,
    decoded from the written tables.
    """
    output = Output.of(spark, "compact_plays", data, output_dir)
    plays = identified(read_table(spark, data, "plays_train"))
    dictionaries = Dictionaries.fit(plays)
    entries, encoded_plays = run_concurrently(
        spark,
        lambda: output.table(
            "dictionaries", dictionaries.entries(), partition_by="kind"
        ),
        lambda: output.table(
            "numbered_plays", dictionaries.encode(plays).drop(*PAIR_KEY)
        ),
    )
    decoded_plays = Dictionaries.from_entries(entries).decode(encoded_plays)
    return decoded_plays.select(*plays.columns, "user_idx", "track_idx")


def unseen_id_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List held-out ids that are missing from the training split and would fail strict encoding."""
    plays = read_splits(spark, data).selectExpr(
        "split", "user_id AS user", "track_id AS track"
    )
    labels = plays.unpivot("split", None, "kind", "label").filter("label IS NOT NULL")
    count_exprs = [
        F.expr(f"count_if(split = '{split}') AS {split}") for split in SPLITS
    ]
    unseen_ids = labels.groupBy("kind", "label").agg(*count_exprs).filter("train = 0")
    counts_by_split = unseen_ids.unpivot(
        ["kind", "label"], list(HELD_OUT_SPLITS), "split", "n_rows"
    )
    return counts_by_split.filter("n_rows > 0").select(
        "split", "kind", "label", "n_rows"
    )


def ground_truth_lists(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each held-out user's ground-truth track indices in ascending order, with duplicates.

    Duplicates are pre-aggregated into one row with a count and expanded only in the final list.
    """
    train, held_out = read_train_and_held_out(spark, data)
    pair_counts = held_out.groupBy("split", *PAIR_KEY).agg(
        F.expr("int(count(*)) AS copies")
    )
    encoded_pairs = Dictionaries.fit(train).encode(pair_counts)
    track_counts_sql = "sort_array(collect_list(struct(track_idx, copies)))"
    items_sql = f"flatten(transform({track_counts_sql}, run -> array_repeat(run.track_idx, run.copies)))"
    return encoded_pairs.groupBy("split", "user_id", "user_idx").agg(
        F.expr(f"{items_sql} AS true_items"), F.expr("count(*) AS n_distinct")
    )
