"""Incrementally load batches of new plays into versioned tables.

The first call creates a table in ``output_dir`` and later calls with the same directory update it.
Loads are idempotent: reapplying a batch has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.dictionaries import Dictionaries
from earshot.operators.plays import KINDS, PAIR_KEY, usable
from earshot.session import run_concurrently
from earshot.sources.outputs import Output, OutputDir
from earshot.sources.tables import DataLocation, read_table, read_tables
from earshot.sources.versions import VersionedTable

_EVENTS_SCHEMA = "event_id bigint, user_id string, track_id string, count bigint"
_TOTALS_SCHEMA = "user_id string, track_id string, count bigint, added bigint"
_SUM_EXPRESSIONS = {"count": "sum(count)", "added": "sum(added)"}
_DICTIONARY_SCHEMA = "kind string, label string, idx bigint, is_new boolean"


def merge_feed_into_totals(
    spark: SparkSession, data: DataLocation, *, output_dir: OutputDir = None
) -> DataFrame:
    """Merge the feed into play ``totals`` per user and track, initialized from the training split.

    New events are appended to ``events`` first and then applied to the totals. Each event is thus
    counted exactly once, even if it is redelivered or a run fails between the two steps.
    """
    output = Output.of(spark, "merge_feed_into_totals", data, output_dir)
    events = VersionedTable(output.child("events"), _EVENTS_SCHEMA)
    totals = VersionedTable(
        output.child("totals"), _TOTALS_SCHEMA, PAIR_KEY, _SUM_EXPRESSIONS
    )

    def initialize_totals() -> None:
        if totals.latest() < 0:
            train = usable(read_table(spark, data, "plays_train"))
            totals.commit(0, train.selectExpr("*", "0L AS added"))

    def append_new_events() -> None:
        incoming = usable(read_table(spark, data, "play_feed")).drop("played_at")
        # Ids tend to increase over time, so a range filter prunes most existing events from the join.
        id_range = (
            incoming.agg(agg_fn("event_id")).scalar() for agg_fn in (F.min, F.max)
        )
        existing = events.read().filter(F.col("event_id").between(*id_range))
        new_events = incoming.distinct().join(existing, "event_id", "anti")
        events.commit(max(events.latest(), 0) + 1, new_events)

    run_concurrently(spark, initialize_totals, append_new_events)
    pending = events.appended_after(totals.latest())
    totals.commit(
        events.latest(), pending.selectExpr(*PAIR_KEY, "count", "count AS added")
    )
    action_sql = (
        "CASE added WHEN 0 THEN 'kept' WHEN count THEN 'inserted' ELSE 'updated' END"
    )
    return totals.read().withColumn("action", F.expr(action_sql))


def extend_dictionaries(
    spark: SparkSession, data: DataLocation, *, output_dir: OutputDir = None
) -> DataFrame:
    """Assign indices to the feed's new users and tracks without changing existing indices.

    ``extended_dictionaries`` is initialized from the stored models; ``is_new`` flags later entries.
    """
    output = Output.of(spark, "extend_dictionaries", data, output_dir)
    table = VersionedTable(output.child("extended_dictionaries"), _DICTIONARY_SCHEMA)
    feed, *factors = read_tables(
        spark, data, "play_feed", "user_factors", "track_factors"
    )
    if table.latest() < 0:
        initial_mappings = {
            kind: df.selectExpr(f"{kind}_id AS label", "id AS idx", "false AS is_new")
            for kind, df in zip(KINDS, factors)
        }
        table.commit(0, Dictionaries(initial_mappings).entries())
    new_entries = Dictionaries.from_entries(table.read()).additions(feed).entries()
    table.commit(table.latest() + 1, new_entries.selectExpr("*", "true AS is_new"))
    return table.read()
