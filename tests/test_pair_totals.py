"""Tests for encoding plays and aggregating them by user-track pair."""

from __future__ import annotations

import pytest

from earshot.operators.dictionaries import Dictionaries
from earshot.operators.plays import pair_totals
from earshot.operators.training import TrainingSet
from earshot.session import KEY_ROWS
from earshot.sources.staging import stage
from tests.helpers import assert_same_table, measure_shuffle_bytes


def make_plays_df(spark, n_rows, user_expr, track_expr):
    columns = (
        f"{user_expr} AS user_id",
        f"string({track_expr}) AS track_id",
        "id % 7 + 1 AS count",
    )
    return stage(spark.range(0, n_rows, 1, 2).selectExpr(*columns))


def test_plays_are_shuffled_once_when_users_exceed_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 10_000)
    plays = make_plays_df(
        session, 100_000, "md5(string(id DIV 50))", "pmod(hash(id), 300)"
    )
    dictionaries = Dictionaries.fit(plays)

    single_shuffle_bytes = measure_shuffle_bytes(
        session, lambda: stage(plays.repartition(2, "user_id"))
    )
    assert (
        measure_shuffle_bytes(session, lambda: TrainingSet.of(plays, dictionaries))
        < 1.3 * single_shuffle_bytes
    )


@pytest.mark.parametrize("key_rows", [20, 10_000])
def test_totals_match_encode_then_aggregate_with_skewed_null_and_unseen_ids(
    spark, key_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(KEY_ROWS.setting, key_rows)
    user_expr = (
        "CASE id % 4 WHEN 0 THEN 'shared' WHEN 1 THEN NULL ELSE string(id DIV 30) END"
    )
    plays = make_plays_df(session, 1000, user_expr, "nullif(id % 9 + id DIV 950, 0)")
    dictionaries = Dictionaries.fit(plays.filter("user_id != '5' AND track_id != '9'"))

    expected = pair_totals(dictionaries.renumber(plays)).toArrow()
    assert expected.num_rows > 200
    assert_same_table(dictionaries.pair_totals(plays).toArrow(), expected)
