"""Test skewed joins, where one join key accounts for a large fraction of the rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from earshot.operators import skew
from earshot.operators.skew import (
    HotKeys,
    collect_distinct_values,
    skew_join,
    join_popular_keys,
    apply_bloom_filter,
)
from earshot.plans import served, stored_models
from tests.helpers import get_physical_plan, measure_shuffle_bytes


def skewed(spark):
    """Build a DataFrame where a third of the rows share one key and another third have null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id % 200 END AS key"
    return spark.range(0, 900, 1, 2).selectExpr(key_expr, "id DIV 6 AS payload")


def table(spark):
    return spark.range(0, 200, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(cramped, how):
    salted_df = skew_join(skewed(cramped), table(cramped), "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    expected_df = skewed(cramped).join(table(cramped), "key", how)
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


def test_hot_keys_are_spread_across_all_partitions(cramped):
    joined_df = skew_join(skewed(cramped), table(cramped), "key", "left")
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    for hot_key in (6, None):
        assert {
            partition_id for key, partition_id in key_partitions if key == hot_key
        } == {0, 1, 2}


def test_salted_distinct_aggregation_matches_collect_set(cramped):
    skewed_df = skewed(cramped)
    result_df = collect_distinct_values(
        skewed_df, "payload", "payloads", like=skewed_df
    )
    assert "_pieces" in get_physical_plan(result_df)
    expected_df = skewed_df.groupBy("key").agg(F.sort_array(F.collect_set("payload")))
    assert {key: sorted(values) for key, values in result_df.collect()} == dict(
        expected_df.collect()
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(cramped):
    df = cramped.range(400_000).selectExpr(
        "string(id DIV 2) AS key", "id DIV 2 % 2 AS odd"
    )
    keys_df = cramped.range(0, 200_000, 2).selectExpr("string(id) AS key")
    counts_by_parity = dict(
        apply_bloom_filter(df, keys_df).groupBy("odd").count().collect()
    )
    assert counts_by_parity[0] == 200_000
    assert counts_by_parity.get(1, 0) < 200


def test_bloom_filter_rejects_key_types_that_hash_differently(cramped):
    with pytest.raises(ValueError, match="not among the columns"):
        apply_bloom_filter(
            cramped.range(9), cramped.range(3).selectExpr("int(id) AS id")
        )


def test_sampling_detects_hot_key_among_many_keys(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id DIV 50) AS key")
    assert len(HotKeys.find(df, "key").pieces) == 1
    assert HotKeys.find(df, "key") is HotKeys.find(df, "key")


def test_bloom_filter_is_skipped_when_it_would_saturate(cramped, monkeypatch):
    monkeypatch.setattr(skew, "MOST_FILTER_KEYS", 100)
    assert "Broadcast" not in get_physical_plan(
        apply_bloom_filter(cramped.range(999), cramped.range(200))
    )


@pytest.mark.parametrize(
    "job",
    [
        served.ranking_metrics,
        served.drop_heard_from_lists,
        stored_models.stored_model_ranking_metrics,
    ],
)
def test_recommendations_join_held_out_pairs_without_broadcast(spark, messy, job):
    result_df = job(spark, messy)
    result_df.collect()
    user_join_pattern = (
        r"(\w+Join).*\nLeft keys \[1\]: \[user_id.*\n.*\nJoin type: (?:Inner|LeftOuter)"
    )
    assert set(re.findall(user_join_pattern, get_physical_plan(result_df))) == {
        "SortMergeJoin"
    }


def test_salt_bucket_count_does_not_grow_with_row_count(cramped):
    def count_salt_buckets(n_rows):
        df = cramped.range(n_rows).selectExpr("id % 4 AS key")
        return sum(HotKeys.find(df, "key").pieces.values())

    assert count_salt_buckets(2**22) <= count_salt_buckets(2**18) + 4


def test_small_table_is_broadcast_without_salting(spark):
    plan = get_physical_plan(skew_join(skewed(spark), table(spark), "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_skew_join_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed(spark), table(spark), "key", "full")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_popular_keys_matches_plain_join(cramped, how):
    skewed_df = skewed(cramped)
    lookup_df = table(cramped)
    joined_df = join_popular_keys(skewed_df, lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )


def test_rows_with_popular_keys_are_not_shuffled(cramped):
    key_expr = "if(id % 100 = 0, id, id % 20) AS key"
    skewed_df = cramped.range(0, 50_000, 1, 2).selectExpr(
        key_expr, "xxhash64(id) AS payload"
    )
    joined_df = join_popular_keys(skewed_df, table(cramped), "key", "left")
    assert measure_shuffle_bytes(cramped, joined_df.toArrow) < 50_000
