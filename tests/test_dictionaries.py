"""Tests for row numbering and dictionary encoding of IDs."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from earshot.operators.dictionaries import Dictionaries, UnseenIdError
from earshot.operators.frames import top_n_rows, create_literal_frame
from earshot.operators.numbering import number_rows
from earshot.plans.preparation import encode_splits, id_dictionaries

PAIRS_SCHEMA = "user_id string, track_id string"


@pytest.fixture(scope="module")
def plays(spark):
    return create_literal_frame(spark, zip("bbacdd", "xyzzzz"), PAIRS_SCHEMA)


@pytest.fixture(scope="module")
def dictionaries(plays):
    return Dictionaries.fit(plays)


def test_id_indices_match_string_indexer(plays, dictionaries):
    labels = [
        row.user_id for row in dictionaries.side("user").orderBy("user_idx").collect()
    ]
    assert labels == ["b", "d", "a", "c"]
    assert (
        labels
        == StringIndexer(inputCol="user_id", outputCol="number").fit(plays).labels
    )


def test_null_and_unseen_ids_are_skipped(spark, dictionaries):
    df = create_literal_frame(
        spark, [("a", "x"), ("zz", "x"), (None, "x"), ("a", "w")], PAIRS_SCHEMA
    )
    assert dictionaries.encode(df).collect() == [("a", "x", 2, 1)]


@pytest.mark.parametrize(
    ("pair", "fault"), [(("zz", "x"), "user_id 'zz'"), (("a", None), "track_id None")]
)
def test_strict_encoding_reports_invalid_id(spark, dictionaries, pair, fault):
    with pytest.raises(UnseenIdError, match=fault):
        dictionaries.encode(
            create_literal_frame(spark, [("a", "x"), pair], PAIRS_SCHEMA), strict=True
        )


def test_strict_encoding_accepts_only_known_ids(spark, plays, dictionaries, messy):
    assert dictionaries.encode(plays, strict=True).count() == 6
    with pytest.raises(UnseenIdError):
        encode_splits(spark, messy, strict=True)


def test_saved_dictionaries_round_trip_ids(spark, messy, output):
    id_dictionaries(spark, messy, output_dir=output.folder)
    loaded = Dictionaries.from_entries(output.read("dictionaries"))
    pairs = [("", "t001"), (" u001", ""), ("u001", "U001")]
    encoded_df = loaded.encode(create_literal_frame(spark, pairs, PAIRS_SCHEMA)).select(
        "user_idx", "track_idx"
    )
    assert (
        sorted(loaded.decode(encoded_df).select("user_id", "track_id").collect())
        == pairs
    )


def test_row_numbers_and_running_totals_span_range_partitions(cramped):
    df = cramped.range(0, 500, 1, 4).selectExpr("id", "id % 7 AS size")
    numbered = number_rows(df, [F.desc("size"), "id"], "place", weight="size")
    assert len(numbered.rows.inputFiles()) > 1

    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 7), row_id))
    sizes = [row_id % 7 for row_id in sorted_ids]
    assert set(numbered.rows.collect()) == set(
        zip(sorted_ids, sizes, range(500), accumulate(sizes))
    )
    assert (numbered.size, numbered.weight) == (500, sum(sizes))


def test_top_n_rows_ranks_input_with_fewer_than_n_rows(cramped):
    top_df = top_n_rows(cramped.range(0, 6, 1, 3), [F.desc("id")], 10)
    assert sorted(top_df.collect()) == [(1, 5), (2, 4), (3, 3), (4, 2), (5, 1), (6, 0)]
