"""Tests for aggregating neighbor votes by group."""

from __future__ import annotations

from collections import Counter
from random import Random

from earshot.operators import votes
from earshot.operators.frames import create_literal_frame
from tests.helpers import measure_shuffle_bytes


def test_votes_are_exact_and_each_history_is_shuffled_once_per_group(
    spark, monkeypatch
):
    monkeypatch.setattr(votes, "_GROUP_ENTRIES", 20_000)
    rng, results = Random(1), []
    histories = {user: rng.sample(range(300), 40) for user in range(150)}
    neighbors = {user: rng.sample(range(160), 100) for user in range(600)} | {
        -1: [],
        -2: [999],
    }
    neighbors_df = create_literal_frame(
        spark, neighbors.items(), "user int, neighbors array<bigint>"
    ).coalesce(1)
    histories_df = create_literal_frame(
        spark, histories.items(), "id bigint, tracks array<bigint>"
    )
    labels_df = spark.range(300).selectExpr("id AS track", "concat('t', id) AS label")

    def collect_top_tracks():
        ranked_df = votes.rank_tracks_by_votes(neighbors_df, histories_df, 100, 7)
        results.extend(
            votes.map_indices_to_labels(ranked_df, "tracks", 7, labels_df).collect()
        )

    assert measure_shuffle_bytes(spark, collect_top_tracks) < 600 * 100 * 8
    assert sorted(row.user for row in results) == sorted(neighbors)
    for row in results:
        vote_counts = Counter(
            track for user in neighbors[row.user] for track in histories.get(user, ())
        )
        expected = sorted(vote_counts.items(), key=lambda entry: (-entry[1], entry[0]))[
            :7
        ]
        assert list(zip(row.tracks, row.votes)) == [
            (f"t{track}", n) for track, n in expected
        ]
