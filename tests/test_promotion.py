"""Tests that a retrained model is promoted only if it outperforms the stored model."""

from __future__ import annotations

from dataclasses import replace

import pytest

from earshot.operators.models import FactorModel
from earshot.plans.publishing import retrain_and_promote
from earshot.settings import IMPLICIT_CONFIG
from earshot.sources.outputs import Output
from earshot.sources.tables import TABLE_COLUMNS, resolve_table_path
from tests.helpers import average_precision, brute_force_top_k, group_tracks_by_user
from tests.made_up import (
    NUM_GENRES,
    TABLES,
    get_valid_plays,
    get_valid_vectors,
    write_table,
)


def test_better_model_is_promoted_and_stays_current_until_outperformed(
    spark, messy, tmp_path, output
):
    options = {
        "setting": replace(IMPLICIT_CONFIG, rank=NUM_GENRES, iterations=2),
        "output_dir": output.folder,
    }
    rows = retrain_and_promote(spark, messy, k=40, **options).collect()
    report = output.noted("retrain_and_promote")
    assert report["promoted"] and report["new_map"] > report["stored_map"]

    model = FactorModel.load(Output(spark, report["current"]))
    user_factors = dict(model.users.collect())
    track_factors = dict(model.tracks.collect())
    events = [event[1:4] for event in TABLES["play_feed"] if None not in event[1:4]]
    plays = get_valid_plays("plays_train") + [
        event for event in events if event[2] >= 1
    ]
    assert (user_factors.keys(), track_factors.keys()) == tuple(
        set(ids) for ids in list(zip(*plays))[:2]
    )

    held_out = get_valid_plays("plays_validation")
    ground_truth = group_tracks_by_user(
        play
        for play in held_out
        if play[0] in user_factors and play[1] in track_factors
    )
    stored_user_factors, stored_track_factors = (
        get_valid_vectors(kind, "features") for kind in ("user", "track")
    )
    assert sorted(row.user_id for row in rows) == sorted(ground_truth)
    for user, recommended, new_ap, stored_ap, promoted in rows:
        assert promoted and recommended == [
            track
            for track, _ in brute_force_top_k(user_factors[user], track_factors, 40)
        ]
        assert new_ap == pytest.approx(
            average_precision(recommended, ground_truth[user])
        )
        if user in stored_user_factors:
            stored_recommendations = [
                track
                for track, _ in brute_force_top_k(
                    stored_user_factors[user], stored_track_factors, 40
                )
            ]
            assert stored_ap == pytest.approx(
                average_precision(stored_recommendations, ground_truth[user])
            )
        else:
            assert stored_ap is None

    # With no overlapping users, there is no evidence that the new model is better.
    data = {table: resolve_table_path(messy, table) for table in TABLE_COLUMNS}
    data["user_factors"] = write_table(tmp_path / "nobody.parquet", "user_factors", [])
    assert not retrain_and_promote(spark, data, **options).first().promoted
    assert output.noted("retrain_and_promote")["current"] == report["current"]
