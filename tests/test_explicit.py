"""Tests that the explicit model fits synthetic play counts and its jobs report correct metrics."""

from __future__ import annotations

from collections import Counter
from math import floor, sqrt
from statistics import pstdev

import numpy as np
import pytest

from earshot.operators.models import FactorModel
from earshot.plans import explicit
from earshot.settings import EXPLICIT_CONFIG
from tests import made_up
from tests.helpers import brute_force_top_k, root_mean_square, group_tracks_by_user
from tests.made_up import get_valid_plays

TRAIN = get_valid_plays("plays_train")
TRAIN_TRACKS_BY_USER = group_tracks_by_user(TRAIN)
TRACKS = set().union(*TRAIN_TRACKS_BY_USER.values())


def get_scorable_plays(split):
    return [
        row
        for row in get_valid_plays(f"plays_{split}")
        if row[0] in TRAIN_TRACKS_BY_USER and row[1] in TRACKS
    ]


def assert_good_predictions(rows, reported_rmse):
    expected_rmse = root_mean_square(row.prediction - row["count"] for row in rows)
    assert all(row.prediction >= 0 and row.prediction.is_integer() for row in rows)
    assert {row.split_rmse for row in rows} == {reported_rmse}
    assert reported_rmse == pytest.approx(expected_rmse)
    assert expected_rmse < pstdev(row["count"] for row in rows) / 2


def test_holdout_predictions_beat_mean_baseline(spark, messy, output):
    rows = explicit.explicit_model_run(spark, messy, output_dir=output.folder).collect()
    report = output.noted("explicit_model_run")
    assert (report["rank"], report["reg_param"]) == (10, 0.4)
    for split in ("validation", "test"):
        split_rows = [row for row in rows if row.split == split]
        assert Counter(row[1:4] for row in split_rows) == Counter(
            get_scorable_plays(split)
        )
        assert_good_predictions(split_rows, report[f"{split}_rmse"])


def test_single_file_holdout_predicts_null_only_for_cold_starts(
    spark, tmp_path, output
):
    plays = TRAIN + [(f"passer-by {i}", "t001", 1) for i in range(20)]
    input_rows = [
        (*play, 0) for play in [*plays, (None, "t001", 1), ("u001", "t001", 0)]
    ]
    data = {
        "plays_train": made_up.write_table(
            tmp_path / "any.parquet", "plays_train", input_rows
        )
    }
    rows = explicit.explicit_holdout_run(
        spark, data, output_dir=output.folder
    ).collect()

    held_out = Counter(row[1:4] for row in rows)
    assert held_out <= Counter(plays)
    train_users, train_tracks, _ = map(set, zip(*(Counter(plays) - held_out)))
    cold_starts = [
        row
        for row in rows
        if row.user_id not in train_users or row.track_id not in train_tracks
    ]
    assert cold_starts and cold_starts == [
        row for row in rows if row.prediction is None
    ]

    report = output.noted("explicit_holdout_run")
    assert report["n_train"] == len(plays) - len(rows)
    for split in ("validation", "test"):
        split_rows = [row for row in rows if row.split == split]
        assert report[f"n_{split}"] == len(split_rows)
        assert abs(len(split_rows) - len(plays) / 5) < 2 * sqrt(len(plays))
        assert_good_predictions(
            [row for row in split_rows if row not in cold_starts],
            report[f"{split}_rmse"],
        )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_reloaded_model_reproduces_reported_rmse(request, session, messy, output):
    spark = request.getfixturevalue(session)
    rows = explicit.explicit_factors(spark, messy, output_dir=output.folder).collect()
    model = FactorModel.load(output.child("model"))
    assert model.setting == EXPLICIT_CONFIG
    assert sorted(model.entries().collect()) == sorted(rows)

    user_factors = dict(model.users.collect())
    track_factors = dict(model.tracks.collect())
    assert (user_factors.keys(), track_factors.keys()) == (
        TRAIN_TRACKS_BY_USER.keys(),
        TRACKS,
    )
    plays = get_scorable_plays("validation")
    expected_rmse = root_mean_square(
        floor(abs(np.dot(user_factors[user], track_factors[track])) + 0.5) - count
        for user, track, count in plays
    )
    assert output.noted("explicit_factors")["validation_rmse"] == pytest.approx(
        expected_rmse
    )
    assert expected_rmse < pstdev(count for _, _, count in plays) / 2


def test_single_user_recommendations_are_top_unplayed_tracks(spark, messy, output):
    recommendations_df = explicit.explicit_user_suggestions(
        spark, messy, k=999, output_dir=output.folder
    )
    rows = sorted(recommendations_df.collect())
    rows_per_user = Counter(user for user, _, _ in TRAIN)
    user = sorted(rows_per_user, key=lambda user: (-rows_per_user[user], user))[13]
    assert {row.user_id for row in rows} == {user}
    assert {
        row.track_id for row in output.read("history").collect()
    } == TRAIN_TRACKS_BY_USER[user]

    vectors = {row.track_id: row.track_vector for row in rows}
    assert vectors.keys() == TRACKS - TRAIN_TRACKS_BY_USER[user]
    expected_ranking = enumerate(
        brute_force_top_k(rows[0].user_vector, vectors, 999), start=1
    )
    for row, (pos, (track, score)) in zip(rows, expected_ranking):
        assert (row.pos, row.track_id, row.score) == (pos, track, pytest.approx(score))

    top_ten = sorted(explicit.explicit_user_suggestions(spark, messy).collect())
    assert [row.track_id for row in top_ten] == [row.track_id for row in rows[:10]]
