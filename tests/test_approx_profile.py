"""Tests comparing the approximate data profile with exact counts."""

from __future__ import annotations

import pytest

from earshot.plans.exploration import approx_profile_splits
from tests import made_up


def test_estimates_are_close_to_exact_profile(spark, tmp_path):
    train_rows = [(f"u{n % 9001}", f"t{n % 701}", n % 1000, n) for n in range(60_000)]
    edge_case_rows = [
        ("", "", 0, 0),
        (None, "t", -3, 1),
        ("u", None, None, 2),
        ("", "", 0, 0),
    ]
    data = made_up.write_tables(
        tmp_path, plays_train=train_rows, plays_validation=edge_case_rows, plays_test=[]
    )
    profiles = {
        row.split: row[1:] for row in approx_profile_splits(spark, data).collect()
    }

    assert profiles["train"][0] == 60_000
    assert profiles["train"][1:4] == pytest.approx((9001, 701, 60_000), rel=0.03)
    assert profiles["train"][4:] == pytest.approx((500, 900, 990), abs=1)
    assert profiles["validation"] == (4, 2, 2, 1, 0, 0, 0)
    assert profiles["test"] == (0, 0, 0, 0, None, None, None)
