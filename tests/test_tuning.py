"""Test hyperparameter grid construction and model config validation."""

from __future__ import annotations

import pytest
from earshot.operators.ranking import RankingEvaluator
from earshot.settings import (
    WIDE_IMPLICIT_RANKS,
    ModelConfig,
    build_explicit_grid,
    build_implicit_grid,
)
from tests.made_up import NUM_GENRES, get_valid_plays

# A rank-1 model cannot separate genre preferences, so the higher rank must score best.
GRID = {"ranks": (NUM_GENRES, 1), "reg_params": (0.1,), "alphas": (5,)}


def test_grids_contain_all_configs_in_tie_break_order():
    assert (
        len(build_implicit_grid()),
        len(build_implicit_grid(WIDE_IMPLICIT_RANKS)),
    ) == (27, 36)
    assert build_implicit_grid()[:2] == [
        ModelConfig(10, 0.1, 1.0, 10),
        ModelConfig(10, 0.1, 5.0, 10),
    ]
    assert len(build_explicit_grid()) == 20
    assert build_explicit_grid()[:2] == [
        ModelConfig(8, 0.2, None, 5),
        ModelConfig(10, 0.2, None, 5),
    ]


@pytest.mark.parametrize(
    "parameters", [(0, 0.1, 1.0, 1), (1, 0.0, 1.0, 1), (1, 0.1, -1.0, 1)]
)
def test_model_config_rejects_invalid_hyperparameters(parameters):
    with pytest.raises(ValueError):
        ModelConfig(*parameters)
