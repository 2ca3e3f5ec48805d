"""Tests that jobs return the same results after executor loss during a run."""

from __future__ import annotations

from dataclasses import replace

import pytest

from earshot.operators.alternating import Sweep
from earshot.plans import preparation, refits, samples, stored_models
from earshot.settings import EXPLICIT_CONFIG
from tests.helpers import assert_same_table, simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [preparation.encode_splits, samples.sample_by_user, stored_models.suggest_unheard],
)
def test_result_is_unchanged_when_shuffles_are_recomputed(cramped, messy, job):
    result_df = job(cramped, messy)
    expected = result_df.toArrow()
    simulate_executor_loss(cramped)
    assert_same_table(result_df.toArrow(), expected)


def test_refit_recovers_from_executor_loss_between_iterations(
    spark, messy, monkeypatch
):
    def refit():
        config = replace(EXPLICIT_CONFIG, iterations=2)
        return refits.explicit_warm_refit(spark, messy, setting=config).toArrow()

    def compute_losses_after_executor_failure(sweep):
        simulate_executor_loss(spark)
        return original_losses(sweep)

    expected, original_losses = refit(), Sweep.losses
    monkeypatch.setattr(Sweep, "losses", compute_losses_after_executor_failure)
    assert_same_table(refit(), expected)
