"""Test that jobs fitting both models partition the user-track pairs into blocks only once."""

from __future__ import annotations

from threading import Barrier

import pytest

from earshot.operators.alternating import PairBlocks
from earshot.plans.baselines import compare_models
from earshot.plans.publishing import publish_factor_tables


@pytest.mark.parametrize("job", [compare_models, publish_factor_tables])
def test_implicit_and_explicit_models_share_pair_blocks(spark, messy, monkeypatch, job):
    blocks_by_model, start_barrier = {}, Barrier(2)

    def record_blocks_and_interrupt(blocks, start, setting):
        blocks_by_model[setting.model] = blocks
        start_barrier.wait(60)
        raise InterruptedError

    monkeypatch.setattr(PairBlocks, "last_sweep", record_blocks_and_interrupt)
    with pytest.raises(InterruptedError):
        job(spark, messy)
    assert blocks_by_model["implicit"] is blocks_by_model["explicit"]
