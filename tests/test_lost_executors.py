"""Test that jobs can recompute all executor-side state after executor loss."""

from __future__ import annotations

import pytest

from skyledger.operators.blocks import RowBlocks
from skyledger.plans import (
    delay_effects,
    delay_prediction,
    delay_screening,
    network,
    segments,
)
from tests.support.compare import assert_same_rows
from tests.support.outage import simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        network.unmapped_cities,
        delay_screening.score_roc_curve,
        delay_prediction.classifier_roc_curve,
        delay_effects.delay_logit_inference,
        segments.segment_profiles,
    ],
)
def test_executor_loss_between_passes_does_not_change_results(
    spark, awkward_dir, monkeypatch, job
):
    expected = job(spark, awkward_dir).collect()
    original_total = RowBlocks.total

    def total_after_executor_loss(blocks, block_fn):
        simulate_executor_loss(spark)
        return original_total(blocks, block_fn)

    monkeypatch.setattr(RowBlocks, "total", total_after_executor_loss)
    result_df = job(spark, awkward_dir)
    simulate_executor_loss(spark)

    assert_same_rows(result_df.collect(), expected)
