"""Test both power-of-2 summation methods against a double-precision reference."""

import numpy as np
import pytest

from pairmill.llm.powers import MASKED_SCORE, ODDS_SCALE, PowerSums, sigmoid


def assert_power_sums(weights, vectors, set_ids, by_bits):
    weights, vectors = weights.astype(np.float32), vectors.astype(np.float32)
    expected = [
        np.exp2(v.astype(float) @ weights[n]).sum() for v, n in zip(vectors, set_ids)
    ]
    np.testing.assert_allclose(
        PowerSums(weights, by_bits).of(vectors, set_ids), expected, rtol=1e-5
    )


@pytest.mark.parametrize("by_bits", [False, True])
@pytest.mark.parametrize("columns", [3, 64, 700])
def test_power_sums_use_assigned_weight_set(columns, by_bits):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(5, 4, columns))
    vectors = rng.normal(size=(1_000, 4))
    weights[2, -1, 2:], vectors[:, -1] = MASKED_SCORE, 1
    assert_power_sums(
        weights, vectors, np.sort(rng.integers(5, size=len(vectors))), by_bits
    )


@pytest.mark.parametrize("by_bits", [False, True])
@pytest.mark.parametrize("others", [-6, -80])
def test_power_sums_are_accurate_for_extreme_scores(others, by_bits):
    weights = np.array([[[1] + [0] * 63, [0] + [others] * 63]])
    scores = np.arange(-400, 120, 0.75)
    vectors = np.column_stack([scores, np.ones(len(scores))])
    assert_power_sums(weights, vectors, np.zeros(len(scores), int), by_bits)


def test_sigmoid_saturates_without_overflow():
    scaled_logits = np.array([-500, -2, 0, 500], np.float32) * ODDS_SCALE
    with np.errstate(over="raise"):
        assert sigmoid(scaled_logits) == pytest.approx([0, 1 / (1 + np.exp(2)), 0.5, 1])
