"""Finite-difference gradient checks for hand-written backpropagation."""

import numpy as np
import pytest


def assert_gradients(weights, gradients, loss_fn):
    """Assert that `gradients` match central differences of `loss_fn()` along a random direction per weight array."""
    rng, eps = np.random.default_rng(0), 1e-6
    assert gradients.keys() == weights.keys()
    for name, original in list(weights.items()):
        direction = rng.normal(size=original.shape)
        losses = []
        for sign in (1, -1):
            weights[name] = original + sign * eps * direction
            losses.append(loss_fn())
        weights[name] = original
        assert (losses[0] - losses[1]) / (2 * eps) == pytest.approx(
            (gradients[name] * direction).sum(), rel=1e-4
        ), name
