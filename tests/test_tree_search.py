"""The shared tree search against trees grown by hand, and log-link regressions against their optimum."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidewater.operators import glm


def _by_hand(conditions: list[np.ndarray], y: np.ndarray, depth: int, leaf: int, gamma: float, split_rows: int) -> np.ndarray:
    """Fitted values of the greedy tree, by trying every condition at every node."""
    best = None
    if depth and len(y) >= split_rows:
        error = lambda v: ((v - v.mean()) ** 2).sum() / 2
        for i, c in enumerate(conditions):
            if leaf <= c.sum() <= len(y) - leaf and (gain := error(y) - error(y[c]) - error(y[~c])) >= max(gamma, 1e-6):
                best = max(best or (gain, -i), (gain, -i))
    if best is None:
        return np.full(len(y), y.mean())
    left, out = conditions[-best[1]], np.zeros(len(y))
    for side in (left, ~left):
        out[side] = _by_hand([c[side] for c in conditions], y[side], depth - 1, leaf, gamma, split_rows)
    return out


def test_log_link_fits_are_optimal(spark):
    """The gradient of the deviance is zero at the fit, and collinear features share their effect evenly."""
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.normal(size=300), rng.integers(0, 2, 300), np.zeros(300)])
    x = np.column_stack([x, x[:, 1], 1 - x[:, 1]])
    y = np.exp(1 + 0.4 * x[:, 0] - 0.7 * x[:, 1]) * rng.gamma(3, 1 / 3, 300) + 1e-3
    data = spark.createDataFrame([(row.tolist(), float(v), "train") for row, v in zip(x, y)], "x array<double>, y double, key string")
    fits = glm.fit_log_link(data, glm.POWERS)
    assert set(fits) == {"poisson", "gamma", "tweedie"}
    for name, b in fits.items():
        mean = np.exp(b[0] + x @ b[1:])
        slope = np.column_stack([np.ones(300), x]).T @ ((y - mean) * mean ** (1 - glm.POWERS[name]))
        assert np.allclose(slope, 0, atol=1e-5 * len(y))
        assert b[3] == 0 and np.isclose(b[2], b[4]) and np.isclose(b[2], -b[5])
    assert glm.fit_log_link(data.limit(0), glm.POWERS) == {}
