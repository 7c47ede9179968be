"""Poisson, Gamma and Tweedie regression with a log link, by reweighted least squares.

Each round is one pass over the rows that adds up the weighted products of all
families at once; only these small matrices reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidewater.operators.linear import products_by_key

#: A family's variance is the mean to this power.
POWERS = {"poisson": 1.0, "gamma": 2.0, "tweedie": 1.5}
#: Rounds stop when no expected value moves by more than this share; directions below this share of the largest are collinear.
TOLERANCE, COLLINEAR = 1e-9, 1e-10


def least_norm(m: np.ndarray) -> np.ndarray:
    """(intercept, coefficients) of least squares from products of (1, features, target); of equal fits the smallest coefficients."""
    mean = m[0, 1:] / m[0, 0]
    spread = m[1:, 1:] - m[0, 0] * np.outer(mean, mean)
    values, vectors = np.linalg.eigh(spread[:-1, :-1])
    keep = values > COLLINEAR * max(values.max(initial=0), 1e-300)
    w = vectors[:, keep] @ ((vectors[:, keep].T @ spread[:-1, -1]) / values[keep])
    return np.append(mean[-1] - mean[:-1] @ w, w)


def fit_log_link(rows: DataFrame, powers: dict[str, float]) -> dict[str, np.ndarray]:
    """(intercept, coefficients) of each family in ``powers`` that minimise its deviance over ``rows`` (x, y above 0, key).

    No rows give no fits.
    """
    found: dict[str, np.ndarray] = {}
    open_fits = dict(powers)
    while open_fits:
        now = {name: found.get(name) for name in open_fits}

        def weigh(key: np.ndarray, x: np.ndarray, y: np.ndarray) -> Iterator[tuple]:
            for name, b in now.items():
                line = np.log(y) if b is None else b[0] + x @ b[1:]
                mean = np.exp(line)
                yield name, slice(None), mean ** (2 - powers[name]), line + (y - mean) / mean

        products = products_by_key(rows, weigh)
        if not products:
            return {}
        for name, m in products.items():
            new, old = least_norm(m), now[name]
            found[name] = new
            if old is not None:
                move = np.append(new[0] - old[0], new[1:] - old[1:])
                # The mean squared change of the linear predictor, from the same products.
                if move @ m[:-1, :-1] @ move <= m[0, 0] * TOLERANCE**2:
                    del open_fits[name]
    return found
