from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tidewater.plans import store_models as SM


def _design(pdf, fit):
    cols = []
    names = []
    for c in SM.NUMERIC:
        m = fit[c].mean()
        filled_fit = fit[c].fillna(m)
        s = filled_fit.std(ddof=0)
        x = pdf[c].fillna(m)
        cols.append(((x - m) / s).to_numpy() if s else np.zeros(len(pdf)))
        names.append(c)
    for c in SM.CATEGORICAL:
        cats = sorted(fit[c].dropna().unique())
        for v in cats[1:]:
            cols.append((pdf[c] == v).astype(float).to_numpy())
    return np.column_stack(cols)


def _ridge(X, y, alpha):
    mx, my = X.mean(0), y.mean()
    Xc, yc = X - mx, y - my
    A = Xc.T @ Xc + alpha * np.eye(X.shape[1])
    w = np.linalg.lstsq(A, Xc.T @ yc, rcond=None)[0]
    return my - mx @ w, w


def _r2(y, yhat):
    return 1 - ((y - yhat) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_regression_matches_numpy(spark, mid_dir):
    feats = SM._features_with_key(spark, mid_dir).toPandas()
    h = feats._key.map(lambda k: hashlib.md5(f"42:{k}".encode()).hexdigest())
    order = sorted(range(len(feats)), key=lambda i: (h.iloc[i], feats._key.iloc[i]))
    n_test = math.ceil(0.2 * len(feats))
    test_idx = set(order[:n_test])
    is_test = np.array([i in test_idx for i in range(len(feats))])
    train, test = feats[~is_test], feats[is_test]
    Xtr, Xte = _design(train, train), _design(test, train)
    out = {r.model: r for r in SM.store_sales_regression(spark, mid_dir).collect()}
    for name, alpha in (("linear", 0.0), ("ridge", 1.0)):
        b, w = _ridge(Xtr, train.weekly_sales.to_numpy(), alpha)
        r = out[name]
        assert r.n_test == n_test and r.p == Xtr.shape[1]
        assert r.r2_train == pytest.approx(_r2(train.weekly_sales.to_numpy(), b + Xtr @ w), abs=1e-6)
        assert r.r2_test == pytest.approx(_r2(test.weekly_sales.to_numpy(), b + Xte @ w), abs=1e-6)
    assert out["linear"].r2_train >= out["ridge"].r2_train - 1e-12


def test_cross_validation_matches_numpy(spark, small_dir):
    feats = SM._features_with_key(spark, small_dir).toPandas()
    order = ["store", "year", "month", "day", "weekly_sales", "holiday_flag", "temperature", "fuel_price", "cpi",
             "unemployment", "_key"]
    data = feats.sort_values(order, na_position="first").reset_index(drop=True)
    X, y = _design(data, data), data.weekly_sales.to_numpy()
    got = {r.k: r for r in SM.store_sales_cross_validation(spark, small_dir, 3, 8).collect()}
    n = len(data)
    for k in range(3, 9):
        bounds = SM._fold_bounds(n, k)
        lo, scores = 0, []
        for hi in bounds:
            mask = np.zeros(n, bool)
            mask[lo:hi] = True
            b, w = _ridge(X[~mask], y[~mask], 1.0)
            scores.append(_r2(y[mask], b + X[mask] @ w))
            lo = hi
        assert got[k].mean_r2 == pytest.approx(np.mean(scores), abs=1e-6)
        assert got[k].std_r2 == pytest.approx(np.std(scores), abs=1e-6)
    assert sum(r.best for r in got.values()) <= 1
