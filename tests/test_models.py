"""Behaviour of the fitted per-series models on planted signals."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from gearshift.operators import models as M


def seasonal_trend(n, seed=0):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 5000 + 12 * t + np.tile([300, -150, 80, -230], n // 4 + 1)[:n] + rng.normal(0, 10, n)


def test_holt_winters_short_series_uses_simple_smoothing():
    fc, method = M.holt_winters(np.array([10.0, 12.0, 11.0]), 3, 3)
    assert method == "simple_smoothing" and np.allclose(fc, fc[0])


def test_forest_learns_a_planted_signal_and_repeats():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(80, 6))
    y = 1000 + 300 * X[:, 0] - 200 * (X[:, 1] > 0)
    a = M.RegressionForest(n_trees=50).fit(X[:60], y[:60]).predict(X[60:])
    b = M.RegressionForest(n_trees=50).fit(X[:60], y[:60]).predict(X[60:])
    assert np.array_equal(a, b)
    assert np.abs(a - y[60:]).mean() < 0.5 * np.abs(y[:60].mean() - y[60:]).mean()


def test_network_is_deterministic_and_finite():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(50, 4))
    y = 7000 + 500 * X[:, 0]
    p1 = M.SmallMlp(max_epochs=200).fit(X[:40], y[:40]).predict(X[40:])
    p2 = M.SmallMlp(max_epochs=200).fit(X[:40], y[:40]).predict(X[40:])
    assert np.array_equal(p1, p2) and np.all(np.isfinite(p1))


def recursive_forest_predict(X, y, Xq, n_trees, max_depth=8, min_leaf=2, seed=42):
    """Brute force: grow each bootstrap tree node by node, recursively."""
    rng = np.random.default_rng(seed)
    n = len(y)
    total = np.zeros(len(Xq))
    for _ in range(n_trees):
        w = np.bincount(rng.integers(0, n, n), minlength=n).astype(float)

        def build(idx, depth):
            ws, ys = w[idx], y[idx]
            leaf = ("leaf", float(ws @ ys / ws.sum()))
            if depth >= max_depth or len(idx) < 2 * min_leaf:
                return leaf
            best = None
            tw, twy = ws.sum(), ws @ ys
            for pos in range(1, len(idx)):
                for f in range(X.shape[1]):
                    order = idx[np.argsort(X[idx, f], kind="mergesort")]
                    xs = X[order, f]
                    if not (xs[pos] > xs[pos - 1] and pos >= min_leaf and len(idx) - pos >= min_leaf):
                        continue
                    lw, lwy = w[order[:pos]].sum(), w[order[:pos]] @ y[order[:pos]]
                    g = lwy ** 2 / lw + (twy - lwy) ** 2 / (tw - lw)
                    if best is None or g > best[0] + 1e-9 * abs(best[0]):
                        best = (g, f, 0.5 * (xs[pos - 1] + xs[pos]))
            if best is None or best[0] <= twy ** 2 / tw + 1e-12:
                return leaf
            _, f, t = best
            go = X[idx, f] <= t
            return ("split", f, t, build(idx[go], depth + 1), build(idx[~go], depth + 1))

        tree = build(np.flatnonzero(w > 0), 0)
        for r, x in enumerate(Xq):
            node = tree
            while node[0] == "split":
                node = node[3] if x[node[1]] <= node[2] else node[4]
            total[r] += node[1]
    return total / n_trees


def test_forest_matches_recursive_growth():
    rng = np.random.default_rng(11)
    for n, p in [(30, 3), (45, 5)]:
        X = rng.normal(size=(n, p))
        X[:, -1] = np.round(X[:, -1])          # repeated values in one feature
        X[:5, 0] = X[5, 0]                      # a run of equal values
        y = 5000 + 800 * X[:, 0] + 300 * np.sin(X[:, 1]) + rng.normal(0, 50, n)
        got = M.RegressionForest(n_trees=12, max_depth=5).fit(X, y).predict(X)
        want = recursive_forest_predict(X, y, X, n_trees=12, max_depth=5)
        assert np.allclose(got, want, rtol=1e-9, atol=1e-6)


def test_forest_on_constant_target_and_tiny_input():
    X = np.arange(12, dtype=float).reshape(6, 2)
    assert np.allclose(M.RegressionForest(n_trees=5).fit(X, np.full(6, 7.0)).predict(X), 7.0)
    one = M.RegressionForest(n_trees=3).fit(X[:1], np.array([3.0])).predict(X[:2])
    assert np.allclose(one, 3.0)
