"""Per-series model fits used inside grouped Spark tasks.

Each function works on one short series (tens of rows) held by one task of a
``groupBy(keys).applyInPandas`` stage; Spark distributes the series.  Inputs
are sorted by period inside the task and every random draw is seeded, so the
result does not depend on partitioning.
"""

from __future__ import annotations

import itertools

import numpy as np

# ------------------------------------------------------------------ smoothing


def seasonal_naive(train: np.ndarray, horizon: int, season_length: int = 4) -> np.ndarray:
    """Repeat the last ``season_length`` values in a cycle (the last value if shorter)."""
    m = max(1, min(season_length, len(train)))
    tail = np.asarray(train, dtype=float)[-m:]
    return np.array([tail[h % m] for h in range(horizon)], dtype=float)


def simple_smoothing_level(train: np.ndarray, alpha: float = 0.35) -> float:
    """Final level of simple exponential smoothing started at the first value."""
    level = float(train[0])
    for value in train[1:]:
        level = alpha * float(value) + (1 - alpha) * level
    return level


def _fit_states(y: np.ndarray, step, n_params: int, k: int):
    """Least-squares initial states of a linear smoothing recursion, for many
    parameter sets at once.

    The state is carried as an affine map of the unknown initial state
    ``x0``: an array ``(P, k, k + 1)`` of coefficients and a constant.  One
    pass over ``y`` gives the one-step predictions as affine maps, so each
    parameter set's best ``x0`` is a least-squares solve (batched through
    the pseudo-inverse).  ``step(state, y_t)`` returns
    ``(prediction (P, k+1), new state)``.  Returns the sums of squared
    one-step errors ``(P,)`` and the final states ``(P, k)``.
    """
    state = np.zeros((n_params, k, k + 1))
    state[:, :, :k] = np.eye(k)
    preds = []
    for value in y:
        pred, state = step(state, float(value))
        preds.append(pred)
    P = np.stack(preds, axis=1)                      # (P, n, k+1)
    A, c = P[:, :, :k], P[:, :, k]
    x0 = np.einsum("pkn,pn->pk", np.linalg.pinv(A), y[None, :] - c)
    resid = y[None, :] - (np.einsum("pnk,pk->pn", A, x0) + c)
    final = np.einsum("pjk,pk->pj", state[:, :, :k], x0) + state[:, :, k]
    return np.einsum("pn,pn->p", resid, resid), final


def _unit(state: np.ndarray) -> np.ndarray:
    e = np.zeros(state.shape[2])
    e[-1] = 1.0
    return e


def _hw_step(alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray):
    a, b, g = alpha[:, None], beta[:, None], gamma[:, None]

    def step(state, value):
        level, trend, season = state[:, 0], state[:, 1], state[:, 2]
        y = value * _unit(state)[None, :]
        new_level = a * (y - season) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        new_season = g * (y - new_level) + (1 - g) * season
        new_state = np.concatenate([new_level[:, None], new_trend[:, None], state[:, 3:], new_season[:, None]],
                                   axis=1)
        return level + trend + season, new_state
    return step


def _ses_step(alpha: np.ndarray):
    a = alpha[:, None]

    def step(state, value):
        level = state[:, 0]
        new_level = a * (value * _unit(state)[None, :]) + (1 - a) * level
        return level, new_level[:, None, :]
    return step


def _best(sse: np.ndarray) -> int:
    return int(np.flatnonzero(sse <= sse.min() + 1e-9)[0])


def holt_winters(train: np.ndarray, horizon: int, season_length: int = 4) -> tuple[np.ndarray, str]:
    """Additive trend and seasonal smoothing with fitted parameters.

    Smoothing parameters come from a coarse-to-fine grid search (all
    candidates evaluated together); for each candidate the initial level,
    trend and seasonal states are the least-squares solution, since the
    one-step errors are linear in them.  With fewer than two seasons of data
    it fits simple smoothing instead; on a numeric failure it falls back to
    the seasonal naive forecast.  Returns the forecast and the method used.
    """
    y = np.asarray(train, dtype=float)
    n = len(y)
    m = max(1, min(season_length, n))
    try:
        if n >= 2 * m and m >= 2:
            coarse = np.linspace(0.05, 0.95, 7)
            grid = np.array(list(itertools.product(coarse, coarse, coarse)))
            sse, final = _fit_states(y, _hw_step(grid[:, 0], grid[:, 1], grid[:, 2]), len(grid), 2 + m)
            i = _best(sse)
            fine_axes = [np.clip(np.linspace(p - 0.1, p + 0.1, 5), 0.01, 0.99) for p in grid[i]]
            fine = np.array(list(itertools.product(*fine_axes)))
            sse2, final2 = _fit_states(y, _hw_step(fine[:, 0], fine[:, 1], fine[:, 2]), len(fine), 2 + m)
            j = _best(sse2)
            state = final2[j] if sse2[j] < sse[i] - 1e-9 else final[i]
            level, trend, seasons = state[0], state[1], state[2:]
            out = np.array([level + (h + 1) * trend + seasons[h % m] for h in range(horizon)])
            if not np.all(np.isfinite(out)):
                raise FloatingPointError("non-finite forecast")
            return out, "holt_winters"
        if n >= 2:
            alphas = np.linspace(0.01, 0.99, 50)
            sse, final = _fit_states(y, _ses_step(alphas), len(alphas), 1)
            return np.full(horizon, float(final[_best(sse)][0])), "simple_smoothing"
        return np.full(horizon, float(y[-1])), "last_value"
    except (np.linalg.LinAlgError, FloatingPointError, ValueError):
        return seasonal_naive(y, horizon, m), "seasonal_naive_fallback"


# ------------------------------------------------------------------ forest


# Relative difference below which two split gains are treated as a tie.
TIE = 1e-9


class RegressionForest:
    """Bagged regression trees: bootstrap samples, squared error, every
    feature tried at each split (Breiman's bagging; no feature subsampling).

    All trees grow together, one depth level at a time: the (tree, sample)
    pairs of every open node are sorted by node and feature value, and
    running sums give every candidate split's gain in a few array
    operations per feature.  A split needs ``min_leaf`` distinct samples on
    each side and a strictly positive gain.  Gains within a relative ``TIE``
    of each other count as equal (running sums round differently per
    feature); ties go to the earliest position in sorted order, then to the
    first feature.
    """

    def __init__(self, n_trees: int = 300, max_depth: int = 8, min_leaf: int = 2, seed: int = 42):
        self.n_trees, self.max_depth, self.min_leaf, self.seed = n_trees, max_depth, min_leaf, seed
        self.nodes: tuple[np.ndarray, ...] = ()

    def fit(self, X: np.ndarray, y: np.ndarray) -> "RegressionForest":
        X = np.asarray(X, dtype=float)
        y = np.asarray(y, dtype=float)
        n, n_feat = X.shape
        rng = np.random.default_rng(self.seed)
        weights = np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(self.n_trees)])
        rank = np.empty((n, n_feat), dtype=np.int64)
        for f in range(n_feat):
            rank[np.argsort(X[:, f], kind="mergesort"), f] = np.arange(n)

        cap = self.n_trees * (2 ** (self.max_depth + 1))
        feat = np.full(cap, -1, dtype=np.int64)
        thr = np.zeros(cap)
        left = np.zeros(cap, dtype=np.int64)
        right = np.zeros(cap, dtype=np.int64)
        value = np.zeros(cap)

        tree_of, sample = np.nonzero(weights > 0)
        w = weights[tree_of, sample].astype(float)
        node = tree_of.copy()
        open_nodes = np.arange(self.n_trees)
        n_nodes = self.n_trees
        for depth in range(self.max_depth + 1):
            if len(open_nodes) == 0:
                break
            slot = np.full(n_nodes, -1, dtype=np.int64)
            slot[open_nodes] = np.arange(len(open_nodes))
            loc = slot[node]
            sw = np.bincount(loc, weights=w, minlength=len(open_nodes))
            swy = np.bincount(loc, weights=w * y[sample], minlength=len(open_nodes))
            cnt = np.bincount(loc, minlength=len(open_nodes))
            value[open_nodes] = swy / sw
            split = np.zeros(len(open_nodes), dtype=bool)
            if depth < self.max_depth:
                gain, f_best, t_best = self._best_splits(X, y, rank, sample, w, loc, sw, swy, cnt)
                split = np.isfinite(gain) & (gain > swy ** 2 / sw + 1e-12)
                parents = open_nodes[split]
                kids = n_nodes + 2 * np.arange(len(parents))
                feat[parents], thr[parents] = f_best[split], t_best[split]
                left[parents], right[parents] = kids, kids + 1
                n_nodes += 2 * len(parents)
            keep = split[loc]
            tree_of, sample, w, node = tree_of[keep], sample[keep], w[keep], node[keep]
            go_left = X[sample, feat[node]] <= thr[node]
            node = np.where(go_left, left[node], right[node])
            open_nodes = np.arange(n_nodes - 2 * int(split.sum()), n_nodes)
        self.nodes = (feat[:n_nodes], thr[:n_nodes], left[:n_nodes], right[:n_nodes], value[:n_nodes])
        return self

    def _best_splits(self, X, y, rank, sample, w, loc, sw, swy, cnt):
        """Best (gain, feature, threshold) of every open node; gain is -inf
        where no split leaves ``min_leaf`` distinct samples on both sides."""
        m = len(sw)
        best_gain = np.full(m, -np.inf)
        best_pos = np.full(m, np.iinfo(np.int64).max)
        best_feat = np.full(m, -1, dtype=np.int64)
        best_thr = np.zeros(m)
        idx = np.arange(len(loc))
        for f in range(X.shape[1]):
            order = np.lexsort((rank[sample, f], loc))
            seg = loc[order]
            xs = X[sample[order], f]
            ws = w[order]
            cw = np.cumsum(ws)
            cwy = np.cumsum(ws * y[sample[order]])
            first = np.r_[True, seg[1:] != seg[:-1]]
            starts = np.flatnonzero(first)
            seg_start = starts[np.cumsum(first) - 1]
            left_w = cw - (cw - ws)[seg_start]
            left_wy = cwy - (cwy - ws * y[sample[order]])[seg_start]
            pos = idx - seg_start + 1
            same_next = np.r_[seg[1:] == seg[:-1], False]
            next_x = np.r_[xs[1:], np.inf]
            ok = same_next & (next_x > xs) & (pos >= self.min_leaf) & (cnt[seg] - pos >= self.min_leaf)
            tw, twy = sw[seg], swy[seg]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = left_wy ** 2 / left_w + (twy - left_wy) ** 2 / (tw - left_w)
            gain = np.where(ok, gain, -np.inf)
            seg_max = np.maximum.reduceat(gain, starts)
            top = seg_max[np.cumsum(first) - 1]
            hit = np.flatnonzero(np.isfinite(gain) & (gain >= top - TIE * np.abs(top)))
            nodes_hit, first_hit = np.unique(seg[hit], return_index=True)
            at = hit[first_hit]
            g, p, old = gain[at], pos[at], best_gain[nodes_hit]
            margin = TIE * np.abs(np.where(np.isfinite(old), old, 0.0))
            better = (g > old + margin) | ((g >= old - margin) & (p < best_pos[nodes_hit]))
            upd, at = nodes_hit[better], at[better]
            best_gain[upd], best_pos[upd], best_feat[upd] = gain[at], pos[at], f
            best_thr[upd] = 0.5 * (xs[at] + next_x[at])
        return best_gain, best_feat, best_thr

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        feat, thr, left, right, value = self.nodes
        rows = np.arange(len(X))[None, :]
        node = np.repeat(np.arange(self.n_trees)[:, None], len(X), axis=1)
        for _ in range(self.max_depth + 1):
            f = feat[node]
            leaf = f < 0
            if leaf.all():
                break
            go_left = X[rows, np.where(leaf, 0, f)] <= thr[node]
            node = np.where(leaf, node, np.where(go_left, left[node], right[node]))
        return value[node].mean(axis=0)


# ------------------------------------------------------------------ network


class SmallMlp:
    """Fully connected ReLU network with a linear output, trained by Adam on
    standardised inputs (the target stays in euros), with early stopping on
    a held-out tenth of the rows."""

    def __init__(self, hidden=(32, 16), max_epochs=2000, learning_rate=1e-3, validation_fraction=0.1,
                 patience=10, tol=1e-4, l2=1e-4, seed=42):
        self.hidden, self.max_epochs, self.lr = tuple(hidden), max_epochs, learning_rate
        self.validation_fraction, self.patience, self.tol, self.l2, self.seed = (
            validation_fraction, patience, tol, l2, seed)

    def _forward(self, X, params):
        acts = [X]
        for i, (W, b) in enumerate(params):
            z = acts[-1] @ W + b
            acts.append(np.maximum(z, 0.0) if i < len(params) - 1 else z)
        return acts

    def fit(self, X, y):
        X = np.asarray(X, dtype=float)
        y = np.asarray(y, dtype=float)
        self.mean_ = X.mean(axis=0)
        self.scale_ = X.std(axis=0)
        self.scale_[self.scale_ == 0] = 1.0
        Xs = (X - self.mean_) / self.scale_
        rng = np.random.default_rng(self.seed)
        n = len(y)
        n_val = max(1, int(round(self.validation_fraction * n))) if n >= 5 else 0
        perm = rng.permutation(n)
        val, tr = perm[:n_val], perm[n_val:]
        sizes = [X.shape[1], *self.hidden, 1]
        params = []
        for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
            bound = np.sqrt(6.0 / (fan_in + fan_out))
            params.append([rng.uniform(-bound, bound, (fan_in, fan_out)), rng.uniform(-bound, bound, fan_out)])
        m = [[np.zeros_like(W), np.zeros_like(b)] for W, b in params]
        v = [[np.zeros_like(W), np.zeros_like(b)] for W, b in params]
        b1, b2, eps, t = 0.9, 0.999, 1e-8, 0
        best, best_params, stall = -np.inf, [[W.copy(), b.copy()] for W, b in params], 0
        batch = max(1, min(200, len(tr)))
        for _ in range(self.max_epochs):
            order = rng.permutation(tr)
            for start in range(0, len(order), batch):
                idx = order[start:start + batch]
                acts = self._forward(Xs[idx], params)
                grad = (acts[-1][:, 0] - y[idx])[:, None] / len(idx)
                t += 1
                for i in range(len(params) - 1, -1, -1):
                    W, b = params[i]
                    gW = acts[i].T @ grad + self.l2 * W / len(idx)
                    gb = grad.sum(axis=0)
                    if i > 0:
                        grad = (grad @ W.T) * (acts[i] > 0)
                    for j, g in enumerate((gW, gb)):
                        m[i][j] = b1 * m[i][j] + (1 - b1) * g
                        v[i][j] = b2 * v[i][j] + (1 - b2) * g * g
                        mh = m[i][j] / (1 - b1 ** t)
                        vh = v[i][j] / (1 - b2 ** t)
                        params[i][j] = params[i][j] - self.lr * mh / (np.sqrt(vh) + eps)
            if n_val == 0:
                best_params = params
                continue
            pred = self._forward(Xs[val], params)[-1][:, 0]
            ss = ((y[val] - y[val].mean()) ** 2).sum()
            score = 1 - ((y[val] - pred) ** 2).sum() / ss if ss > 0 else -((y[val] - pred) ** 2).mean()
            if score > best + self.tol:
                best, best_params, stall = score, [[W.copy(), b.copy()] for W, b in params], 0
            else:
                stall += 1
                if stall >= self.patience:
                    break
        self.params_ = best_params
        return self

    def predict(self, X):
        Xs = (np.asarray(X, dtype=float) - self.mean_) / self.scale_
        return self._forward(Xs, self.params_)[-1][:, 0]
