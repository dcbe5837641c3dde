"""Gradient-boosted trees on numpy arrays, with monotonic constraints.

Every tree is a complete binary tree of one depth: the children of node ``i``
are ``2 i + 1`` and ``2 i + 2``.  So all trees are three arrays (feature,
threshold, value), and scoring walks all rows down a level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` per inner node, ``value`` per leaf; a row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, inner, rows = np.full(len(x), self.bias), self.feature.shape[1], np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


@dataclass(frozen=True)
class Boosting:
    """Number and depth of trees, step size, histogram bins and the least weight of a leaf."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    bins: int = 64
    least_weight: float = 2.0
    l2: float = 1.0


def fit(x: np.ndarray, y: np.ndarray, direction: np.ndarray, settings: Boosting = Boosting()) -> Trees:
    """Fit on rows ``x`` with labels 0 or 1.

    ``direction`` holds 1 for each feature that may only raise the score, -1 for
    one that may only lower it, 0 for a free one.  A split against a feature's
    direction is not taken, and both sides' later leaves stay on their side of
    the middle between the two, so the whole model keeps the direction.
    """
    inner = 2 ** settings.depth - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, settings.bins)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    width, total = settings.bins, np.full(len(y), bias)
    place = binned + np.arange(x.shape[1]) * width
    out = []
    for _ in range(settings.trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), int)
        for i in range(inner):
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            rows = np.flatnonzero(node == i)
            node[rows] = 2 * i + 1
            if len(rows) < 2:
                continue
            at = place[rows].ravel()
            sums = lambda v: np.bincount(at, np.repeat(v[rows], x.shape[1]), x.shape[1] * width).reshape(-1, width)
            g, h = np.cumsum(sums(gradient), 1), np.cumsum(sums(weight), 1)
            all_g, all_h = g[:, -1:], h[:, -1:]
            left = np.clip(g / (h + settings.l2), low[i], high[i])
            right = np.clip((all_g - g) / (all_h - h + settings.l2), low[i], high[i])
            gain = lambda v, g_, h_: 2 * g_ * v - (h_ + settings.l2) * v * v
            whole = np.clip(all_g / (all_h + settings.l2), low[i], high[i])
            better = gain(left, g, h) + gain(right, all_g - g, all_h - h) - gain(whole, all_g, all_h)
            better[(h < settings.least_weight) | (all_h - h < settings.least_weight)] = 0
            better[direction[:, None] * (right - left) < 0] = 0
            f, b = divmod(int(better.argmax()), width)
            if better[f, b] <= 1e-6 or b >= len(cuts[f]):
                continue
            feature[i], threshold[i] = f, cuts[f][b]
            node[rows] += binned[rows, f] > b
            if direction[f]:
                middle = (left[f, b] + right[f, b]) / 2
                (high if direction[f] > 0 else low)[2 * i + 1] = middle
                (low if direction[f] > 0 else high)[2 * i + 2] = middle
        leaf = node - inner
        value = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + settings.l2)
        value = settings.rate * np.clip(value, low[inner:], high[inner:])
        total += value[leaf]
        out.append((feature, threshold, value))
    return Trees(*(np.array(a) for a in zip(*out)), bias)
