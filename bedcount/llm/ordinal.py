"""Cumulative-link regression on sparse features, fitted by follow-the-regularised-leader.

A text has the score ``s = weights . features``.  Ordered thresholds turn it into
grades: ``P(grade <= k) = sigmoid(threshold[k] - s)``.  All thresholds share the
weights; two grades give plain logistic regression.  The L1 term keeps the
weights of uninformative features at exactly zero, so the model stays small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, float)))


@dataclass(frozen=True)
class SparseModel:
    """Feature hashes in ascending order, their weights, and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def weight_of(self, hashes: np.ndarray) -> np.ndarray:
        """The weight of each feature hash; unknown features weigh nothing."""
        if not len(self.features):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[at] == hashes, self.weights[at], 0.0)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` of each score, a column per threshold."""
        return sigmoid(np.asarray(scores, float)[:, None] - self.thresholds[None, :])


@dataclass(frozen=True)
class Examples:
    """Texts as sparse rows: feature hashes and values, row ``i`` from ``first[i]`` to ``first[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    first: np.ndarray

    @staticmethod
    def count(hashes: np.ndarray, first: np.ndarray) -> Examples:
        """The distinct features of each text with how often it holds them."""
        parts = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        return Examples(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.float32),
                        np.concatenate([[0], np.cumsum([len(p[0]) for p in parts])]))

    @staticmethod
    def join(parts: list[Examples]) -> Examples:
        """Several blocks of texts as one."""
        if not parts:
            return Examples(np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(1, int))
        sizes = np.concatenate([np.diff(p.first) for p in parts])
        return Examples(np.concatenate([p.features for p in parts]), np.concatenate([p.values for p in parts]),
                        np.concatenate([[0], np.cumsum(sizes)]))

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def held_by(self, least: int, most_share: float) -> Examples:
        """Only the features that at least ``least`` texts hold, and at most ``most_share`` of them."""
        _, at, count = np.unique(self.features, return_inverse=True, return_counts=True)
        keep = (count >= least) & (count <= max(least, most_share * (len(self.first) - 1)))
        keep = keep[at]
        return Examples(self.features[keep], self.values[keep], np.concatenate([[0], np.cumsum(keep)])[self.first])


@dataclass(frozen=True)
class Ftrl:
    """Step sizes and regularisation of the fit.

    With ``positive``, no weight falls below zero: a feature can only raise the
    grade, so a long text can't outweigh what it also holds.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 3
    positive: bool = False


def fit(texts: Examples, grades: np.ndarray, settings: Ftrl) -> SparseModel:
    """Fit on sparse rows with one grade each, from 0 upwards.

    If all rows have one grade, the model gives every text that grade's
    probability.
    """
    levels = max(1, int(grades.max()) if len(grades) else 1)
    share = np.array([(np.sum(grades <= k) + 0.5) / (len(grades) + 1) for k in range(levels)])
    theta = np.log(share / (1 - share))
    known, at = np.unique(texts.features, return_inverse=True)
    if not len(known):
        return SparseModel(known, np.zeros(0), theta)
    local = [(at[a:b], texts.values[a:b]) for a, b in zip(texts.first[:-1], texts.first[1:])]
    z, n = np.zeros(len(known)), np.zeros(len(known))
    theta_n = np.ones(levels)
    order = np.random.default_rng(5).permutation(len(local))

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - settings.l1, 0)
        w = -shrunk / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)
        return np.maximum(w, 0) if settings.positive else w

    for _ in range(settings.epochs):
        for row in order:
            i, x = local[row]
            w, y = weights(i), int(grades[row])
            s = float(w @ x)
            upper = float(sigmoid(theta[y] - s)) if y < levels else 1.0
            lower = float(sigmoid(theta[y - 1] - s)) if y else 0.0
            mass = max(upper - lower, 1e-9)
            g = (1 - upper - lower) * x
            grown = n[i] + g * g
            z[i] += g - (np.sqrt(grown) - np.sqrt(n[i])) / settings.alpha * w
            n[i] = grown
            for k, slope in ((y, -upper * (1 - upper) / mass), (y - 1, lower * (1 - lower) / mass)):
                if 0 <= k < levels:
                    theta_n[k] += slope * slope
                    theta[k] -= 0.3 * slope / theta_n[k] ** 0.5
            theta.sort()
    w = weights(np.arange(len(known)))
    return SparseModel(known[w != 0], w[w != 0], theta)
