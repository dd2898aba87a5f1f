"""Small gradient-boosted trees and isotonic calibration, in numpy."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of a fixed depth under the logistic loss.

    Each level of a tree asks one question per node: is a feature above a
    bound?  Bounds are quantiles of the training rows.
    """

    def __init__(self, trees: int = 80, depth: int = 3, rate: float = 0.15, least: float = 5.0):
        self.size, self.depth, self.rate, self.least = trees, depth, rate, least
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> BoostedTrees:
        bounds = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(bounds[:, f], x[:, f]) for f in range(x.shape[1])], 1)
        mean = np.clip(np.average(y, weights=weight), 1e-4, 1 - 1e-4)
        self.start = float(np.log(mean / (1 - mean)))
        margin = np.full(len(y), self.start)
        for _ in range(self.size):
            p = 1 / (1 + np.exp(-margin))
            leaf, questions = self._grow(binned, (y - p) * weight, p * (1 - p) * weight)
            total = np.bincount(leaf, (y - p) * weight, 1 << self.depth)
            curve = np.bincount(leaf, p * (1 - p) * weight, 1 << self.depth)
            values = self.rate * total / (curve + 1)
            margin += values[leaf]
            self.trees.append(([[(f, bounds[min(b, BINS - 2), f]) for f, b in level] for level in questions], values))
        return self

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, list]:
        rows, features = binned.shape
        node, questions = np.zeros(rows, np.int64), []
        for level in range(self.depth):
            place = (node[:, None] * features + np.arange(features)) * BINS + binned
            shape = (1 << level, features, BINS)
            sums = [np.bincount(place.ravel(), np.repeat(v, features), np.prod(shape)).reshape(shape).cumsum(2)
                    for v in (slope, curve, np.ones(rows))]
            (g, h, n), (gs, hs, ns) = (s[:, :, :-1] for s in sums), (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + 1) + (gs - g) ** 2 / (hs - h + 1) - gs ** 2 / (hs + 1)
            gain[(n < self.least) | (ns - n < self.least)] = 0
            best = gain.reshape(1 << level, -1).argmax(1)
            asked = [divmod(int(b), BINS - 1) for b in best]
            questions.append(asked)
            feature, bound = np.array(asked).T
            node = 2 * node + (binned[np.arange(rows), feature[node]] > bound[node])
        return node, questions

    def margins(self, x: np.ndarray) -> np.ndarray:
        out, every = np.full(len(x), self.start), np.arange(len(x))
        for questions, values in self.trees:
            node = np.zeros(len(x), np.int64)
            for level in questions:
                feature, bound = np.array([f for f, _ in level]), np.array([b for _, b in level])
                node = 2 * node + (x[every, feature[node]] > bound[node])
            out += values[node]
        return out


def isotonic(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve nearest to the labels: neighbouring
    stretches that go down are pooled."""
    order = np.argsort(score, kind="stable")
    pools: list[list[float]] = []  # mean label, weight, weighted score
    for s, label, w in zip(score[order], y[order], weight[order]):
        pools.append([float(label), float(w), float(s * w)])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, w1, s1 = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + mean * w1) / (last[1] + w1), last[1] + w1, last[2] + s1]
    return np.array([s / w for _, w, s in pools]), np.array([mean for mean, _, _ in pools])
