"""Small gradient-boosted decision trees for two classes, fitted in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: a feature and a cut per inner node, a value per leaf."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def halfway(values: np.ndarray) -> np.ndarray:
    """Cuts in the middle between neighbouring values, so that new values join the nearer side."""
    values = np.unique(values)
    return (values[1:] + values[:-1]) / 2


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, ridge: float = 1.0
) -> BoostedTrees:
    """Boost trees on logistic loss with second-order gains over binned features."""
    y = y.astype(float)
    prior = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(prior / (1 - prior)))
    inner = 2**depth - 1
    features, cuts = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    edges = [halfway(np.quantile(column, np.linspace(0, 1, bins + 1), method="nearest")) for column in x.T] if len(x) else []
    binned = [np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=False)]
    total = np.full(len(y), base)
    for t in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            for f, (e, b) in enumerate(zip(edges, binned, strict=True)):
                cells = (node - first) * (len(e) + 1) + b
                g = np.bincount(cells, slope, width * (len(e) + 1)).reshape(width, -1).cumsum(1)
                h = np.bincount(cells, curve, width * (len(e) + 1)).reshape(width, -1).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                for n in np.flatnonzero(gain[:, :-1].max(1, initial=0) > best):
                    at = int(gain[n, :-1].argmax())
                    best[n] = gain[n, at]
                    features[t, first + n], cuts[t, first + n] = f, e[at]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[t][node]] > cuts[t][node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        total += leaves[t][leaf]
    return BoostedTrees(base, features, cuts, leaves)
