"""Small gradient-boosted trees for two classes, on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: at each inner node a feature and the bound that
    sends a row right, at each leaf a change of the log-odds."""

    base: float = 0.0
    feature: list[np.ndarray] = field(default_factory=list)
    bound: list[np.ndarray] = field(default_factory=list)
    leaf: list[np.ndarray] = field(default_factory=list)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf, strict=True):
            at = np.zeros(len(rows), np.int64)
            while len(rows) and at[0] < len(feature):
                at = 2 * at + 1 + (rows[each, feature[at]] > bound[at])
            total += leaf[at - len(feature)]
        return total


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.25, bins: int = 32
) -> BoostedTrees:
    """Logistic loss, Newton steps, splits between quantiles of each feature."""
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)])
    odds, inner, n_features = np.full(len(rows), model.base), (1 << depth) - 1, rows.shape[1]
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, bound, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            gain, choice = np.full(width, 1e-6), np.full((width, 2), -1)
            for k in range(n_features):
                cell = (at - first) * bins + binned[:, k]
                g, h = (np.bincount(cell, x, width * bins).reshape(width, bins) for x in (slope, curve))
                left_g, left_h = g.cumsum(axis=1), h.cumsum(axis=1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                score = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                score = score[:, : len(edges[k])]
                if score.shape[1]:
                    best = score.argmax(axis=1)
                    top = score[np.arange(width), best]
                    better = top > gain
                    gain[better], choice[better] = top[better], np.column_stack([np.full(width, k), best])[better]
            for node, (k, cut) in enumerate(choice):
                if k >= 0:
                    feature[first + node], bound[first + node] = k, edges[k][cut]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] > bound[at])
        g, h = (np.bincount(at - inner, x, inner + 1) for x in (slope, curve))
        leaf = rate * g / (h + 1)
        odds += leaf[at - inner]
        for kept, new in ((model.feature, feature), (model.bound, bound), (model.leaf, leaf)):
            kept.append(new)
    return model
