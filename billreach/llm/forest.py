"""A small random forest over numeric features, for bounded training sets."""

from __future__ import annotations

import numpy as np


class RandomForest:
    """Bagged binary trees; every split looks at a random part of the features.

    A tree is an array of nodes (feature, threshold, left child, right child,
    share of positives), so a batch of rows walks down all at once.
    """

    def __init__(self, trees: int = 30, depth: int = 8, least: int = 4, seed: int = 5):
        self.size, self.depth, self.least, self.seed = trees, depth, least, seed
        self.trees: list[np.ndarray] = []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> RandomForest:
        draw = np.random.default_rng(self.seed)
        for _ in range(self.size):
            picked = draw.integers(0, len(rows), len(rows))
            nodes: list[list[float]] = []
            self._grow(rows[picked], labels[picked].astype(float), draw, nodes, self.depth)
            self.trees.append(np.array(nodes))
        return self

    def _grow(self, rows, labels, draw, nodes, depth) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, labels.mean()])
        if depth == 0 or len(rows) < 2 * self.least or labels.min() == labels.max():
            return at
        best = (-1.0, 0, 0.0)
        for feature in draw.permutation(rows.shape[1])[: max(1, int(rows.shape[1] ** 0.5) + 1)]:
            values = rows[:, feature]
            for threshold in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 15))):
                low = values <= threshold
                n = low.sum()
                if min(n, len(rows) - n) >= self.least:
                    apart = labels[low].mean() - labels[~low].mean()
                    gain = n * (len(rows) - n) * apart * apart
                    best = max(best, (gain, feature, threshold))
        if best[0] <= 0:
            return at
        low = rows[:, best[1]] <= best[2]
        left = self._grow(rows[low], labels[low], draw, nodes, depth - 1)
        right = self._grow(rows[~low], labels[~low], draw, nodes, depth - 1)
        nodes[at][:4] = [best[1], best[2], left, right]
        return at

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Mean share of positives over the leaves that each row reaches."""
        total = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                low = rows[np.arange(len(rows)), tree[at, 0].astype(int)] <= tree[at, 1]
                at = np.where(low, tree[at, 2], tree[at, 3]).astype(np.int64)
            total += tree[at, 4]
        return total / max(len(self.trees), 1)
