"""Gradient-boosted trees for yes-or-no questions, in numpy.

All trees have the same depth, so a tree is one feature and one limit per inner node.
"""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.25, bins: int = 32, smoothing: float = 2.0):
        self.trees, self.depth, self.rate, self.bins, self.smoothing = trees, depth, rate, bins, smoothing

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from rows ``x`` with answers ``y`` (0 or 1)."""
        n, width = x.shape
        cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.bins + 1)[1:-1])) for f in range(width)]
        coded = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], 1)
        inner, size = 2**self.depth - 1, self.bins
        self.feature = np.zeros((self.trees, inner), int)
        self.limit = np.full((self.trees, inner), np.inf)
        self.value = np.zeros((self.trees, inner + 1))
        margin = np.zeros(n)
        cells = coded + np.arange(width) * size
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(n, int)
            for level in range(self.depth):
                first, count = 2**level - 1, 2**level
                at = ((node - first)[:, None] * width * size + cells).ravel()
                shape = (count, width, size)
                g = np.bincount(at, np.repeat(slope, width), count * width * size).reshape(shape).cumsum(2)
                h = np.bincount(at, np.repeat(bend, width), count * width * size).reshape(shape).cumsum(2)
                all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
                gain = g**2 / (h + self.smoothing) + (all_g - g) ** 2 / (all_h - h + self.smoothing)
                best = gain.reshape(count, -1).argmax(1)
                for k, (f, b) in enumerate(zip(best // size, best % size)):
                    if b < len(cuts[f]):
                        self.feature[t, first + k], self.limit[t, first + k] = f, cuts[f][b]
                node = self._step(t, node, x)
            leaf = node - inner
            total = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + self.smoothing)
            self.value[t] = self.rate * total
            margin += self.value[t][leaf]
        return self

    def _step(self, tree: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (x[np.arange(len(x)), self.feature[tree][node]] > self.limit[tree][node])

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of yes for every row."""
        total = np.zeros(len(x))
        for t in range(self.trees):
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = self._step(t, node, x)
            total += self.value[t][node - 2**self.depth + 1]
        return total
