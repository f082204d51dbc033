"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete binary trees over binned features; the sum of their leaves is the log odds.

    Each tree chooses among a random ``share`` of the features.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, bins: int = 32,
                 rate: float = 0.3, ridge: float = 1.0, share: float = 0.5, seed: int = 1):
        self.depth = depth
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
        binned = self.bin(rows)
        columns = np.ascontiguousarray(binned.T)
        self.feature = np.zeros((trees, 2**depth), np.int64)
        self.bound = np.full((trees, 2**depth), bins)
        self.leaf = np.zeros((trees, 2**depth))
        odds = np.zeros(len(rows))
        draw = np.random.default_rng(seed)
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.ones(len(rows), np.int64)
            chosen = np.flatnonzero(draw.permutation(len(columns)) < share * len(columns))
            for level in range(depth):
                first, width = 2**level, 2**level * bins
                cell = (node - first) * bins
                best = np.full(first, 1e-9)
                for feature in chosen:
                    g, h = (np.bincount(cell + columns[feature], x, width).reshape(first, bins).cumsum(axis=1)
                            for x in (slope, curve))
                    left, right = g**2 / (h + ridge), (g[:, -1:] - g)**2 / (h[:, -1:] - h + ridge)
                    gain = left + right - g[:, -1:]**2 / (h[:, -1:] + ridge)
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(first), at] > best)
                    best[better] = gain[better, at[better]]
                    self.feature[tree, first + better], self.bound[tree, first + better] = feature, at[better]
                node = self.step(tree, node, binned)
            end = node - 2**depth
            self.leaf[tree] = rate * np.bincount(end, slope, 2**depth) / (np.bincount(end, curve, 2**depth) + ridge)
            odds += self.leaf[tree, end]

    def bin(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, column) for edge, column in zip(self.edges, rows.T)], axis=1)

    def step(self, tree: int, node: np.ndarray, binned: np.ndarray) -> np.ndarray:
        right = binned[np.arange(len(node)), self.feature[tree, node]] > self.bound[tree, node]
        return 2 * node + right

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        binned, total = self.bin(rows), np.zeros(len(rows))
        for tree in range(len(self.leaf)):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = self.step(tree, node, binned)
            total += self.leaf[tree, node - 2**self.depth]
        return total
