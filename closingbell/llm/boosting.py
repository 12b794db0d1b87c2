"""Histogram gradient-boosted trees for a yes-or-no label, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth; node i of a tree has the children 2i + 1 and 2i + 2.

    ``feature`` and ``threshold`` have a row of inner nodes per tree, ``value`` a row of leaves.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.full(len(rows), self.prior)
        every = np.arange(len(rows))
        inner = self.feature.shape[1] if self.feature.size else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: int = 10, shrink: float = 1.0) -> BoostedTrees:
    """Trees that fit the labels (0 or 1); with one kind of label only, or none, the score is the same for all rows."""
    inner = (1 << depth) - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    model: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if not len(labels) or labels.min() == labels.max():
        return BoostedTrees(prior, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)
    width = rows.shape[1]
    total = np.full(len(rows), prior)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            sums = [np.bincount(cell.ravel(), np.repeat(x, width), count * width * bins).reshape(count, width, bins) for x in (slope, curve, np.ones(len(rows)))]
            below = [x.cumsum(axis=2) for x in sums]
            above = [x[:, :, -1:] - x for x in below]
            gain = below[0] ** 2 / (below[1] + shrink) + above[0] ** 2 / (above[1] + shrink)
            gain -= (below[0] + above[0]) ** 2 / (below[1] + above[1] + shrink)
            gain[(below[2] < least) | (above[2] < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(axis=1) > 1e-9):
                column, cut = divmod(int(best[k]), bins)
                feature[first + k], threshold[first + k] = column, edges[column][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + shrink)
        total += value[leaf]
        model.append((feature, threshold, value))
    return BoostedTrees(prior, *(np.array(x) for x in zip(*model, strict=True)))
