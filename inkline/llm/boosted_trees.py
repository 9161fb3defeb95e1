"""Gradient-boosted trees over histograms, kept as flat arrays and walked for many rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth: node n of a tree has the children 2n+1 and 2n+2; ``leaves`` are the last level."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaves in zip(self.feature, self.threshold, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 48, rate: float = 0.15, pull: float = 5.0) -> Trees:
    """Fit to logistic loss. Each level of a tree needs one histogram of the gradients over all its nodes, features and bins.

    Without rows the probability is one half; with one label only it is close to that label.
    """
    inner, n_features = 2**depth - 1, rows.shape[1]
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Trees(float(np.log(prior / (1 - prior))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(rows):
        return model
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    offset = np.arange(n_features) * bins
    total = np.full(len(rows), model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = (((node - first) * n_features * bins)[:, None] + offset + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, n_features), width * n_features * bins).reshape(width, n_features, bins).cumsum(axis=2) for v in (slope, curve)]
            (left, weight), (all_left, all_weight) = sums, (s[:, :, -1:] for s in sums)
            gain = left**2 / (weight + pull) + (all_left - left) ** 2 / (all_weight - weight + pull) - all_left**2 / (all_weight + pull)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            useful = gain[np.arange(width), feature, cut] > 1e-9
            model.feature[tree, first : first + width] = feature
            model.threshold[tree, first : first + width] = np.where(useful, edges[feature, cut], np.inf)
            at = node - first
            node = 2 * node + 1 + (useful[at] & (binned[np.arange(len(rows)), feature[at]] > cut[at]))
        leaf = node - inner
        model.leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + pull)
        total += model.leaves[tree][leaf]
    return model
