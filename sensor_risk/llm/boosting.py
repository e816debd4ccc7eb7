"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into quantile bins once; each level of a tree takes one
histogram pass. Trees are complete and lie in flat arrays, so scoring walks
all rows of a batch down all levels with array lookups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Node i of tree t sends a row to 2i + 2 if row[feature[t, i]] > threshold[t, i], else to 2i + 1."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def fit_trees(rows: np.ndarray, labels: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, l2: float = 1.0, least_weight: float = 2.0) -> Trees:
    """Fit by logistic loss. With one class only, the trees stay empty and the base score tells its share."""
    count, width = rows.shape
    share = (labels.sum() + 1) / (count + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((rounds, inner), np.int32), np.full((rounds, inner), np.inf)
    leaf = np.zeros((rounds, inner + 1))
    if not count or labels.min() == labels.max():
        return Trees(base, feature, threshold, leaf)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    codes = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], 1)
    slots = codes + np.arange(width) * bins
    score = np.full(count, base)
    for t in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = p - labels, p * (1 - p)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            at = ((node - first)[:, None] * (width * bins) + slots).ravel()
            sums = [np.bincount(at, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins)
                    for v in (gradient, weight)]
            left_g, left_w = (s.cumsum(2) for s in sums)
            all_g, all_w = left_g[:, :, -1:], left_w[:, :, -1:]
            gain = (left_g ** 2 / (left_w + l2) + (all_g - left_g) ** 2 / (all_w - left_w + l2)
                    - all_g ** 2 / (all_w + l2))
            gain[(left_w < least_weight) | (all_w - left_w < least_weight)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for i in np.flatnonzero(gain.reshape(nodes, -1).max(1) > 1e-9):
                f, cut = divmod(int(best[i]), bins)
                if cut < len(cuts[f]):
                    feature[t, first + i], threshold[t, first + i] = f, cuts[f][cut]
            node = 2 * node + 1 + (rows[np.arange(count), feature[t, node]] > threshold[t, node])
        out = node - inner
        totals = np.bincount(out, gradient, inner + 1), np.bincount(out, weight, inner + 1)
        leaf[t] = -rate * totals[0] / (totals[1] + l2)
        score += leaf[t, out]
    return Trees(base, feature, threshold, leaf)


def score_rows(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row."""
    total = np.full(len(rows), trees.base)
    at = np.arange(len(rows))
    inner = trees.feature.shape[1]
    for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
        node = np.zeros(len(rows), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
        total += leaf[node - inner]
    return 1 / (1 + np.exp(-total))
