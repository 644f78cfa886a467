"""A small gradient-boosted tree classifier on binned features, scored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``feature`` is -1 where a tree ends early; both of that node's branches then lead to its value.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all trees at once."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        at = np.arange(len(rows))[:, None]
        while 2 * node[0, 0] + 2 < self.value.shape[1] if len(rows) else False:
            right = rows[at, np.maximum(self.feature[trees, node], 0)] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.value[trees, node].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.15, bins: int = 48, least: float = 5.0, damping: float = 1.0) -> Trees:
    """Boost logistic loss; ``direction`` is 1 or -1 where the score may only rise or fall, else 0.

    A split against its feature's direction is never taken, and the values below a split in a
    constrained feature stay on their side of the middle between its two branches.
    """
    n, width = rows.shape
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    keys = codes + np.arange(width) * bins
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, nodes = np.full(n, base), 2 ** (depth + 1) - 1
    feature = np.full((trees, nodes), -1)
    threshold, value = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees):
        guess = 1 / (1 + np.exp(-total))
        slope, curve = guess - labels, guess * (1 - guess)
        node = np.zeros(n, dtype=np.int64)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        value[t, 0] = -slope.sum() / (curve.sum() + damping)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            flat = ((node - first)[:, None] * (width * bins) + keys).ravel()
            shape = (count, width, bins)
            left_g = np.bincount(flat, np.repeat(slope, width), np.prod(shape)).reshape(shape).cumsum(axis=2)
            left_h = np.bincount(flat, np.repeat(curve, width), np.prod(shape)).reshape(shape).cumsum(axis=2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            left, right = -left_g / (left_h + damping), -right_g / (right_h + damping)
            gain = left_g ** 2 / (left_h + damping) + right_g ** 2 / (right_h + damping) - all_g ** 2 / (all_h + damping)
            against = direction[None, :, None] * (right - left) < 0
            gain[against | (left_h < least) | (right_h < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                at, (f, b) = first + k, divmod(int(best[k]), bins)
                below = 2 * at + 1, 2 * at + 2
                for child in below:
                    low[child], high[child] = low[at], high[at]
                    value[t, child] = value[t, at]
                threshold[t, at] = np.inf
                if gain[k, f, b] <= 0:
                    continue
                feature[t, at], threshold[t, at] = f, cuts[b, f]
                middle = np.clip((left[k, f, b] + right[k, f, b]) / 2, low[at], high[at])
                if direction[f]:
                    upper, lower = below[::direction[f]][::-1]
                    low[upper], high[lower] = middle, middle
                for child, own in zip(below, (left, right)):
                    value[t, child] = np.clip(own[k, f, b], low[child], high[child])
            chosen = np.maximum(feature[t, node], 0)
            node = 2 * node + 1 + (rows[np.arange(n), chosen] > threshold[t, node])
        value[t] *= rate
        total += value[t, node]
    return Trees(feature, threshold, value, base)
