"""Gradient-boosted trees over counted feature patterns, applied as a column expression.

A table with a few yes-or-no features has few distinct patterns, whatever its number of rows. Spark counts
them over all rows; the trees are fitted to those counts, and turned into CASE expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class BoostedTrees:
    """Trees of two levels: (feature, (feature, value if no, value if yes) if no, the same if yes)."""

    trees: list[tuple]
    base: float
    threshold: float

    def log_odds(self, features: dict[str, Column]) -> Column:
        total = F.lit(self.base)
        for root, no, yes in self.trees:
            low, high = (
                F.when(features[name], F.lit(b)).otherwise(F.lit(a)) for name, a, b in (no, yes)
            )
            total = total + F.when(features[root], high).otherwise(low)
        return total

    def selected(self, features: dict[str, Column]) -> Column:
        """Whether a row's log-odds reach the calibrated threshold."""
        if np.isinf(self.threshold):
            return F.lit(False)
        return self.log_odds(features) >= F.lit(self.threshold - 1e-9)


def fit_trees(
    names: list[str], patterns: np.ndarray, rows: np.ndarray, hits: np.ndarray,
    rounds: int = 20, rate: float = 0.4, precision: float = 0.9,
) -> BoostedTrees:
    """Fit to patterns (one row each, True or False per feature) with their row and positive counts.

    The threshold is the lowest log-odds down to which the rows of every value are positive with the asked
    precision; without such a point nothing is selected.
    """
    total, positive = rows.sum(), hits.sum()
    if not positive:
        return BoostedTrees([], 0.0, float("inf"))
    base = float(np.log((positive + 0.5) / (total - positive + 0.5)))
    odds, trees = np.full(len(rows), base), []

    def best(mask: np.ndarray, grad: np.ndarray, hess: np.ndarray) -> tuple[float, str, float, float]:
        found = (-1.0, names[0], 0.0, 0.0)
        for i, name in enumerate(names):
            yes, no = mask & patterns[:, i], mask & ~patterns[:, i]
            g, h = (grad[no].sum(), grad[yes].sum()), (hess[no].sum() + 1, hess[yes].sum() + 1)
            gain = g[0] ** 2 / h[0] + g[1] ** 2 / h[1]
            if gain > found[0] + 1e-12:
                found = (gain, name, float(rate * g[0] / h[0]), float(rate * g[1] / h[1]))
        return found

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        grad, hess = hits - rows * p, rows * p * (1 - p)
        splits = []
        for i, name in enumerate(names):
            no, yes = (best(patterns[:, i] == side, grad, hess) for side in (False, True))
            splits.append((no[0] + yes[0], name, no[1:], yes[1:]))
        _, root, no, yes = max(splits, key=lambda s: s[0])
        trees.append((root, no, yes))
        column = {n: patterns[:, i] for i, n in enumerate(names)}
        low, high = (np.where(column[n], b, a) for n, a, b in (no, yes))
        odds = odds + np.where(column[root], high, low)

    threshold = float("inf")
    for value in np.unique(odds)[::-1]:
        chosen = odds == value
        if hits[chosen].sum() < precision * rows[chosen].sum():
            break
        threshold = float(value)
    return BoostedTrees(trees, base, threshold)
