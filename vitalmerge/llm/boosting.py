"""Small gradient-boosted trees in numpy, for models that are trained once and travel with a task."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting over trees of two levels, on weighted rows and given thresholds of each feature."""

    def __init__(self, rounds: int = 60, rate: float = 0.3, least: float = 1.0):
        self.rounds, self.rate, self.least = rounds, rate, least
        self.trees: list[tuple] = []
        self.base = 0.0

    def _split(self, x: np.ndarray, grad: np.ndarray, hess: np.ndarray) -> tuple[int, float]:
        best = (1e-9, 0, np.inf)
        g, h = grad.sum(), hess.sum()
        for f, cuts in enumerate(self.cuts):
            code = np.searchsorted(cuts, x[:, f], side="left")
            left_g = np.bincount(code, grad, len(cuts) + 1).cumsum()[:-1]
            left_h = np.bincount(code, hess, len(cuts) + 1).cumsum()[:-1]
            gain = left_g**2 / (left_h + self.least) + (g - left_g) ** 2 / (h - left_h + self.least) - g**2 / (h + self.least)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), f, cuts[gain.argmax()])
        return best[1], best[2]

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> BoostedTrees:
        self.cuts = cuts
        share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            grad, hess = weight * (y - p), weight * p * (1 - p)
            root = self._split(x, grad, hess)
            side = x[:, root[0]] > root[1]
            tree = [root]
            for part in (~side, side):
                f, cut = self._split(x[part], grad[part], hess[part]) if part.any() else (0, np.inf)
                inner = x[:, f] > cut
                leaves = [self.rate * grad[m].sum() / (hess[m].sum() + self.least) for m in (part & ~inner, part & inner)]
                tree.append((f, cut, *leaves))
            self.trees.append(tuple(tree))
            score += self._leaf(tree, x)
        return self

    @staticmethod
    def _leaf(tree, x: np.ndarray) -> np.ndarray:
        (f, cut), low, high = tree
        value = lambda t: np.where(x[:, t[0]] > t[1], t[3], t[2])
        return np.where(x[:, f] > cut, value(high), value(low))

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        for tree in self.trees:
            score += self._leaf(tree, x)
        return 1 / (1 + np.exp(-score))
