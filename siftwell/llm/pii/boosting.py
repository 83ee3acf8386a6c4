"""Gradient-boosted oblivious trees on small integer features.

All nodes at a tree level share the same split, so a model is three small arrays that any task can apply with a
few array operations. Scoring a corpus therefore needs no shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from siftwell.llm.calibration import sigmoid

_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of oblivious trees, stored as a split feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.5,
    ) -> Self:
        """Fit the ensemble by minimizing logistic loss with one Newton step per tree."""
        log_odds, trees = np.zeros(len(rows)), []
        for _ in range(n_trees):
            probs = sigmoid(log_odds)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_ids, splits = np.zeros(len(rows), np.int64), []
            for level in range(depth):
                feature, threshold = _find_best_split(
                    rows, leaf_ids, 2**level, residuals, hessians
                )
                leaf_ids += (rows[:, feature] > threshold) << level
                splits.append((feature, threshold))
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            leaf_values = learning_rate * residual_sums / (hessian_sums + _LEAF_PENALTY)
            log_odds += leaf_values[leaf_ids]
            trees.append((*zip(*splits, strict=True), leaf_values))
        return cls(*map(np.array, zip(*trees, strict=True)))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log-odds, the sum of its leaf values across all trees."""
        leaf_ids = (rows[:, self.features] > self.thresholds) @ (
            1 << np.arange(self.features.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)


def _find_best_split(
    rows: np.ndarray,
    leaf_ids: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    shape = (n_leaves, rows.shape[1], int(rows.max()) + 1)
    bin_ids = (
        (leaf_ids[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + rows
    ).ravel()
    residual_sums, hessian_sums = (
        np.bincount(bin_ids, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hessian_sums + _LEAF_PENALTY)
    right_gain = (residual_sums[:, :, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, :, -1:] - hessian_sums + _LEAF_PENALTY
    )
    return np.unravel_index((left_gain + right_gain).sum(axis=0).argmax(), shape[1:])
