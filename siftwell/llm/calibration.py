"""Calibrate a few raw scores into probabilities using a bounded sample of labelled examples."""

from collections.abc import Sequence

import numpy as np

_MAX_NEWTON_STEPS = 200


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic_regression(
    scores: np.ndarray, labels: np.ndarray, prior: Sequence[float], penalty: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression, L2-regularised towards ``prior``, and return its intercept and weights.

    Return the prior if there are no examples.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), scores])
    weights = np.array(prior, float)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + penalty * (weights - prior)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
