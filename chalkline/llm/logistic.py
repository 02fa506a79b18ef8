"""Sparse elastic net logistic regression, fitted to a bounded sample by coordinate descent."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The L1 penalty zeroes out weak features, whose weights would otherwise accumulate in long texts.
L1_PENALTY = 0.3
L2_PENALTY = 0.02

_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.01


class SparseFeature(NamedTuple):
    """Row indices and values of a feature's nonzero entries."""

    rows: np.ndarray
    values: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def compute_margins(
    features: Sequence[SparseFeature], bias: float, weights: np.ndarray, n_examples: int
) -> np.ndarray:
    """Return the log-odds for each example."""
    margins = np.full(n_examples, bias)
    for (rows, values), weight in zip(features, weights):
        margins[rows] += weight * values
    return margins


def fit_logistic(
    features: Sequence[SparseFeature], labels: np.ndarray, train_mask: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the 0/1 `labels` of the examples in `train_mask` and return the bias and weights.

    If the training set is empty or has a single class, return a high-confidence constant model.
    """
    n_positive = int(labels[train_mask].sum())
    n_train = int(train_mask.sum())
    if n_positive in (0, n_train):
        return (10.0 if n_positive else -10.0), np.zeros(len(features))
    train_features = [SparseFeature(np.flatnonzero(train_mask), np.ones(n_train))]
    train_features += [
        SparseFeature(rows[train_mask[rows]], values[train_mask[rows]])
        for rows, values in features
    ]
    weights = np.zeros(len(train_features))
    weights[0] = np.log(n_positive / (n_train - n_positive))
    margins = np.full(len(labels), weights[0])
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for i, (rows, values) in enumerate(train_features):
            probs = sigmoid(margins[rows])
            gradient = (probs - labels[rows]) @ values + (
                L2_PENALTY * weights[i] if i else 0
            )
            hessian = (probs * (1 - probs)) @ (values * values) + L2_PENALTY
            newton_weight = weights[i] - gradient / hessian
            thresholded = np.copysign(
                max(abs(newton_weight) - (L1_PENALTY / hessian if i else 0), 0),
                newton_weight,
            )
            # Clip the update: a full Newton step overshoots when probabilities are near 0 or 1.
            if step := min(max(thresholded - weights[i], -2), 2):
                weights[i] += step
                margins[rows] += step * values
        if np.abs(weights - previous_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return float(weights[0]), weights[1:]
