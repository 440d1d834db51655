"""Sparse logistic regression for a sample that fits in memory."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(
    columns: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    l1: Sequence[float],
    l2: float,
    max_sweeps: int = 60,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent, minimizing log loss plus an elastic-net penalty.

    Each column is a sparse pair of non-zero row indices and their values, and has its own ``l1``
    penalty. The bias is regularized towards even odds by one pseudo-observation, so that it stays
    finite when all labels are the same.
    """
    weights = np.zeros(len(columns))
    bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    logits = np.full(len(labels), bias)
    for sweep in range(max_sweeps):
        # Active-set strategy: most zero weights stay zero, so they are revisited only on periodic full sweeps.
        prev_weights = weights.copy()
        is_full_sweep = sweep % 10 == 0
        for feature in np.flatnonzero(is_full_sweep | (weights > 0)):
            rows, values = columns[feature]
            probs = sigmoid(logits[rows])
            curvature = (probs * (1 - probs)) @ values**2 + 1e-6
            numerator = curvature * weights[feature] - (probs - labels[rows]) @ values
            target_weight = max(numerator - l1[feature], 0) / (curvature + l2)
            # Clip the Newton step, which overshoots where the loss is nearly flat.
            step = min(max(target_weight - weights[feature], -1), 1)
            weights[feature] += step
            logits[rows] += step * values
        probs = sigmoid(np.append(logits, bias))
        step = min(
            max((labels.sum() + 0.5 - probs.sum()) / (probs @ (1 - probs) + 1e-6), -1),
            1,
        )
        bias, logits = bias + step, logits + step
        if (
            is_full_sweep
            and np.abs(weights - prev_weights).max(initial=abs(step)) < 1e-3
        ):
            break
    return weights, bias
