"""A linear support vector machine (SVM), with Platt scaling to turn margins into probabilities."""

from __future__ import annotations

import numpy as np


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to +1/-1 labels using Newton's method.

    The bias is effectively unregularised and is excluded from the returned weights.
    """
    features = np.column_stack([features, np.ones(len(labels), np.float32)])
    penalty = np.diag(np.append(np.full(features.shape[1] - 1, 0.5 / cost), 1e-6))
    is_support = np.ones(len(labels), bool)
    for _ in range(30):
        support_vectors = features[is_support]
        rhs = labels[is_support].astype(np.float32) @ support_vectors
        weights = np.linalg.solve(support_vectors.T @ support_vectors + penalty, rhs)
        was_support = is_support
        is_support = labels * (features @ weights.astype(np.float32)) < 1
        if np.array_equal(was_support, is_support):
            break
    return weights[:-1]


def fit_platt(
    margins: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression to Platt's smoothed targets; return [slope, intercept]."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    # The logistic loss has curvature at most 1/4, so steps using this Hessian bound always converge.
    update_matrix = np.linalg.pinv((inputs.T * sample_weights) @ inputs / 4) @ (
        inputs.T * sample_weights
    )
    for _ in range(1000):
        coefficients += update_matrix @ (targets - logistic(inputs @ coefficients))
    return coefficients.tolist()


def logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
