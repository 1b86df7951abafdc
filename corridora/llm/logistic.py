"""Logistic regression for small datasets, such as counts per feature combination."""

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one coefficient per feature using Newton's method. Targets may be probabilities."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predictions = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predictions - targets)) + penalty * coefficients
        )
        hessian = features.T * (weights * predictions * (1 - predictions)) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(coefficients)), gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients
