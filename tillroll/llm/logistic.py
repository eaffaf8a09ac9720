"""Logistic regression on a few dense features, fitted by Newton's method."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights, the intercept last. Without rows of both labels the model is the (smoothed) share of ones."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    if len(set(labels.tolist())) < 2:
        weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        return weights
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = chance(features, weights)
        slope = x.T @ (p - labels) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def chance(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
