"""Logistic regression on a bounded sample of numeric features."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of the columns of ``x`` and, last, the intercept, by Newton's method.

    Columns are standardised for the ``ridge`` penalty only. Without rows, or
    with one class only, the weights are 0 and the intercept gives its share.
    """
    n = len(y)
    if n == 0 or y.min() == y.max():
        share = (y.sum() + 0.5) / (n + 1)
        return np.append(np.zeros(x.shape[1]), np.log(share / (1 - share)))
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-12] = 1.0
    z = np.column_stack([(x - mean) / scale, np.ones(n)])
    penalty = np.diag(np.append(np.full(x.shape[1], ridge), 1e-6))
    w = np.zeros(z.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum())


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities of class 1."""
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
