"""Logistic regression by Newton steps, over rows at hand or sums from many tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * np.asarray(x, np.float64)))


def logistic_terms(rows: np.ndarray, wanted: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log likelihood of ``rows``; those of several parts of the rows add up."""
    chance = sigmoid(rows @ weights)
    return rows.T @ (wanted - chance), (rows * (chance * (1 - chance))[:, None]).T @ rows


def newton(terms: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], n_weights: int, ridge: float,
           steps: int = 30) -> np.ndarray:
    """The weights at which the slope that ``terms`` gives, less the pull of ``ridge`` towards 0, vanishes."""
    weights = np.zeros(n_weights)
    for _ in range(steps):
        slope, bend = terms(weights)
        step = np.linalg.solve(bend + ridge * np.eye(n_weights), slope - ridge * weights)
        weights = weights + step
        if np.abs(step).max(initial=0.0) < 1e-9:
            break
    return weights


def fit_logistic(rows: np.ndarray, wanted: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights w with sigmoid(rows @ w) near ``wanted``; ``ridge`` keeps them finite when classes separate."""
    return newton(lambda weights: logistic_terms(rows, wanted, weights), rows.shape[1], ridge, steps)
