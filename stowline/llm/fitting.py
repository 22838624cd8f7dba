"""An L-BFGS optimizer for fitting the corpus models, and logistic regression built on it."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the summed cross-entropy of ``sigmoid(logits)`` against ``targets`` in [0, 1]."""
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))


def minimize(
    objective: Objective, initial_params: np.ndarray, steps: int = 60
) -> np.ndarray:
    """Minimize a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    params, history = initial_params, deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(steps):
        direction = _compute_descent_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
            step_size /= 2
            if step_size < 1e-9:
                return params
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if loss - new_loss <= 1e-7 * max(1.0, abs(loss)) or step @ grad_diff <= 0:
            return params + step
        history.append((step, grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.abs(gradient).max(initial=0))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression weights for a small number of dense ``features``.

    The weights are L2-regularized towards ``prior``, and equal it if there are no rows.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = log_loss(logits, targets) + penalty / 2 * (deviation @ deviation)
        return loss, features.T @ (sigmoid(logits) - targets) + penalty * deviation

    return minimize(objective, prior, steps=200)
