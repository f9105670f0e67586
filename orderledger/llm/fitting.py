"""Numerical routines for model fitting and score calibration. All of them operate on arrays of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 6
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its gradient with respect to the margins."""
    return (
        float(np.sum(np.logaddexp(0, margins) - targets * margins)),
        sigmoid(margins) - targets,
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    steps: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize a convex ``objective``, which returns its value and gradient, with L-BFGS starting from zero."""
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(steps):
        step = _compute_descent_direction(gradient, history)
        if -(gradient @ step) <= tolerance * max(value, 1):
            break
        new_value, new_gradient = objective(params + step)
        while new_value > value + _SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 4
            new_value, new_gradient = objective(params + step)
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds (Platt, 1999).

    Targets are smoothed towards 0.5, so the fit stays finite even if the classes are perfectly separable.
    """
    if not len(labels):
        return 0.0, 0.0
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    mean = margins.mean()
    std = max(margins.std(), 1e-6)
    design_matrix = np.column_stack([(margins - mean) / std, np.ones(len(margins))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = log_loss(design_matrix @ params, targets)
        return loss, residuals @ design_matrix

    slope, intercept = minimize(objective, 2, steps=200, tolerance=1e-10)
    return slope / std, intercept - slope * mean / std


def fit_isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``totals / counts`` with the pool adjacent violators algorithm (PAVA)."""
    blocks: list[tuple[float, float, int]] = []
    for total, count in zip(totals.tolist(), counts.tolist()):
        width = 1
        while blocks and blocks[-1][0] * count >= total * blocks[-1][1]:
            last_total, last_count, last_width = blocks.pop()
            total, count, width = (
                total + last_total,
                count + last_count,
                width + last_width,
            )
        blocks.append((total, count, width))
    return np.repeat(
        [total / count for total, count, _ in blocks], [width for _, _, width in blocks]
    )
