"""Numerical optimisation for fitting the weights of small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective,
    initial_weights: np.ndarray,
    max_steps: int = 150,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a smooth convex ``objective`` that returns ``(loss, gradient)``."""
    weights, (loss, gradient) = initial_weights, objective(initial_weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_newton_step(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < 1e-12:
                return weights
        if loss - trial[0] <= tolerance * max(abs(loss), 1):
            return weights + step
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = gradient.copy(), []
    for weight_delta, gradient_delta in reversed(history):
        alphas.append(weight_delta @ step / (weight_delta @ gradient_delta))
        step -= alphas[-1] * gradient_delta
    weight_delta, gradient_delta = history[-1]
    step *= weight_delta @ gradient_delta / (gradient_delta @ gradient_delta)
    for (weight_delta, gradient_delta), alpha in zip(history, reversed(alphas)):
        step += weight_delta * (
            alpha - gradient_delta @ step / (weight_delta @ gradient_delta)
        )
    return step
