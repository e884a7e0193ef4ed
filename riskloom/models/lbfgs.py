"""Limited-memory BFGS (Liu and Nocedal, 1989) for convex objectives that scan the data on each evaluation."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

GRADIENT_TOLERANCE = 1e-13
MAX_PASSES = 1000
HISTORY_SIZE = 50


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray
) -> tuple[np.ndarray, int, bool]:
    """Return the best point found, the number of passes, and whether the gradient is within tolerance."""
    point, (value, gradient) = start, objective(start)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    step, num_passes = -gradient, 1
    while (
        not (converged := bool(np.abs(gradient).max() <= GRADIENT_TOLERANCE))
        and num_passes < MAX_PASSES
    ):
        new_value, new_gradient = objective(point + step)
        num_passes += 1
        slope = gradient @ step
        new_slope = new_gradient @ step
        # Near the minimum, rounding error masks decreases in the objective, so compare directional derivatives.
        is_flat = abs(new_value - value) <= 1e-12 * abs(value)
        if not (
            new_slope <= -0.8 * slope if is_flat else new_value <= value + 1e-4 * slope
        ):
            step = step / 2
            continue
        if new_slope > slope:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
        step = _apply_inverse_hessian(-gradient, history)
    return point, num_passes, converged


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply ``vector`` by the approximate inverse Hessian using the two-loop recursion over ``history``."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
