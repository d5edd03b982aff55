"""Vector-free L-BFGS: vectors stay on the executors and the driver uses only their inner products.

The *basis* at a point is its gradient, followed by the last `HISTORY_SIZE` pairs of step and
gradient difference, newest first. A step is represented by one coefficient per basis vector.
See Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce", 2014.
"""

from typing import NamedTuple, Protocol

import numpy as np

HISTORY_SIZE = 10
MAX_LINE_SEARCH_STEPS = 20

# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
ENOUGH_DECREASE, ENOUGH_FLATTENING = 1e-4, 0.9


class Point(NamedTuple):
    """The objective value and the Gram matrix (pairwise inner products) of the basis vectors."""

    value: float
    products: np.ndarray


class Objective(Protocol):
    def attempt(self, step: np.ndarray) -> Point:
        """Evaluate the objective after a trial ``step`` without committing it."""

    def accept(self) -> None:
        """Commit the most recent trial step."""


class _LineSearchPoint(NamedTuple):
    length: float
    value: float
    slope: float


def _search_direction(gram: np.ndarray) -> np.ndarray:
    direction = -np.eye(len(gram))[0]
    step_indices = range(1, len(gram), 2)
    alphas = {}
    for i in step_indices:
        alphas[i] = gram[i] @ direction / gram[i, i + 1]
        direction[i + 1] -= alphas[i]
    if step_indices:
        direction *= gram[1, 2] / gram[2, 2]
    else:
        direction /= np.sqrt(gram[0, 0])
    for i in reversed(step_indices):
        direction[i] += alphas[i] - gram[i + 1] @ direction / gram[i, i + 1]
    return direction


def _interpolate_cubic(lower: _LineSearchPoint, upper: _LineSearchPoint) -> float:
    """Return the step length minimizing the cubic interpolant, clipped away from the endpoints."""
    width = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.value - lower.value) / width
    d2 = np.sqrt(max(d1**2 - lower.slope * upper.slope, 0))
    fraction = (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2)
    return upper.length - width * np.clip(fraction, 0.1, 0.9)


def _line_search(objective: Objective, start: Point) -> Point | None:
    direction = _search_direction(start.products)
    slope = start.products[0] @ direction
    best = _LineSearchPoint(0, start.value, slope)
    bound = None
    step_size = 1.0
    for _ in range(MAX_LINE_SEARCH_STEPS):
        point = objective.attempt(step_size * direction)
        trial = _LineSearchPoint(
            step_size, point.value, point.products[0, 1] / step_size
        )
        if not point.value < min(
            best.value, start.value + ENOUGH_DECREASE * step_size * slope
        ):
            bound = trial
        elif abs(trial.slope) <= ENOUGH_FLATTENING * abs(slope):
            return point
        else:
            if trial.slope * (bound.length - best.length if bound else 1) >= 0:
                bound = best
            best = trial
        step_size = (
            _interpolate_cubic(*sorted([best, bound])) if bound else 1.5 * step_size
        )
    return None


def minimize(
    objective: Objective, point: Point, max_steps: int, tolerance: float
) -> None:
    """Minimize a smooth, convex ``objective`` starting from ``point``.

    Stops on convergence, on a failed line search or after ``max_steps``.
    """
    for _ in range(max_steps):
        if np.sqrt(point.products[0, 0]) <= tolerance * point.value:
            return
        if (point := _line_search(objective, point)) is None:
            return
        objective.accept()
