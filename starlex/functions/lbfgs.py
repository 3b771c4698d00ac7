"""L-BFGS implemented as a coroutine, so that several minimizations can share one pass over the data.

The coroutine yields each point to evaluate and receives the objective value and gradient at that point. Its
constants and convergence criteria match MLlib's logistic regression, so both take the same steps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np

NUM_CORRECTIONS = 10
MAX_LINE_SEARCH_STEPS = 10
SUFFICIENT_DECREASE = 1e-4
CURVATURE = 0.9
MAX_STALLED_ITERATIONS = 20

ValueAndGradient = tuple[float, np.ndarray]


class OptimizationResult(NamedTuple):
    """The final ``point`` and the ``history`` of objective values, starting at the initial point."""

    point: np.ndarray
    history: list[float]


class _LineSearchPoint(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def minimize_batch(
    initial_points: Sequence[np.ndarray],
    evaluate: Callable[[dict[int, np.ndarray]], list[ValueAndGradient]],
    max_iter: int,
    tolerance: float,
) -> list[OptimizationResult]:
    """Minimize from each initial point. Each ``evaluate`` call receives the next point of every unfinished run."""
    runs = [
        _minimize(initial_point, max_iter, tolerance)
        for initial_point in initial_points
    ]
    points = {run_id: next(run) for run_id, run in enumerate(runs)}
    results = {}
    while points:
        for run_id, evaluation in zip(list(points), evaluate(points), strict=True):
            try:
                points[run_id] = runs[run_id].send(evaluation)
            except StopIteration as stop:
                results[run_id] = stop.value
                del points[run_id]
    return [results[run_id] for run_id in range(len(runs))]


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product in the calling thread. BLAS would wait for a thread on every core, which tasks may occupy."""
    return np.einsum("i,i", left, right)


def _minimize(
    point: np.ndarray, max_iter: int, tolerance: float
) -> Generator[np.ndarray, ValueAndGradient, OptimizationResult]:
    value, gradient = yield point
    history = [value]
    corrections = deque(maxlen=NUM_CORRECTIONS)
    search_failed = False
    accepted_values = [np.inf]
    while len(accepted_values) <= max_iter:
        grad_norm = np.sqrt(dot(gradient, gradient))
        if (
            grad_norm <= max(tolerance, 1e-8)
            or abs(value - max(accepted_values[-MAX_STALLED_ITERATIONS:])) <= tolerance
        ):
            break
        direction = _compute_search_direction(gradient, corrections)
        initial_step = (
            1 / np.sqrt(dot(direction, direction)) if len(accepted_values) == 1 else 1.0
        )
        start = _LineSearchPoint(0.0, value, dot(gradient, direction), gradient)
        trial = yield from _line_search(point, direction, start, initial_step)
        if trial is None or trial.step * grad_norm < 1e-10:
            # The corrections may have produced a bad search direction, so clear them and retry once.
            history.append(value)
            if search_failed:
                break
            corrections.clear()
            search_failed = True
            continue
        point_delta = trial.step * direction
        grad_delta = trial.gradient - gradient
        corrections.appendleft((point_delta, grad_delta, dot(point_delta, grad_delta)))
        point = point + point_delta
        value = trial.value
        gradient = trial.gradient
        search_failed = False
        history.append(value)
        accepted_values.append(value)
    return OptimizationResult(point, history)


def _compute_search_direction(gradient: np.ndarray, corrections: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over ``corrections``, which are ordered newest first."""
    direction, alphas = -gradient, []
    for point_delta, grad_delta, curvature in corrections:
        alphas.append(dot(point_delta, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    if corrections:
        _, grad_delta, curvature = corrections[0]
        direction *= curvature / dot(grad_delta, grad_delta)
    for (point_delta, grad_delta, curvature), alpha in zip(
        reversed(corrections), reversed(alphas), strict=True
    ):
        direction += (alpha - dot(grad_delta, direction) / curvature) * point_delta
    return direction


def _line_search(
    point: np.ndarray, direction: np.ndarray, start: _LineSearchPoint, step: float
) -> Generator[np.ndarray, ValueAndGradient, _LineSearchPoint | None]:
    """Find a step satisfying the strong Wolfe conditions, or return None. The step grows until one is bracketed."""
    if not start.slope <= 0:
        return None
    low, high, attempts = start, None, 0
    while attempts < MAX_LINE_SEARCH_STEPS:
        is_bracketing = high is None
        attempts = attempts + 1
        step = (
            step
            if is_bracketing
            else _cubic_interpolate(
                *sorted((low, high), key=lambda endpoint: endpoint.step)
            )
        )
        value, gradient = yield point + step * direction
        trial = _LineSearchPoint(step, value, dot(gradient, direction), gradient)
        if not np.isfinite(value) and is_bracketing:
            step /= 2
        elif not value <= start.value + SUFFICIENT_DECREASE * step * start.slope or (
            value >= low.value and (attempts > 1 or not is_bracketing)
        ):
            high = trial
        elif abs(trial.slope) <= CURVATURE * abs(start.slope):
            return trial
        else:
            overshot = trial.slope * (1 if is_bracketing else high.step - low.step) >= 0
            low, high, step = trial, low if overshot else high, step * 1.5
        if is_bracketing and high is not None:
            attempts = 0
    return None


def _cubic_interpolate(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic interpolant, clamped away from both endpoints."""
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        step = right.step - width * (right.slope + d2 - d1) / (
            right.slope - left.slope + 2 * d2
        )
    return (
        np.clip(step, left.step + 0.1 * width, left.step + 0.9 * width)
        if np.isfinite(step)
        else left.step + width / 2
    )
