"""A full-batch L-BFGS optimiser (Nocedal and Wright, 2006) that yields its weights after every step."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Computes the loss and its gradient at the given weights, in one pass over the data.
LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MEMORY, _TRIES, _TOLERANCE = 10, 10, 1e-6
# Constants of the strong Wolfe conditions: c1 (sufficient decrease) and c2 (curvature).
_LEAST_GAIN, _MOST_SLOPE = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    length: float
    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    slope: float


def minimize_lbfgs(loss_fn: LossFunction, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the weights after each step. Once the loss converges, the final weights repeat indefinitely."""
    loss, gradient = loss_fn(weights)
    initial_loss = loss
    history = deque(maxlen=_MEMORY)
    while np.linalg.norm(gradient) > max(_TOLERANCE * loss, 1e-8):
        direction = _search_direction(gradient, history)
        start = _LineSearchPoint(0.0, weights, loss, gradient, gradient @ direction)
        if next_point := _wolfe_line_search(
            loss_fn, start, direction, 1.0 if history else 1 / np.linalg.norm(direction)
        ):
            history.append(
                (next_point.weights - weights, next_point.gradient - gradient)
            )
            _, weights, loss, gradient, _ = next_point
            yield weights
            if initial_loss - loss <= _TOLERANCE * initial_loss:
                break
        elif history:
            history.clear()
        else:
            break
    while True:
        yield weights


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over the recent weight and gradient differences."""
    direction, alphas = -gradient, []
    for weight_diff, grad_diff in reversed(history):
        alphas.append(weight_diff @ direction / (weight_diff @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        weight_diff, grad_diff = history[-1]
        direction *= weight_diff @ grad_diff / (grad_diff @ grad_diff)
    for weight_diff, grad_diff in history:
        direction += (
            alphas.pop() - grad_diff @ direction / (weight_diff @ grad_diff)
        ) * weight_diff
    return direction


def _wolfe_line_search(
    loss_fn: LossFunction,
    start: _LineSearchPoint,
    direction: np.ndarray,
    step_size: float,
) -> _LineSearchPoint | None:
    """Find a point meeting the strong Wolfe conditions, or None. Grow the step until one is bracketed, then zoom in."""
    low, high, tries_left = start, None, _TRIES
    while tries_left and np.isfinite(step_size):
        weights = start.weights + step_size * direction
        tries_left = tries_left - 1
        loss, gradient = loss_fn(weights)
        point = _LineSearchPoint(
            step_size, weights, loss, gradient, gradient @ direction
        )
        bracketed = high is not None
        if not (
            loss <= start.loss + _LEAST_GAIN * step_size * start.slope
            and loss < low.loss
        ):
            high = point
        elif abs(point.slope) <= _MOST_SLOPE * abs(start.slope):
            return point
        else:
            overshot = point.slope * (high.length - low.length if bracketed else 1) >= 0
            low, high = point, low if overshot else high
        if high and not bracketed:
            tries_left = _TRIES
        step_size = (
            _cubic_interpolate(
                *sorted((low, high), key=lambda endpoint: endpoint.length)
            )
            if high
            else 1.5 * step_size
        )
    return None


def _cubic_interpolate(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the step size that minimises the cubic through two points, clipped to the middle 80% of their interval."""
    span = right.length - left.length
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.loss - left.loss, span)
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - span * np.clip(fraction, 0.1, 0.9)
