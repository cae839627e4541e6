"""Batched minimisation of convex functions, with one joint evaluation per step.

Runs L-BFGS (Nocedal, 1980) on each row of a weight matrix. No Hessian is needed: curvature is
estimated from the gradient differences over the last few steps.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MEMORY = 8


class LossEvaluation(NamedTuple):
    """Each function's ``loss`` and ``gradient``, and an approximate inverse-Hessian operator."""

    loss: np.ndarray
    gradient: np.ndarray
    precondition: Callable[[np.ndarray], np.ndarray]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("lw,lw->l", left, right)[:, None]


def _safe_divide(
    numer: np.ndarray, denom: np.ndarray, default: float = 0.0
) -> np.ndarray:
    return np.divide(numer, denom, out=np.full(denom.shape, default), where=denom > 0)


def _compute_search_direction(current: LossEvaluation, history: deque) -> np.ndarray:
    direction, alphas = -current.gradient, []
    for s, y in reversed(history):
        alphas.append(_safe_divide(_rowwise_dot(s, direction), _rowwise_dot(s, y)))
        direction = direction - alphas[-1] * y
    direction = current.precondition(direction)
    if history:
        s, y = history[-1]
        direction *= _safe_divide(
            _rowwise_dot(s, y), _rowwise_dot(y, current.precondition(y)), 1.0
        )
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _safe_divide(_rowwise_dot(y, direction), _rowwise_dot(s, y))
        ) * s
    return direction


def minimise(
    objective: Callable[[np.ndarray], LossEvaluation],
    weights: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> np.ndarray:
    """Optimise the weights until no row's predicted relative loss decrease exceeds ``tolerance``.

    If a step increases a row's loss, that row keeps its weights and halves its step size for the
    next iteration, so one row's backtracking line search adds no cost for the others.
    """
    current = objective(weights)
    history = deque(maxlen=MEMORY)
    step_sizes = np.ones((len(weights), 1))
    for _ in range(max_steps):
        direction = _compute_search_direction(current, history)
        if np.all(
            -_rowwise_dot(direction, current.gradient)[:, 0] <= tolerance * current.loss
        ):
            return weights + direction
        step = step_sizes * direction
        trial = objective(weights + step)
        history.append((step, trial.gradient - current.gradient))
        accepted = (trial.loss <= current.loss)[:, None]
        weights = weights + accepted * step
        step_sizes = np.where(accepted, 1, step_sizes / 2)
        gradient = np.where(accepted, trial.gradient, current.gradient)
        current = LossEvaluation(
            np.minimum(trial.loss, current.loss), gradient, trial.precondition
        )
    return weights
