"""Logistic regression on a sparse sample that fits in memory."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tripmart.llm.sparse import SparseRows

MAX_NEWTON_STEPS = 25
MAX_INNER_STEPS = 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: SparseRows, targets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and intercept.

    Targets are probabilities. Uses Newton-CG to minimize the log loss plus ``l2_penalty / 2`` times
    the sum of squared weights.
    """

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features.dot(params[:-1]) + params[-1]

    def backpropagate(logit_grads: np.ndarray, params: np.ndarray) -> np.ndarray:
        return np.append(
            features.weighted_sum(logit_grads) + l2_penalty * params[:-1],
            logit_grads.sum(),
        )

    def compute_loss(params: np.ndarray) -> float:
        logits = compute_logits(params)
        regularization = l2_penalty / 2 * np.square(params[:-1]).sum()
        return (np.logaddexp(0, logits) - targets * logits).sum() + regularization

    def compute_newton_step(params: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(compute_logits(params))
        curvature = np.maximum(probabilities * (1 - probabilities), 1e-9)
        gradient = backpropagate(probabilities - targets, params)
        return _solve_conjugate_gradient(
            lambda v: backpropagate(curvature * compute_logits(v), v), -gradient
        )

    params = np.zeros(features.width + 1)
    loss = compute_loss(params)
    for _ in range(MAX_NEWTON_STEPS):
        step = compute_newton_step(params)
        while (new_loss := compute_loss(params + step)) > loss:
            step /= 2
        params, improvement, loss = params + step, loss - new_loss, new_loss
        if improvement <= 1e-3 * loss:
            break
    return params[:-1], float(params[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, stopping at a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    sq_norm = initial_sq_norm = np.square(residual).sum()
    for _ in range(MAX_INNER_STEPS):
        if sq_norm <= 0.01 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction * product).sum()
        solution += step_size * direction
        residual -= step_size * product
        sq_norm, prev_sq_norm = np.square(residual).sum(), sq_norm
        direction = residual + sq_norm / prev_sq_norm * direction
    return solution
