"""Cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector produces a score, and ordered thresholds map scores to grades:

    P(grade > k) = sigmoid(score - thresholds[k])
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from reelcart.llm.features import SparseRows

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-4


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score and grade ``k``; the first column is always 1."""
    return _sigmoid(scores[:, None] - np.append(-np.inf, thresholds))


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, prior_stds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum a posteriori weights and thresholds for zero-based ordinal ``labels``.

    Each weight has a zero-mean Gaussian prior whose standard deviation is given by ``prior_stds``.
    """
    n_thresholds = labels.max()
    active_columns = np.flatnonzero(prior_stds)
    scaled = features.with_values(
        features.values * prior_stds[features.columns]
    ).narrowed(prior_stds > 0)

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        """Build the thresholds from the first one and the gaps, which softplus keeps positive."""
        return np.cumsum(np.append(params[0], np.logaddexp(0, params[1:n_thresholds])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        cutpoints = np.concatenate([[-np.inf], get_thresholds(params), [np.inf]])
        scores = scaled.dot(weights)
        lower_margin = scores - cutpoints[labels]
        upper_margin = cutpoints[labels + 1] - scores
        # P(label) = sigmoid(lower_margin) * sigmoid(upper_margin) * gap_factor, stable in the tails.
        gap_factor = np.maximum(-np.expm1(-np.diff(cutpoints)), np.finfo(float).eps)[
            labels
        ]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        lower_term = _sigmoid(-lower_margin)
        upper_term = _sigmoid(-upper_margin)
        gap_term = 1 / gap_factor - 1
        threshold_grad = np.bincount(labels, lower_term + gap_term)[1:]
        threshold_grad -= np.bincount(labels, upper_term + gap_term)[:-1]
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(params[1:n_thresholds])
        )
        weight_grad = (
            scaled.combine(upper_term - lower_term, len(active_columns)) + weights
        )
        return loss.sum() + _deterministic_dot(weights, weights) / 2, np.append(
            gap_grad, weight_grad
        )

    best_params = minimize_lbfgs(
        loss_and_gradient, np.zeros(n_thresholds + len(active_columns))
    )
    weights = np.zeros(len(prior_stds))
    weights[active_columns] = best_params[n_thresholds:] * prior_stds[active_columns]
    return weights, get_thresholds(best_params)


def minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimise a smooth function using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / (1 + np.abs(gradient).max())
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(_deterministic_dot(param_delta, step) / curvature)
            step -= alphas[-1] * grad_delta
        step *= scale
        for param_delta, grad_delta, curvature in history:
            step += (
                alphas.pop() - _deterministic_dot(grad_delta, step) / curvature
            ) * param_delta
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * _deterministic_dot(gradient, step):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * max(loss, 1):
            break
        if (curvature := _deterministic_dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
            scale = curvature / _deterministic_dot(grad_delta, grad_delta)
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product in one thread, unlike ``@``, so fits are reproducible across machines."""
    return np.einsum("i,i", left, right)
