"""The cumulative-link model with logit link (McCullagh, 1980), fitted by penalised likelihood.

    P(level > k | x) = sigmoid(weights @ x - thresholds[k])

All levels share the weights, and the thresholds are increasing, so tail probabilities never cross.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 300
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows. Row ``i``'s entries start at ``offsets[i]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns] * self.values, self.offsets[:-1])

    def transposed_times(
        self, row_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        terms = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, terms, num_features)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns the loss and gradient."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        else:
            step /= max(np.linalg.norm(step), 1)
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _decode_thresholds(params: np.ndarray) -> np.ndarray:
    """Reconstruct the thresholds from the lowest one and the logarithms of successive gaps."""
    return np.cumsum(np.concatenate([params[:1], np.exp(params[1:])]))


def negative_log_likelihood(
    params: np.ndarray,
    features: SparseRows,
    levels: np.ndarray,
    num_features: int,
    ridge: float,
) -> tuple[float, np.ndarray]:
    """Return the penalised loss and its gradient.

    ``params`` holds ``num_features`` weights followed by the encoded thresholds.
    """
    weights = params[:num_features]
    gaps = np.exp(params[num_features + 1 :])
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(params[num_features:]), [np.inf]]
    )
    score = features.times(weights)
    lower = cutpoints[levels] - score
    upper = cutpoints[levels + 1] - score
    # Factor sigmoid(upper) - sigmoid(lower) into a product to avoid catastrophic cancellation.
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
    grad_lower = sigmoid(lower) + (1 - gap_factor) / gap_factor
    grad_upper = -sigmoid(-upper) - (1 - gap_factor) / gap_factor
    grad_cutpoints = np.bincount(levels, grad_lower, len(cutpoints)) + np.bincount(
        levels + 1, grad_upper, len(cutpoints)
    )
    grad_threshold_params = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
        [[1], gaps]
    )
    grad_weights = (
        features.transposed_times(-grad_lower - grad_upper, num_features)
        + ridge * weights
    )
    return loss + ridge / 2 * (weights @ weights), np.concatenate(
        [grad_weights, grad_threshold_params]
    )


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, num_features: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. ``levels`` must include every value from 0 to some K > 0."""
    initial_params = np.zeros(num_features + levels.max())
    fitted_params = _minimise(
        lambda params: negative_log_likelihood(
            params, features, levels, num_features, ridge
        ),
        initial_params,
    )
    return fitted_params[:num_features], _decode_thresholds(
        fitted_params[num_features:]
    )
