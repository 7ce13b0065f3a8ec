"""In-memory logistic regression with soft labels, for a bounded number of rows."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from wattloom.llm.batches import lengths_to_offsets
from wattloom.llm.limits import warn_limit_reached

_MAX_STEPS = 2000
_REMEMBERED_STEPS = 20
_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without risk of overflow."""
    return (1 + np.tanh(margins / 2)) / 2


class Features(NamedTuple):
    """A feature matrix of ``dense`` columns followed by ``n_buckets`` sparse columns.

    ``buckets`` concatenates the nonzero column indices of all rows, and ``sizes`` gives their count per row. Each row's
    sparse values are equal and L2-normalized, so that a large number of buckets does not dominate the dense features.
    """

    dense: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray
    n_buckets: int

    @classmethod
    def of(cls, dense: np.ndarray) -> "Features":
        """Build a feature matrix with no sparse columns."""
        return cls(dense, np.zeros(0, np.int32), np.zeros(len(dense), np.int64), 0)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``. Results are bitwise independent of the other rows."""
        dense_weights, bucket_weights = np.split(weights, [self.dense.shape[1]])
        sums = np.zeros(len(self.sizes))
        has_buckets = self.sizes > 0
        sums[has_buckets] = np.add.reduceat(
            bucket_weights[self.buckets],
            lengths_to_offsets(self.sizes)[:-1][has_buckets],
        )
        return (self.dense * dense_weights).sum(axis=1) + sums / np.sqrt(
            np.maximum(self.sizes, 1)
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        sums = np.zeros(self.n_buckets)
        np.add.at(
            sums,
            self.buckets,
            np.repeat(row_weights / np.sqrt(np.maximum(self.sizes, 1)), self.sizes),
        )
        return np.concatenate([row_weights @ self.dense, sums])


def fit_logistic(
    features: Features,
    targets: np.ndarray,
    row_weights: np.ndarray,
    penalties: np.ndarray | float,
) -> np.ndarray:
    """Return the weights that minimise weighted cross-entropy to ``targets`` (0 to 1) plus per-weight L2 penalties."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.margins(weights)
        loss = (
            row_weights @ (np.logaddexp(0, margins) - targets * margins)
            + (penalties * weights) @ weights / 2
        )
        return (
            loss,
            features.column_sums(row_weights * (sigmoid(margins) - targets))
            + penalties * weights,
        )

    return _minimise_lbfgs(
        objective, np.zeros(features.dense.shape[1] + features.n_buckets)
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective, starting from ``x``, using L-BFGS with a backtracking line search."""
    loss, grad = objective(x)
    history = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MAX_STEPS):
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        if -(grad @ step) <= _TOLERANCE * max(loss, 1):
            return x
        while (trial := objective(x + step))[0] > loss + 1e-4 * (grad @ step):
            step = step / 2
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial
    warn_limit_reached(f"the logistic regression has not settled in {_MAX_STEPS} steps")
    return x
