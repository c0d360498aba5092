"""Ordinal regression with a cumulative logit link.

All grades share one linear score ``s = w . x`` and are separated by ordered thresholds:
``P(grade >= k) = sigmoid(s - threshold[k])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import bounded_slices, lengths_to_offsets, lengths_to_run_ids

_MAX_STEPS = 300
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-5
_ENTRIES_PER_BATCH = 1 << 15

# The L1 penalty is smoothed within about this distance of 0 to make it differentiable.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix stored as per-row entry counts, column indices and values."""

    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        sums = [
            np.bincount(
                lengths_to_run_ids(counts), weights[columns] * values, len(counts)
            )
            for _, counts, columns, values in self._blocks()
        ]
        return np.concatenate(sums)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ vector``."""
        return sum(
            np.bincount(
                columns, np.repeat(vector[rows], counts) * values, self.n_columns
            )
            for rows, counts, columns, values in self._blocks()
        )

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        offsets = lengths_to_offsets(self.counts)
        for rows in bounded_slices(self.counts, _ENTRIES_PER_BATCH):
            entries = slice(offsets[rows.start], offsets[rows.stop])
            yield rows, self.counts[rows], self.columns[entries], self.values[entries]


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(level >= k)`` per score, from 1 for the lowest level to 0 past the highest."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return _sigmoid(scores[:, None] - cutpoints)


def fit_cumulative_logit(
    features: SparseRows, levels: np.ndarray, l1: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds that maximise the log likelihood minus ``l1 * |w|``.

    ``levels`` must be contiguous integers starting at 0. Thresholds are parameterized as the first
    threshold plus the logs of successive gaps, which keeps them ordered.
    """
    n_rows = len(levels)
    n_weights = features.n_columns
    cdf = np.cumsum(np.bincount(levels))[:-1] / max(n_rows, 1)
    if len(cdf) == 0:
        return np.zeros(n_weights), cdf
    init_thresholds = np.log(cdf / (1 - cdf))

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first, log_gaps = np.split(params, [n_weights, n_weights + 1])
        return weights, np.cumsum(
            np.concatenate([first, np.exp(log_gaps.clip(-20, 20))])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores

        # P(level) is the product of sigmoid(-lower), sigmoid(upper) and 1 - exp(lower - upper).
        gap_term = -np.expm1(lower - upper)
        smooth_abs = np.hypot(weights, _SMOOTHING)
        losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_term)
        d_lower = _sigmoid(lower) + (1 / gap_term - 1)
        d_upper = _sigmoid(upper) - 1 / gap_term
        d_weights = l1 * weights / smooth_abs - features.transposed_times(
            d_lower + d_upper
        )
        d_thresholds = (
            np.bincount(levels, d_lower)[1:] + np.bincount(levels, d_upper)[:-1]
        )
        d_gaps = np.cumsum(d_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        return losses.sum() + l1 * smooth_abs.sum(), np.concatenate([d_weights, d_gaps])

    params = np.concatenate(
        [np.zeros(n_weights), init_thresholds[:1], np.log(np.diff(init_thresholds))]
    )
    return unpack_params(_minimise_lbfgs(objective, params))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns (loss, gradient)."""
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            step /= max(np.linalg.norm(gradient), 1)
        for delta_x, delta_grad in history:
            step += (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            ) * delta_x

        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= _TOLERANCE * loss:
            break
    return params
