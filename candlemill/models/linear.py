"""Least-squares regression with an intercept. Rank-deficient problems use the minimum-norm solution."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Components of the standardised inputs with a smaller standard deviation are rounding noise and get zero weight.
RANK_TOLERANCE = 1e-10


class Coefficients(NamedTuple):
    weights: np.ndarray
    intercept: float

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        # Avoid matmul: its rounding depends on row position, so identical rows could get different predictions.
        return (inputs * self.weights).sum(axis=1) + self.intercept


def fit(inputs: np.ndarray, targets: np.ndarray) -> Coefficients:
    """Regress `targets` on standardised `inputs`."""
    input_means = inputs.mean(axis=0)
    shifted_targets = targets - targets[0]
    weights = _solve_min_norm(
        inputs - input_means, shifted_targets - shifted_targets.mean(), len(targets)
    )
    return Coefficients(
        weights, float(targets[0] + shifted_targets.mean() - input_means @ weights)
    )


def predict_expanding(
    inputs: np.ndarray,
    targets: np.ndarray,
    fold_starts: Sequence[int],
    min_scale: float,
) -> np.ndarray:
    """Predict each fold with a model scaled and fitted on all preceding rows (an expanding window).

    Training rows are stored as the R factor of their QR decomposition, so the cost of a refit is independent
    of the history length. Rows before the first of `fold_starts` get NaN.
    """
    rows = np.column_stack(
        [np.ones(len(targets)), inputs - inputs[0], targets - targets[0]]
    )
    predictions = np.full(len(targets), np.nan)
    r_factor = np.zeros((rows.shape[1], rows.shape[1]))
    n_train = 0
    for start, end in pairwise([*fold_starts, len(targets)]):
        r_factor = np.linalg.qr(np.vstack([r_factor, rows[n_train:start]]), mode="r")
        n_train = start
        means = r_factor[0, 1:] / r_factor[0, 0]
        centred = r_factor[1:, 1:]
        scales = np.linalg.norm(centred[:, :-1], axis=0) / np.sqrt(n_train)
        scales[scales < min_scale] = 1
        weights = (
            _solve_min_norm(centred[:, :-1] / scales, centred[:, -1], n_train) / scales
        )
        predictions[start:end] = (
            (rows[start:end, 1:-1] - means[:-1]) @ weights + means[-1] + targets[0]
        )
    return predictions


def _solve_min_norm(
    centred_inputs: np.ndarray, centred_targets: np.ndarray, n_rows: int
) -> np.ndarray:
    u, singular_values, vt = np.linalg.svd(centred_inputs, full_matrices=False)
    rank_mask = singular_values > RANK_TOLERANCE * np.sqrt(n_rows)
    return vt[rank_mask].T @ (
        u[:, rank_mask].T @ centred_targets / singular_values[rank_mask]
    )
