"""Logistic regression with an elastic-net penalty on a sparse matrix of bounded size."""

import numpy as np

from tabwright.llm.arrays import lengths_to_offsets

_NEW_FEATURES_PER_ROUND = 32
_MAX_ROUNDS = 24
_SWEEPS_PER_ROUND = 5
_TOLERANCE = 1e-2
_MAX_MARGIN_STEP = 2.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_sparse_logistic(
    coo_entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_features: int,
    labels: np.ndarray,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept to a sparse matrix in COO format (rows, columns, values) with 0/1 labels.

    Runs coordinate descent on a working set, adding the features with the largest absolute gradients each round.
    """
    order = np.argsort(coo_entries[1], kind="stable")
    rows, features, values = (array[order] for array in coo_entries)
    offsets = lengths_to_offsets(np.bincount(features, minlength=n_features))
    weights = np.zeros(n_features)
    intercept = float(np.log(labels.mean() / (1 - labels.mean())))
    margins = np.full(len(labels), intercept)
    ones = np.ones(len(labels))
    for _ in range(_MAX_ROUNDS):
        gradients = np.bincount(
            features, values * (sigmoid(margins) - labels)[rows], n_features
        )
        kkt_violations = np.where(weights == 0, np.abs(gradients) - l1, 0)
        new_features = [
            j
            for j in np.argsort(-kkt_violations, kind="stable")[
                :_NEW_FEATURES_PER_ROUND
            ]
            if kkt_violations[j] > _TOLERANCE
        ]
        prev_margins = margins.copy()
        for _ in range(_SWEEPS_PER_ROUND):
            for j in np.union1d(np.flatnonzero(weights), new_features).astype(int):
                row_indices = rows[offsets[j] : offsets[j + 1]]
                column = values[offsets[j] : offsets[j + 1]]
                step = _newton_step(
                    weights[j],
                    column,
                    margins[row_indices],
                    labels[row_indices],
                    l1,
                    l2,
                )
                weights[j] += step
                margins[row_indices] += step * column
            step = _newton_step(intercept, ones, margins, labels, 0.0, 1e-9)
            intercept += step
            margins += step
        if not new_features and np.abs(margins - prev_margins).max() < _TOLERANCE:
            break
    return weights, float(intercept)


def _newton_step(
    weight: float,
    column: np.ndarray,
    margins: np.ndarray,
    labels: np.ndarray,
    l1: float,
    l2: float,
) -> float:
    """Return the soft-thresholded Newton step for one weight, clipped to limit the change in any margin."""
    probabilities = sigmoid(margins)
    curvature = column**2 @ (probabilities * (1 - probabilities))
    linear_term = curvature * weight - column @ (probabilities - labels)
    new_weight = (
        np.sign(linear_term) * max(abs(linear_term) - l1, 0.0) / (curvature + l2)
    )
    max_step = _MAX_MARGIN_STEP / np.abs(column).max()
    return max(-max_step, min(max_step, new_weight - weight))
