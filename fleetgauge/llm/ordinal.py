"""Cumulative-link ordinal regression on sparse features.

A single weight vector scores each row, and ordered thresholds map the score to a grade:
``P(grade > k) = sigmoid(score - thresholds[k])``. Weights are non-negative, so a row with no known
features gets the lowest score, and padding a text with benign words cannot offset other features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS = 400
_STEP_SIZE = 2.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit(
    features: SparseRows, grades: np.ndarray, width: int, grade_count: int, l1: float
) -> OrdinalModel:
    """Maximize the log-likelihood with an L1 penalty of strength ``l1``, using proximal AdaGrad.

    Thresholds are parameterized as the first threshold and the log gaps, which keeps them ordered. They
    are initialized from the grade frequencies, so with no training rows the model predicts grade 0.
    """
    smoothed_counts = (
        np.bincount(grades, minlength=grade_count)
        + np.r_[1.0, np.full(grade_count - 1, 1e-3)]
    )
    cumulative_probs = np.cumsum(smoothed_counts)[:-1] / smoothed_counts.sum()
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.r_[
        np.zeros(width), initial_thresholds[0], np.log(np.diff(initial_thresholds))
    ]
    squared_grad_sum = np.ones_like(parameters)
    for _ in range(_STEPS):
        gradient = _gradient(
            _model_from_parameters(parameters, width), features, grades
        )
        squared_grad_sum += gradient**2
        learning_rates = _STEP_SIZE / np.sqrt(squared_grad_sum)
        parameters -= learning_rates * gradient
        parameters[:width] = np.maximum(
            parameters[:width] - learning_rates[:width] * l1, 0
        )
    return _model_from_parameters(parameters, width)


def _model_from_parameters(parameters: np.ndarray, width: int) -> OrdinalModel:
    return OrdinalModel(
        parameters[:width],
        np.cumsum(np.r_[parameters[width], np.exp(parameters[width + 1 :])]),
    )


def _gradient(
    model: OrdinalModel, features: SparseRows, grades: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights, first threshold and log gaps."""
    scores = features.times(model.weights)
    edges = np.r_[-np.inf, model.thresholds, np.inf]
    # This formulation avoids a vanishing gradient when a row's score is far outside its grade's interval.
    gap_term = (np.exp(-np.diff(edges)) / -np.expm1(-np.diff(edges)))[grades]
    grad_lower = _sigmoid(edges[grades] - scores) + gap_term
    grad_upper = -_sigmoid(scores - edges[grades + 1]) - gap_term
    grad_scores = -(grad_lower + grad_upper)
    grad_weights = np.bincount(
        features.columns,
        features.values * grad_scores[features.rows],
        len(model.weights),
    )
    grad_edges = np.bincount(grades, grad_lower, len(edges)) + np.bincount(
        grades + 1, grad_upper, len(edges)
    )
    grad_suffix_sums = np.cumsum(grad_edges[-2:0:-1])[::-1]
    return np.r_[grad_weights, grad_suffix_sums * np.r_[1.0, np.diff(model.thresholds)]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
