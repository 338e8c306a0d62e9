"""Cumulative-link regression: P(grade > j) = sigmoid(x @ w - threshold_j), with w shared over j."""

from typing import NamedTuple

import numpy as np

from shelflists.llm.arrays import sum_segments

_NUM_ITERATIONS = 250
_LEARNING_RATE = 0.3
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.98


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix, stored as per-row entry counts, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return sum_segments(weights[self.columns] * self.values, self.lengths)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of exceeding each threshold, with one row per score."""
    return 0.5 + 0.5 * np.tanh((scores[:, None] - thresholds) / 2)


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (first threshold, then log gaps) to ordered thresholds."""
    return np.cumsum(np.append(threshold_params[:1], np.exp(threshold_params[1:])))


def _compute_gradient(
    features: SparseRows,
    labels: np.ndarray,
    weights: np.ndarray,
    threshold_params: np.ndarray,
):
    """Return the negative log-likelihood gradient: weights first, then threshold parameters."""
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
    )
    tail_probs = tail_probabilities(features.dot(weights), cutpoints)
    p_at_least, p_above = tail_probs[np.arange(len(labels)), [labels, labels + 1]]
    gap_term = 1 / np.expm1(np.diff(cutpoints))[labels]
    entry_grad = np.repeat(p_at_least + p_above - 1, features.lengths) * features.values
    weight_grad = np.bincount(features.columns, entry_grad, len(weights))
    cutpoint_grad = np.bincount(labels, 1 - p_at_least + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(labels + 1, p_above + gap_term, len(cutpoints))
    threshold_param_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    return np.concatenate([weight_grad, threshold_param_grad])


def fit_ordinal(features: SparseRows, labels: np.ndarray, n_features: int, l1: float):
    """Fit weights and ordered thresholds for labels 0, 1, ... using full-batch proximal Adam.

    The L1 penalty keeps a weight at zero unless about ``l1`` rows are misclassified without it.
    """
    parameters = np.zeros(n_features + labels.max(initial=0))
    weights = parameters[:n_features]
    threshold_params = parameters[n_features:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_ITERATIONS + 1 if len(threshold_params) else 0):
        gradient = _compute_gradient(features, labels, weights, threshold_params)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * min(
            step / 25, 1.0, 3 * (1 - step / _NUM_ITERATIONS)
        )
        step_sizes = learning_rate / (
            np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1
        )
        parameters -= step_sizes * first_moment
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - l1 * step_sizes[:n_features], 0
        )
    return weights, _decode_thresholds(threshold_params)
