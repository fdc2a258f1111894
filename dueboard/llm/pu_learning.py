"""Train a linear classifier on positive and unlabelled examples (PU learning).

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017).
Unlabelled examples are a mixture with a known fraction of positives, the class prior. The negative
risk is therefore the risk of classifying unlabelled examples as negative, minus the prior times the
risk of classifying positives as negative. Overfitting drives this estimate below zero; when that
happens, the step performs gradient ascent on the negative risk instead.
"""

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_MOMENTUM = 0.9
_SCALE_MOMENTUM = 0.99


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_non_negative_pu(
    positives: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk under the sigmoid loss with full-batch Adam.

    ``l2_penalties`` holds the ridge penalty of each feature. Weights are constrained to be
    non-negative, so adding benign content is never evidence for the negative class.

    Returns:
        The weights and the bias.
    """
    parameters, first_moment, second_moment = np.zeros((3, len(l2_penalties) + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        positive_score, positive_grad = _mean_score_and_gradient(positives, parameters)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(
            unlabelled, parameters
        )
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        grad = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        grad[:-1] += l2_penalties * parameters[:-1]

        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (grad**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-12
        parameters -= _LEARNING_RATE * first_moment / (1 - _MOMENTUM**step) / grad_rms
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _mean_score_and_gradient(
    examples: SparseRows, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score (the loss of classifying the examples as negative) and its gradient."""
    scores = sigmoid(examples.times(parameters) + parameters[-1])
    margin_grads = scores * (1 - scores) / examples.count
    entry_grads = examples.values * margin_grads[examples.rows]
    weight_grads = np.bincount(examples.columns, entry_grads, len(parameters) - 1)
    return scores.mean(), np.append(weight_grads, margin_grads.sum())
