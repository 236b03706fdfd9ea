"""Multinomial logistic regression on sparse binary features."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A binary COO matrix with ``count`` rows; ``rows`` and ``features`` index its nonzeros."""

    count: int
    rows: np.ndarray
    features: np.ndarray


class LogisticModel(NamedTuple):
    """Per-class feature weights and biases."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, matrix: SparseRows) -> np.ndarray:
        num_rows, rows, features = matrix
        weighted_sums = [
            np.bincount(rows, weights.take(features), num_rows)
            for weights in self.weights
        ]
        return np.array(weighted_sums) + self.bias[:, None]

    def probabilities(self, matrix: SparseRows) -> np.ndarray:
        """Return class probabilities with shape (classes, rows)."""
        return _softmax(self.logits(matrix))


def fit(
    matrix: SparseRows,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 1e-5,
    num_steps: int = 80,
) -> LogisticModel:
    """Minimise the L2-regularised log loss with AdaGrad. ``shape`` is (classes, features)."""
    model = LogisticModel(np.zeros(shape), np.zeros(shape[0]))
    accumulators = [np.full_like(parameter, 1e-7) for parameter in model]
    one_hot_labels = labels == np.arange(shape[0])[:, None]
    for _ in range(num_steps):
        errors = (model.probabilities(matrix) - one_hot_labels) / matrix.count
        weight_gradients = [
            np.bincount(matrix.features, e.take(matrix.rows), shape[1]) for e in errors
        ]
        gradients = np.array(weight_gradients) + l2_penalty * model.weights, errors.sum(
            axis=1
        )
        for parameter, accumulator, gradient in zip(
            model, accumulators, gradients, strict=True
        ):
            accumulator += gradient**2
            parameter -= 0.5 * gradient / np.sqrt(accumulator)
    return model


def calibrate(
    model: LogisticModel, matrix: SparseRows, labels: np.ndarray
) -> LogisticModel:
    """Fit a temperature and a bias offset for the last class on rows held out from `fit`.

    The targets are smoothed as in Platt scaling, so that a perfectly classified holdout set cannot
    drive the probabilities to 0 and 1.
    """
    logits = model.logits(matrix)
    num_classes = len(model.bias)
    is_last_class = np.arange(num_classes) == num_classes - 1
    smoothing = 1 / (np.bincount(labels)[labels] + 2)
    targets = np.where(
        labels == np.arange(num_classes)[:, None],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )

    def loss(params: tuple[float, float]) -> float:
        adjusted_logits = params[0] * logits + params[1] * is_last_class[:, None]
        return -np.sum(targets * np.log(_softmax(adjusted_logits) + 1e-300))

    scale, offset = min(
        itertools.product(np.geomspace(0.25, 4, 17), range(-4, 5)), key=loss
    )
    return LogisticModel(
        scale * model.weights, scale * model.bias + offset * is_last_class
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
