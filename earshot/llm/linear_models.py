"""Logistic regression on a bounded sample: sparse for feature views, dense for calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from earshot.llm.views import N_FEATURES, Features

_EPOCHS = 3
_BATCH_ROWS = 32
_MIN_STEPS = 200
_LEARNING_RATE = 4.0
_SMOOTHING = 8.0
_NEWTON_STEPS = 25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class SparseModel:
    """A logistic regression model over hashed features, stored as non-zero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    _all_weights: np.ndarray | None = field(default=None, init=False, repr=False)

    @classmethod
    def fit(cls, packed: Sequence[bytes], labels: np.ndarray) -> SparseModel:
        """Fit to 0/1 ``labels`` by mini-batch gradient descent, skipping rows with a NaN label.

        Each feature's learning rate grows with its naive Bayes log ratio, so that a few
        discriminative words outweigh the rest of a long text (Wang and Manning, "Baselines and
        Bigrams", ACL 2012).
        """
        labelled = np.flatnonzero(~np.isnan(labels))
        weights = np.zeros(N_FEATURES)
        bias = _log_odds(labels[labelled])
        n_batches = -(-len(labelled) // _BATCH_ROWS)
        if not n_batches:
            return cls._without_zeros(weights, bias)

        counts = np.zeros(2 * N_FEATURES, np.float32)
        for batch in np.array_split(labelled, n_batches):
            rows, columns, _ = Features.unpacked(packed, batch).cells()
            np.add.at(
                counts, 2 * columns + labels[batch].astype(np.intp)[rows], np.float32(1)
            )
        counts = counts.reshape(-1, 2)
        class_fractions = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
        rates = (
            _LEARNING_RATE
            * np.diff(np.log(counts / class_fractions + _SMOOTHING), axis=1).ravel()
            ** 2
        )

        rng = np.random.default_rng(0)
        for _ in range(max(_EPOCHS, _MIN_STEPS // n_batches)):
            for batch in np.array_split(rng.permutation(labelled), n_batches):
                rows, columns, values = Features.unpacked(packed, batch).cells()
                margins = (
                    np.bincount(rows, weights[columns] * values, len(batch)) + bias
                )
                errors = labels[batch] - sigmoid(margins)
                np.add.at(weights, columns, errors[rows] * values * rates[columns])
                bias += errors.mean()
        return cls._without_zeros(weights, bias)

    def margins(self, features: Features) -> np.ndarray:
        """Return the uncalibrated log odds of each document."""
        rows, columns, values = features.cells()
        n_documents = len(features.offsets) - 1
        return (
            np.bincount(rows, self._by_feature()[columns] * values, n_documents)
            + self.bias
        )

    @classmethod
    def _without_zeros(cls, weights: np.ndarray, bias: float) -> SparseModel:
        features = np.flatnonzero(weights).astype(np.int32)
        return cls(features, weights[features].astype(np.float32), bias)

    def _by_feature(self) -> np.ndarray:
        """Return the dense weight vector, built lazily so that only scoring tasks allocate it."""
        if self._all_weights is None:
            self._all_weights = np.zeros(N_FEATURES, np.float32)
            self._all_weights[self.features] = self.weights
        return self._all_weights


class Calibration(NamedTuple):
    """A linear map from raw scores to calibrated log odds."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, start: np.ndarray
    ) -> Calibration:
        """Fit Platt scaling to ``scores``, which has one column per score.

        Slopes are regularised towards ``start``, so they stay close to it on small samples.
        """
        labelled = ~np.isnan(labels)
        inputs = np.column_stack([scores[labelled], np.ones(labelled.sum())])
        is_positive = labels[labelled] == 1
        targets = np.where(
            is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
        )
        prior = np.append(start, 0.0)
        coefs = np.zeros_like(prior)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ coefs)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + np.eye(len(prior))
            coefs -= np.linalg.solve(
                hessian, inputs.T @ (probs - targets) + coefs - prior
            )
        return cls(coefs[:-1], float(coefs[-1]))

    def logits(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of each row of ``scores``."""
        return scores @ self.slopes + self.intercept


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
