"""Logistic regression on sparse binary features, fitted on a bounded sample and applied on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from rollbook.llm.words import RaggedArray

_NUM_STEPS = 500
_BATCH_SIZE = 512
_INITIAL_LEARNING_RATE = 0.3
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _dense_gradient(
    batch: RaggedArray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    design_matrix = np.zeros((len(batch), len(weights)), np.float32)
    design_matrix[batch.owners, batch.values] = design_matrix[:, -1] = 1
    return design_matrix.T @ (softmax(design_matrix @ weights) - targets)


def _sparse_gradient(
    batch: RaggedArray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    active_features = batch.distinct()
    row_ids = active_features.owners
    feature_ids = active_features.values
    logits = np.column_stack(
        [np.bincount(row_ids, column[feature_ids], len(batch)) for column in weights.T]
    )
    errors = softmax(logits + weights[-1]) - targets
    weight_gradient = np.column_stack(
        [
            np.bincount(feature_ids, column[row_ids], len(weights) - 1)
            for column in errors.T
        ]
    )
    return np.vstack([weight_gradient, errors.sum(axis=0)]).astype(np.float32)


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one weight per ``vocabulary`` feature and class. Duplicate features count once."""

    vocabulary: pd.Index
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: RaggedArray,
        targets: np.ndarray,
        vocabulary: pd.Index,
        *,
        l1: float = 0.0,
        l2: float = 0.0,
        sparse: bool = False,
    ) -> LinearModel:
        """Minimize cross-entropy against ``targets``, which holds class probabilities for each row of ``features``.

        Uses mini-batch Adam with a fixed seed, applying soft thresholding after each step.

        Args:
            l1, l2: Regularization strengths, relative to the loss summed over all rows.
            sparse: Avoid building a dense design matrix, so the vocabulary can be arbitrarily large.
        """
        gradient_fn = _sparse_gradient if sparse else _dense_gradient
        indexed_features = features.numbered_by(vocabulary)
        # The last row is the bias, which is not regularized.
        weights = np.zeros((len(vocabulary) + 1, targets.shape[1]), np.float32)
        weights[-1] = np.log(targets.sum(axis=0) + 1)
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        rng = np.random.default_rng(0)
        for step in range(1, _NUM_STEPS + 1):
            row_ids = rng.choice(
                len(targets), min(len(targets), _BATCH_SIZE), replace=False
            )
            gradient = gradient_fn(
                indexed_features.take(row_ids),
                targets[row_ids].astype(np.float32),
                weights,
            ) / len(row_ids)
            gradient[:-1] += l2 / len(targets) * weights[:-1]
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            step_size = (
                _INITIAL_LEARNING_RATE
                * (1 - step / (_NUM_STEPS + 1))
                / (np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**step)) + 1e-8)
            )
            weights -= step_size * first_moment / (1 - _MOMENTUM**step)
            shrinkage = step_size[:-1] * l1 / len(targets)
            weights[:-1] -= np.clip(weights[:-1], -shrinkage, shrinkage)
        return cls(vocabulary, weights[:-1].astype(float), weights[-1].astype(float))

    def logits(self, features: RaggedArray) -> np.ndarray:
        """Return the class logits for each row of ``features``."""
        active_features = features.numbered_by(self.vocabulary).distinct()
        row_ids = active_features.owners
        sums = [
            np.bincount(row_ids, column[active_features.values], len(active_features))
            for column in self.weights.T
        ]
        return np.column_stack(sums) + self.bias
