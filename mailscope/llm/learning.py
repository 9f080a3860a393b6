"""Shared utilities for the small models: an AdamW optimiser and two probability calibrators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, *output_dims: int
) -> np.ndarray:
    """Return initial weights that preserve the variance of the layer's input (LeCun normal)."""
    return (rng.standard_normal((fan_in, *output_dims)) / np.sqrt(fan_in)).astype(
        np.float32
    )


def optimise_adamw(
    parameters: Parameters,
    gradient_fn: Callable[[], Parameters],
    steps: int,
    rate: float,
    weight_decay: float,
) -> None:
    """Update ``parameters`` in place with AdamW, decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in parameters.items()}
    second_moments = {
        name: np.zeros_like(values) for name, values in parameters.items()
    }
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
            direction = first_moments[name] / (1 - 0.9**step) / rms
            parameters[name] -= step_size * (
                direction + weight_decay * parameters[name]
            )


@dataclass(frozen=True)
class IsotonicCalibration:
    """Isotonic regression: the best-fitting non-decreasing map from scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibration:
        """Fit with the pool adjacent violators algorithm (PAVA)."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools: list[np.ndarray] = []
        for positives, count in zip(np.bincount(inverse, labels), np.bincount(inverse)):
            pool = np.array([positives, count, 1])
            while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
                pool += pools.pop()
            pools.append(pool)
        positives, counts, widths = np.transpose(pools)
        return cls(unique_scores, np.repeat(positives / counts, widths.astype(int)))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


@dataclass(frozen=True)
class PlattCalibration:
    """Platt scaling: a logistic map from scores to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> PlattCalibration:
        """Fit with Newton's method, smoothing the targets so that the slope stays finite."""
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(2)
        for _ in range(30):
            probabilities = sigmoid(inputs @ weights)
            hessian = (
                inputs.T * (probabilities * (1 - probabilities))
            ) @ inputs + 1e-2 * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        return cls(*weights.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(float) + self.intercept)
