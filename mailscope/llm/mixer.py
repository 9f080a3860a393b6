"""Combine several predictions of a bit using gated logistic mixing and a probability correction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mailscope.llm.learning import sigmoid

# The probability map has one correction per unit-width bin of the mixed logit within this range.
_LOGIT_RANGE = 12
# Prior strength of the initial weights and corrections, in pseudo-observations.
_WEIGHT_PRIOR = 20.0
_CORRECTION_PRIOR = 20.0


@dataclass
class Mixer:
    """Gated logistic mixer followed by an adaptive probability map (Mahoney, 2005).

    A gate selects the weights for a weighted sum of the predictors' logits. The map, indexed by a
    small context and by that sum, then corrects it.

    Both stages are trained online with Newton steps. The accumulated curvature shrinks later steps
    and allows mixers trained on different data to be merged by precision-weighted averaging.
    """

    weights: np.ndarray
    weight_curvature: np.ndarray
    corrections: np.ndarray
    correction_curvature: np.ndarray

    @classmethod
    def untrained(cls, predictors: int, gates: int, contexts: int) -> Mixer:
        """Create a mixer that averages its inputs."""
        n_bins = contexts * 2 * _LOGIT_RANGE
        return cls(
            weights=np.full((gates, predictors), 1 / predictors, np.float32),
            weight_curvature=np.tile(_WEIGHT_PRIOR * np.eye(predictors), (gates, 1, 1)),
            corrections=np.zeros(n_bins, np.float32),
            correction_curvature=np.full(n_bins, _CORRECTION_PRIOR),
        )

    def predict(
        self, inputs: np.ndarray, gates: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return the logit that the bit is 1 for each row of predictor logits."""
        mixed_logits, bins = self._mix(inputs, gates, contexts)
        return mixed_logits + self.corrections.take(bins)

    def learn(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        contexts: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Update both stages with one Newton step on ``bits``, weighted by ``counts``."""
        mixed_logits, bins = self._mix(inputs, gates, contexts)

        error, curvature = _log_loss_derivatives(
            mixed_logits + self.corrections[bins], bits, counts
        )
        self.correction_curvature += np.bincount(bins, curvature, len(self.corrections))
        self.corrections += np.bincount(bins, error, len(self.corrections)) / (
            self.correction_curvature
        )

        def sum_by_gate(values: np.ndarray) -> np.ndarray:
            sums = [
                np.bincount(gates, values * logits, len(self.weights))
                for logits in inputs.T
            ]
            return np.stack(sums, axis=1)

        error, curvature = _log_loss_derivatives(mixed_logits, bits, counts)
        self.weight_curvature += np.stack(
            [sum_by_gate(curvature * logits) for logits in inputs.T], axis=1
        )
        self.weights += np.linalg.solve(
            self.weight_curvature, sum_by_gate(error)[..., None]
        )[..., 0]

    def evidence(self) -> np.ndarray:
        """Return the learned state as a flat vector of statistics that can be summed across mixers."""
        parts = (
            self.weight_curvature @ self.weights[..., None],
            self.weight_curvature,
            self.correction_curvature * self.corrections,
            self.correction_curvature,
        )
        return np.concatenate([part.ravel() for part in parts])

    def with_evidence(self, evidence: np.ndarray) -> Mixer:
        """Build a mixer of the same shape from summed ``evidence`` vectors."""
        split_indices = np.cumsum(
            [self.weights.size, self.weight_curvature.size, self.corrections.size]
        )
        weights, curvature, corrections, correction_curvature = np.split(
            evidence, split_indices
        )
        curvature = curvature.reshape(self.weight_curvature.shape)
        weights = np.linalg.solve(curvature, weights.reshape(*self.weights.shape, 1))[
            ..., 0
        ]
        corrections = (corrections / correction_curvature).astype(np.float32)
        return Mixer(
            weights.astype(np.float32), curvature, corrections, correction_curvature
        )

    def _mix(
        self, inputs: np.ndarray, gates: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixed logits and their bin indices in the probability map."""
        mixed_logits = (self.weights.T.take(gates, axis=1) * inputs.T).sum(axis=0)
        logit_bins = (
            (mixed_logits + _LOGIT_RANGE).clip(0, 2 * _LOGIT_RANGE - 1).astype(np.int64)
        )
        return mixed_logits, contexts * (2 * _LOGIT_RANGE) + logit_bins


def _log_loss_derivatives(
    logits: np.ndarray, bits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the negative gradient and the curvature of the log loss.

    The curvature is floored at the squared error, which bounds the step after a misprediction.
    """
    probability = sigmoid(logits)
    error = bits - probability
    return counts * error, counts * np.maximum(
        probability * (1 - probability), error * error
    )
