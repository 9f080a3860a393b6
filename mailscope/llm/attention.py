"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Only bags have labels. Each instance is encoded, the encodings of a bag are averaged with learned
attention weights, and that average is classified. Bags are passed as a flat array of instances and
the offsets at which each bag starts. Bags must not be empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mailscope.llm.learning import (
    Parameters,
    optimise_adamw,
    init_layer_weights,
    sigmoid,
)
from mailscope.llm.segments import concat_ranges, sizes_to_offsets, sizes_to_segment_ids

_ENCODER_UNITS = 24
_ATTENTION_UNITS = 12
_BAGS_PER_BATCH = 96
# Noise added to the inputs during training to prevent overfitting on small samples.
_INPUT_NOISE = 0.1


@dataclass(frozen=True)
class AttentionNetwork:
    """Gated attention classifier with the training mean (``centre``) and layer ``weights``."""

    centre: np.ndarray
    weights: Parameters

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int = 600,
        seed: int = 0,
    ) -> AttentionNetwork:
        """Train the network by minimizing the log loss on the bag labels."""
        rng = np.random.default_rng(seed)
        weights = {
            "encode": init_layer_weights(rng, instances.shape[1], _ENCODER_UNITS),
            "encode_bias": np.zeros(_ENCODER_UNITS, np.float32),
            "content": init_layer_weights(rng, _ENCODER_UNITS, _ATTENTION_UNITS),
            "gate": init_layer_weights(rng, _ENCODER_UNITS, _ATTENTION_UNITS),
            "attend": init_layer_weights(rng, _ATTENTION_UNITS),
            "classify": init_layer_weights(rng, _ENCODER_UNITS),
            "classify_bias": np.zeros(1, np.float32),
        }
        network = cls(instances.mean(axis=0, dtype=np.float32), weights)
        bag_sizes = np.diff(offsets)

        def compute_batch_gradients() -> Parameters:
            bag_ids = rng.integers(len(labels), size=_BAGS_PER_BATCH)
            batch = instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
            batch = batch + _INPUT_NOISE * (2 * rng.random(batch.shape, np.float32) - 1)
            return network.gradients(
                batch, sizes_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
            )

        optimise_adamw(
            weights, compute_batch_gradients, steps, rate=0.02, weight_decay=0.1
        )
        return network

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight."""
        *_, attention, _, probs = self._forward(instances, offsets)
        return probs, attention

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Parameters:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        bag_ids = sizes_to_segment_ids(np.diff(offsets))
        encoded, content, gate, attention, pooled, probs = self._forward(
            instances, offsets
        )
        d_logit = ((probs - labels) / len(labels)).astype(probs.dtype)
        d_pooled = np.outer(d_logit[bag_ids], weights["classify"])
        d_scores = attention * ((encoded - pooled[bag_ids]) * d_pooled).sum(axis=1)
        d_gated = np.outer(d_scores, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded = (d_encoded + attention[:, None] * d_pooled) * (1 - encoded**2)
        return {
            "encode": (instances - self.centre).T @ d_encoded,
            "encode_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attend": d_scores @ (content * gate),
            "classify": d_logit @ pooled,
            "classify_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        starts = offsets[:-1]
        bag_ids = sizes_to_segment_ids(np.diff(offsets))
        encoded = np.tanh(
            (instances - self.centre) @ weights["encode"] + weights["encode_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        scores = (content * gate) @ weights["attend"]
        attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probs = sigmoid(pooled @ weights["classify"] + weights["classify_bias"])
        return encoded, content, gate, attention, pooled, probs
