"""A character-level CNN that classifies a string together with its surrounding context."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mailscope.llm.learning import (
    Parameters,
    optimise_adamw,
    init_layer_weights,
    sigmoid,
)
from mailscope.llm.segments import sizes_to_offsets

CONTEXT_CHARS = 20

# (left context, value, right context)
ValueWithContext = tuple[str, str, str]

_VALUE_CHARS = 44
_KERNEL_SIZE = 5
_EMBEDDING_DIM = 8
_NUM_FILTERS = 24
_HIDDEN_UNITS = 16
_WINDOWS_PER_BATCH = 64
# Convolution outputs centered on the left context, value and right context are pooled separately.
_VALUE_START = CONTEXT_CHARS - _KERNEL_SIZE // 2
_VALUE_REGION = slice(_VALUE_START, _VALUE_START + _VALUE_CHARS)
_POOLING_REGIONS = (
    slice(0, _VALUE_REGION.start),
    _VALUE_REGION,
    slice(_VALUE_REGION.stop, None),
)


def encode_windows(
    samples: Sequence[ValueWithContext],
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width windows of character codes and the number of windows per sample.

    A long value is split into chunks that cover all of it, each paired with the same context.
    """
    windows, window_counts = [], []
    for before, value, after in samples:
        left = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0")
        right = after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, "\0")
        last_start = max(len(value) - _VALUE_CHARS, 0)
        chunks = [
            value[start : start + _VALUE_CHARS]
            for start in (*range(0, last_start, _VALUE_CHARS), last_start)
        ]
        windows += [left + chunk.ljust(_VALUE_CHARS, "\0") + right for chunk in chunks]
        window_counts.append(len(chunks))
    codes = np.frombuffer("".join(windows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, 2 * CONTEXT_CHARS + _VALUE_CHARS), np.array(
        window_counts, np.int64
    )


@dataclass(frozen=True)
class CharacterCNN:
    """Binary classifier: embedding, convolution, per-region pooling, hidden layer, output logit."""

    weights: Parameters

    @classmethod
    def fit(
        cls,
        samples: Sequence[ValueWithContext],
        labels: np.ndarray,
        steps: int = 800,
        seed: int = 0,
    ) -> CharacterCNN:
        """Train the network by minimizing the log loss. Each window inherits its sample's label."""
        rng = np.random.default_rng(seed)
        weights = {
            "embed": rng.standard_normal((128, _EMBEDDING_DIM), np.float32) / 3,
            "convolve": init_layer_weights(
                rng, _KERNEL_SIZE * _EMBEDDING_DIM, _NUM_FILTERS
            ),
            "convolve_bias": np.zeros(_NUM_FILTERS, np.float32),
            "hidden": init_layer_weights(
                rng, (len(_POOLING_REGIONS) + 1) * _NUM_FILTERS, _HIDDEN_UNITS
            ),
            "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
            "classify": init_layer_weights(rng, _HIDDEN_UNITS),
            "classify_bias": np.zeros(1, np.float32),
        }
        network, (windows, window_counts) = cls(weights), encode_windows(samples)
        targets = np.repeat(labels, window_counts).astype(np.float32)

        def compute_batch_gradients() -> Parameters:
            batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_BATCH)
            return network.gradients(windows[batch_indices], targets[batch_indices])

        optimise_adamw(
            weights, compute_batch_gradients, steps, rate=0.02, weight_decay=0.02
        )
        return network

    def logits(self, samples: Sequence[ValueWithContext]) -> np.ndarray:
        """Return each sample's positive-class logit, taking the maximum over its windows."""
        if not samples:
            return np.empty(0)
        windows, window_counts = encode_windows(samples)
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        logits = np.concatenate([self._forward(batch)[-1] for batch in batches])
        return np.maximum.reduceat(logits, sizes_to_offsets(window_counts)[:-1])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Parameters:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        patches, feature_maps, pooled, hidden, logits = self._forward(windows)
        d_logit = (sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logit, weights["classify"]) * (1 - hidden**2)
        *d_max_pools, d_mean_pool = np.split(
            d_hidden @ weights["hidden"].T, len(_POOLING_REGIONS) + 1, axis=1
        )

        d_feature_maps = np.zeros_like(feature_maps)
        for region, d_max_pool in zip(_POOLING_REGIONS, d_max_pools):
            max_indices = feature_maps[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                d_feature_maps[:, region], max_indices, d_max_pool[:, None], axis=1
            )
        d_feature_maps[:, _VALUE_REGION] += d_mean_pool[:, None] / _VALUE_CHARS
        d_feature_maps = (d_feature_maps * (feature_maps > 0)).reshape(-1, _NUM_FILTERS)

        d_patches = (d_feature_maps @ weights["convolve"].T).reshape(
            *feature_maps.shape[:2], _KERNEL_SIZE, -1
        )
        d_embedded = np.zeros((*windows.shape, _EMBEDDING_DIM), feature_maps.dtype)
        for offset in range(_KERNEL_SIZE):
            d_embedded[:, offset : offset + feature_maps.shape[1]] += d_patches[
                :, :, offset
            ]
        d_channels = d_embedded.reshape(-1, _EMBEDDING_DIM).T
        return {
            "embed": np.column_stack(
                [
                    np.bincount(windows.ravel(), d_channel, 128)
                    for d_channel in d_channels
                ]
            ),
            "convolve": patches.T @ d_feature_maps,
            "convolve_bias": d_feature_maps.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "classify": d_logit @ hidden,
            "classify_bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        patch_size = _KERNEL_SIZE * _EMBEDDING_DIM
        embedded = weights["embed"].take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, patch_size, axis=1)[:, ::_EMBEDDING_DIM]
        patches = patches.reshape(-1, patch_size)
        feature_maps = np.maximum(
            patches @ weights["convolve"] + weights["convolve_bias"], 0
        )
        feature_maps = feature_maps.reshape(len(windows), -1, _NUM_FILTERS)
        max_pools = [feature_maps[:, region].max(axis=1) for region in _POOLING_REGIONS]
        pooled = np.hstack([*max_pools, feature_maps[:, _VALUE_REGION].mean(axis=1)])
        hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
        logits = hidden @ weights["classify"] + weights["classify_bias"]
        return patches, feature_maps, pooled, hidden, logits
