"""Byte-level CNN classifier with multiple kernel widths, max pooling and a softmax output (based on Kim, 2014)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sparkmart.llm.arrays import parent_indices, local_indices, to_bytes

# This byte never occurs in valid UTF-8.
PADDING = 0xFF

_BATCH_WINDOWS = 128
_LEARNING_RATE = 0.02
_TRUNCATED_FRACTION = 0.3


class ByteWindows(NamedTuple):
    """Fixed-length byte windows, with each window's unpadded length and source text index."""

    data: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int, overlap: int) -> ByteWindows:
        """Split each text into windows that fully cover it. An empty text yields one all-padding window."""
        data, offsets = to_bytes(texts)
        window_counts = np.maximum(
            -((overlap - np.diff(offsets)) // (size - overlap)), 1
        )
        text_idx = parent_indices(window_counts)
        starts = offsets[text_idx] + local_indices(window_counts) * (size - overlap)
        lengths = np.minimum(offsets[text_idx + 1] - starts, size)
        rows = sliding_window_view(np.append(data, np.zeros(size, np.uint8)), size)[
            starts
        ]
        return cls(_pad_rows(rows, lengths), lengths, text_idx)


class ByteNetwork(NamedTuple):
    """CNN with filter banks of shape (width, 256, filters). Convolving one-hot bytes reduces to summing lookups."""

    banks: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window. Filters are quantized to int16 for a 3x speedup."""
        scale = max(len(bank) * np.abs(bank).max() for bank in self.banks) / 32_000
        quantized_banks = [
            np.rint(bank / scale).astype(np.int16) for bank in self.banks
        ]
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        pooled = [
            np.hstack([_convolve(bank, batch).max(axis=0) for bank in quantized_banks])
            for batch in batches
        ]
        return self._softmax(np.maximum(np.vstack(pooled), 0) * scale)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss with respect to the filter banks, weights and biases."""
        feature_maps = [_convolve(bank, windows) for bank in self.banks]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        rows = np.arange(len(windows))
        logit_grads = self._softmax(features)
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        feature_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.banks)
        )
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, feature_grad in zip(
            bank_grads, feature_maps, feature_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for tap, tap_grad in enumerate(bank_grad):
                np.add.at(
                    tap_grad,
                    (
                        windows[rows[:, None], max_positions + tap],
                        np.arange(tap_grad.shape[1]),
                    ),
                    feature_grad,
                )
        return [*bank_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds each row the same way regardless of the other rows in the batch.
        logits = np.einsum("wf,fc->wc", features, self.weights) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: ByteWindows,
    labels: np.ndarray,
    widths: Sequence[int],
    n_filters: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam on random mini-batches, truncating some windows so the model also learns short texts."""
    rng = np.random.default_rng(seed)
    n_classes = labels.max() + 1
    shapes = [
        *((width, 256, n_filters) for width in widths),
        (len(widths) * n_filters, n_classes),
        (n_classes,),
    ]
    parameters = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    network = ByteNetwork(parameters[:-2], *parameters[-2:])
    moments = [np.zeros((2, *shape), np.float32) for shape in shapes]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_WINDOWS)
        lengths = windows.lengths[batch]
        truncate_mask = rng.random(len(batch)) < _TRUNCATED_FRACTION
        lengths = np.where(
            truncate_mask, rng.integers(np.minimum(lengths, 4), lengths + 1), lengths
        )
        gradients = network.gradients(
            _pad_rows(windows.data[batch], lengths), labels[batch]
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Apply a filter bank and return a feature map of shape (positions, windows, filters)."""
    columns = np.ascontiguousarray(windows.T, np.intp)
    n_positions = len(columns) - len(bank) + 1
    feature_map = bank[0].take(columns[:n_positions], axis=0, mode="clip")
    for tap in range(1, len(bank)):
        feature_map += bank[tap].take(
            columns[tap : tap + n_positions], axis=0, mode="clip"
        )
    return feature_map


def _pad_rows(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(rows.shape[1]) < lengths[:, None], rows, np.uint8(PADDING)
    )
