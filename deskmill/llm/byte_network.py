"""A convolutional network that classifies fixed-length windows of bytes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8.
PADDING_BYTE = 255

EMBEDDING_SIZE = 16
MINIBATCH_SIZE = 64
LEARNING_RATE = 0.01
# Inference batch size, chosen so that the activations fit in a CPU core's cache.
WINDOWS_PER_PASS = 512


class Weights(NamedTuple):
    """Network parameters: byte embedding, convolution, ReLU, global max pooling and softmax.

    `filters` is indexed by offset, embedding dimension and filter. Filters of all widths share the
    array, with narrower ones zero-padded.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self) -> np.ndarray:
        """Return each byte's contribution per offset and filter. Convolution sums over offsets."""
        return self.embedding @ self.filters

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute features and class probabilities from pooled filter responses."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Classifier:
    """Inference model with precomputed byte-pair responses, so one lookup convolves two bytes."""

    def __init__(self, weights: Weights):
        self._weights = weights
        byte_responses = weights.responses()
        self._span, _, self._n_filters = byte_responses.shape
        pair_responses = byte_responses[0::2, :, None] + byte_responses[1::2, None, :]
        self._pair_responses = pair_responses.reshape(-1, 256 * 256, self._n_filters)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        starts = range(0, len(windows), WINDOWS_PER_PASS)
        pooled_batches = (
            self._pool(windows[start : start + WINDOWS_PER_PASS]) for start in starts
        )
        return np.concatenate(
            [self._weights.head(batch)[1] for batch in pooled_batches]
        )

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        by_position = np.ascontiguousarray(windows.T, np.intp)
        pairs = by_position[:-1] * 256 + by_position[1:]
        pooled = np.full((len(windows), self._n_filters), -np.inf, np.float32)
        for position in range(len(by_position) - self._span + 1):
            response = self._pair_responses[0].take(pairs[position], axis=0)
            for pair_index in range(1, len(self._pair_responses)):
                response += self._pair_responses[pair_index].take(
                    pairs[position + 2 * pair_index], axis=0
                )
            np.maximum(pooled, response, out=pooled)
        return pooled


def filter_span(widths: Sequence[int]) -> int:
    """Return the kernel size in bytes: the largest filter width, rounded up to an even number."""
    return max(widths) + max(widths) % 2


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    responses = weights.responses()
    span, _, n_filters = responses.shape
    n_positions = windows.shape[1] - span + 1
    convolved = sum(
        responses[offset][windows[:, offset : offset + n_positions]]
        for offset in range(span)
    )
    max_positions = convolved.argmax(axis=1)
    features, grad_logits = weights.head(convolved.max(axis=1))
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)

    # Max pooling backpropagates a filter's gradient only to the bytes at its argmax position.
    grad_pooled = (grad_logits @ weights.output.T) * (features > 0)
    grad_responses = np.zeros_like(responses)
    for offset in range(span):
        bytes_at_max = np.take_along_axis(windows, max_positions + offset, axis=1)
        np.add.at(
            grad_responses[offset], (bytes_at_max, np.arange(n_filters)), grad_pooled
        )
    return Weights(
        embedding=(grad_responses @ weights.filters.transpose(0, 2, 1)).sum(axis=0),
        filters=weights.embedding.T @ grad_responses,
        filter_bias=grad_pooled.sum(axis=0),
        output=features.T @ grad_logits,
        output_bias=grad_logits.sum(axis=0),
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
) -> Weights:
    """Train the network with Adam and a fixed seed. Class labels are zero-based.

    Half of each minibatch is randomly truncated so that the model also learns very short texts.
    """
    rng = np.random.default_rng(0)
    filter_mask = np.arange(filter_span(widths))[:, None, None] < np.repeat(
        widths, filters_per_width
    )
    span, _, n_filters = filter_mask.shape
    n_classes = labels.max() + 1

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    weights = Weights(
        embedding=sample_normal(0.3, 256, EMBEDDING_SIZE),
        filters=sample_normal(0.2, span, EMBEDDING_SIZE, n_filters) * filter_mask,
        filter_bias=np.zeros(n_filters, np.float32),
        output=sample_normal(0.1, n_filters, n_classes),
        output_bias=np.zeros(n_classes, np.float32),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    window_size = windows.shape[1]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=MINIBATCH_SIZE)
        lengths = rng.integers(
            span, max(window_size // 2, span + 1), size=MINIBATCH_SIZE
        )
        lengths[::2] = window_size
        minibatch = np.where(
            np.arange(window_size) < lengths[:, None],
            windows[batch_indices],
            PADDING_BYTE,
        )
        grads = compute_gradients(weights, minibatch, labels[batch_indices])
        grads = grads._replace(filters=grads.filters * filter_mask)
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            weights, grads, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
