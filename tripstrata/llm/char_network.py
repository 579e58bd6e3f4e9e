"""A small character-level convolutional network that classifies a string using its surrounding context."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripstrata.llm.calibration import sigmoid

CONTEXT_CHARS = 20
VALUE_CHARS = 40

_SYMBOLS = 256
_EMBEDDING = 12
_KERNEL = 4
_FILTERS = 32
_BATCH, _STEPS, _RATE = 64, 600, 0.01

Example = tuple[str, str, str]


def encode(examples: Sequence[Example]) -> np.ndarray:
    """Encode each ``(before, value, after)`` as a row of token ids. ``value`` must fit in ``VALUE_CHARS``.

    Characters in the value use a separate id range, so the network can distinguish them from the context.
    """
    text = "".join(
        before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0")
        + (value + after[:CONTEXT_CHARS]).ljust(VALUE_CHARS + CONTEXT_CHARS, "\0")
        for before, value, after in examples
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(
        -1, VALUE_CHARS + 2 * CONTEXT_CHARS
    )
    offsets = np.arange(code_points.shape[1]) - CONTEXT_CHARS
    value_mask = (offsets >= 0) & (
        offsets < np.array([len(value) for _, value, _ in examples])[:, None]
    )
    return (np.minimum(code_points, 127) + 128 * value_mask).astype(np.uint8)


@dataclass(frozen=True)
class CharNetwork:
    """A character CNN: embedding, convolution, ReLU, global mean and max pooling, and a linear output."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharNetwork":
        """Initialize a network with small random weights."""
        shapes = [
            (_SYMBOLS, _EMBEDDING),
            (_KERNEL * _EMBEDDING, _FILTERS),
            (_FILTERS,),
            (2 * _FILTERS,),
            (1,),
        ]
        return cls(*[rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes])

    @classmethod
    def fit(
        cls, token_ids: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> "CharNetwork":
        """Train with Adam on class-balanced mini-batches."""
        network = cls.untrained(rng)
        weights = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(1, _STEPS + 1):
            batch_indices = np.concatenate(
                [rng.choice(indices, _BATCH // 2) for indices in class_indices]
            )
            learning_rate = (
                _RATE
                * (1 - step / (_STEPS + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = network.gradients(
                token_ids[batch_indices], labels[batch_indices]
            )
            for weight, m, v, gradient in zip(
                weights, first_moments, second_moments, gradients, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
        return network

    def log_odds(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the logit for each row of token ids."""
        return self._forward(token_ids)[-1]

    def gradients(self, token_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array, in field order."""
        patches, activations, pooled, logits = self._forward(token_ids)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(pooled.dtype)
        grad_mean, grad_max = np.split(grad_logits[:, None] * self.output, 2, axis=1)
        num_positions = activations.shape[1]
        argmax_mask = (
            np.arange(num_positions)[:, None] == activations.argmax(axis=1)[:, None]
        )
        grad_conv = (activations > 0) * (
            grad_mean[:, None] / num_positions + argmax_mask * grad_max[:, None]
        )

        grad_patches = (grad_conv @ self.kernels.T).reshape(
            len(labels), num_positions, _KERNEL, _EMBEDDING
        )
        grad_tokens = np.zeros((*token_ids.shape, _EMBEDDING), grad_patches.dtype)
        for offset in range(_KERNEL):
            grad_tokens[:, offset : offset + num_positions] += grad_patches[
                :, :, offset
            ]
        grad_embedding = [
            np.bincount(token_ids.ravel(), grad, _SYMBOLS)
            for grad in grad_tokens.reshape(-1, _EMBEDDING).T
        ]
        grad_kernels = (patches.transpose(0, 2, 1) @ grad_conv).sum(axis=0)
        grad_bias = grad_conv.sum(axis=(0, 1))
        return [
            np.column_stack(grad_embedding),
            grad_kernels,
            grad_bias,
            pooled.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def _forward(self, token_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        windows = sliding_window_view(token_ids, _KERNEL, axis=1)
        patches = self.embedding.take(windows, axis=0).reshape(
            len(token_ids), -1, _KERNEL * _EMBEDDING
        )
        activations = np.maximum(patches @ self.kernels + self.kernel_bias, 0)
        pooled = np.concatenate(
            (activations.mean(axis=1), activations.max(axis=1)), axis=1
        )
        return patches, activations, pooled, pooled @ self.output + self.output_bias
