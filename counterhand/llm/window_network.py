"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. A two-level hierarchical softmax predicts a class and
a member of that class, so a prediction needs ``classes + members`` logits instead of their product.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class LayerWeights(NamedTuple):
    """Per-layer views of a flat weight vector. The last column of each dense layer is its bias."""

    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    class_odds: np.ndarray
    member_odds: np.ndarray
    runs: list[tuple[int, slice]]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture, with ``n_units`` token IDs plus one padding ID for text boundaries.

    A batch has one column of ``2 * reach`` context tokens per masked target token and must be
    sorted by target ID.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 31
    classes: int = 64
    members: int = 64

    @property
    def n_units(self) -> int:
        """Size of the output vocabulary."""
        return self.classes * self.members

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_units + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding + 1),
            (self.classes, self.hidden + 1),
            (self.classes, self.members, self.hidden + 1),
        ]

    def layers(self, weights: np.ndarray) -> LayerWeights:
        """Split a flat weight vector into per-layer views."""
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        return LayerWeights(
            *(part.reshape(shape) for part, shape in zip(parts, shapes))
        )

    def initial_weights(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        counts = token_counts.reshape(self.classes, self.members) + 0.01
        layers.classes[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.members[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def _forward(
        self, layers: LayerWeights, context: np.ndarray, targets: np.ndarray
    ) -> _ForwardPass:
        batch_size = len(targets)
        inputs = layers.embeddings.take(context.T, axis=0).reshape(batch_size, -1)
        hidden = np.ones((self.hidden + 1, batch_size), layers.hidden.dtype)
        np.tanh(
            layers.hidden[:, :-1] @ inputs.T + layers.hidden[:, -1:], out=hidden[:-1]
        )
        offsets = np.searchsorted(
            targets, np.arange(self.classes + 1) * self.members
        ).tolist()
        spans = [
            (k, slice(a, b))
            for k, (a, b) in enumerate(zip(offsets, offsets[1:]))
            if a < b
        ]
        member_logits = np.empty((self.members, batch_size), hidden.dtype)
        for k, span in spans:
            np.matmul(layers.members[k], hidden[:, span], out=member_logits[:, span])
        class_probs = _softmax(layers.classes @ hidden)
        return _ForwardPass(inputs, hidden, class_probs, _softmax(member_logits), spans)

    def log_probabilities(
        self, layers: LayerWeights, context: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target token given its context."""
        result = self._forward(layers, context, targets)
        batch_indices = np.arange(len(targets))
        class_probs = result.class_odds[targets // self.members, batch_indices].astype(
            np.float64
        )
        member_probs = result.member_odds[targets % self.members, batch_indices]
        return np.log(np.maximum(class_probs * member_probs, np.finfo(np.float32).tiny))

    def gradient(
        self, weights: np.ndarray, context: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over the batch."""
        layers = self.layers(weights)
        gradient = np.zeros_like(weights)
        layer_grads = self.layers(gradient)
        inputs, hidden, class_error, member_error, spans = self._forward(
            layers, context, targets
        )
        batch_indices = np.arange(len(targets))
        class_error[targets // self.members, batch_indices] -= 1
        member_error[targets % self.members, batch_indices] -= 1

        layer_grads.classes[:] = class_error @ hidden.T
        error = np.empty_like(hidden)
        for k, span in spans:
            np.matmul(
                member_error[:, span], hidden[:, span].T, out=layer_grads.members[k]
            )
            np.matmul(layers.members[k].T, member_error[:, span], out=error[:, span])
        error += layers.classes.T @ class_error
        error = error[:-1] * (1 - hidden[:-1] ** 2)
        layer_grads.hidden[:, :-1], layer_grads.hidden[:, -1] = (
            error @ inputs,
            error.sum(axis=1),
        )

        position_weights = layers.hidden[:, :-1].reshape(
            self.hidden, -1, self.embedding
        )
        input_error = (position_weights.T.reshape(-1, self.hidden) @ error).reshape(
            self.embedding, -1
        )
        for j, values in enumerate(input_error):
            layer_grads.embeddings[:, j] = np.bincount(
                context.ravel(), values, self.n_units + 1
            )
        return gradient
