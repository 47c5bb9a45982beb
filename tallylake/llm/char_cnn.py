"""A small character-level CNN, implemented in NumPy, that scores a string in its context.

Each character embedding is added to a zone embedding (before, inside or after the string). One
convolutional layer with ReLU activation is followed by max pooling per zone. Max pooling loses
counts, so the string's length and its digit, uppercase and lowercase ratios are appended to the
pooled features before the hidden layer. Examples in a batch are concatenated rather than padded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallylake.llm.batches import lengths_to_offsets, code_points

# (left context, string to score, right context)
Example = tuple[str, str, str]

_ALPHABET = 129
_ZONES = 3
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 48
_HIDDEN = 32
_CHAR_RANGES = np.array([list(b"0Aa"), list(b"9Zz")])
_TRAINING_BATCH_SIZE = 64
_WEIGHT_DECAY = 0.2
_SCORING_BATCH_SIZE = 256
# Longer strings are split into chunks of this length and get the maximum chunk score.
_CHUNK_CHARS = 128
# One separator goes between zones, and enough between examples that no filter window spans two.
_MARK, _EDGE = "\0", "\0" * (_WIDTH // 2)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CharCnn:
    """A character-level CNN classifier, with its weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def random(cls, rng: np.random.Generator, dtype: type = np.float32) -> CharCnn:
        def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        weights = {
            "chars": rng.normal(0, 0.5, (_ALPHABET, _EMBEDDING)),
            "zones": rng.normal(0, 0.5, (_ZONES, _EMBEDDING)),
            "filters": init_layer(_WIDTH * _EMBEDDING, _FILTERS),
            "filter_bias": np.zeros(_FILTERS),
            "hidden": init_layer(
                _ZONES * _FILTERS + 1 + _CHAR_RANGES.shape[1], _HIDDEN
            ),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": init_layer(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls({name: values.astype(dtype) for name, values in weights.items()})

    @classmethod
    def fit(
        cls, examples: Sequence[Example], labels: np.ndarray, steps: int, seed: int = 0
    ) -> CharCnn:
        """Train with AdamW on class-balanced batches to minimize cross-entropy loss."""
        rng = np.random.default_rng(seed)
        model = cls.random(rng)
        exp_avg, exp_avg_sq = (dict.fromkeys(model.weights, 0.0) for _ in range(2))
        class_indices = [np.flatnonzero(labels == label) for label in (False, True)]
        for step in range(1, steps + 1):
            batch_indices = np.concatenate(
                [
                    rng.choice(indices, _TRAINING_BATCH_SIZE // 2)
                    for indices in class_indices
                ]
            )
            chunked_examples = (
                _split_example(examples[index]) for index in batch_indices
            )
            batch = [chunks[step % len(chunks)] for chunks in chunked_examples]
            lr = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
            for name, gradient in model.gradients(batch, labels[batch_indices]).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
                model.weights[name] *= 1 - lr * _WEIGHT_DECAY
                model.weights[name] -= lr * exp_avg[name] / (1 - 0.9**step) / denom
        return model

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return one logit per example. Higher values favor the positive class."""
        if not examples:
            return np.zeros(0)
        chunked_examples = [_split_example(example) for example in examples]
        all_chunks = [chunk for chunks in chunked_examples for chunk in chunks]
        starts = range(0, len(all_chunks), _SCORING_BATCH_SIZE)
        scores = [
            _ForwardPass(
                self.weights, all_chunks[start : start + _SCORING_BATCH_SIZE]
            ).logits
            for start in starts
        ]
        offsets = lengths_to_offsets([len(chunks) for chunks in chunked_examples])[:-1]
        return np.maximum.reduceat(np.concatenate(scores), offsets).astype(np.float64)

    def gradients(
        self, examples: Sequence[Example], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by weight name."""
        return _ForwardPass(self.weights, examples).backward(labels)


def _split_example(example: Example) -> list[Example]:
    before, string, after = example
    last_start = max(len(string) - _CHUNK_CHARS, 0)
    starts = [*range(0, last_start, _CHUNK_CHARS), last_start]
    return [(before, string[start : start + _CHUNK_CHARS], after) for start in starts]


class _ForwardPass:
    """A forward pass that caches the activations needed for backpropagation."""

    def __init__(
        self, weights: dict[str, np.ndarray], examples: Sequence[Example]
    ) -> None:
        self.weights = weights
        zones = [
            zone
            for before, string, after in examples
            for zone in (_EDGE + before, _MARK + string + _MARK, after + _EDGE)
        ]
        self.lengths = np.array([len(zone) for zone in zones])
        self.chars = np.minimum(code_points("".join(zones)), _ALPHABET - 1)
        self.zones = np.repeat(np.arange(len(zones)) % _ZONES, self.lengths)

        embedded = weights["chars"][self.chars] + weights["zones"][self.zones]
        # Pad circularly so the first and last examples see the same separators as the others.
        padded = np.pad(embedded.ravel(), len(_EDGE) * _EMBEDDING, mode="wrap")
        self.patches = sliding_window_view(padded, _WIDTH * _EMBEDDING)[
            ::_EMBEDDING
        ].copy()
        self.responses = weights["filters"].T @ self.patches.T
        self.peaks = np.maximum.reduceat(
            self.responses, lengths_to_offsets(self.lengths)[:-1], axis=1
        )
        self.pooled = np.maximum(self.peaks.T + weights["filter_bias"], 0)
        features = [self.pooled.reshape(len(examples), -1), *self._make_up()]
        self.features = np.hstack(features, dtype=embedded.dtype)
        self.hidden = np.maximum(
            self.features @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.logits = self.hidden @ weights["output"] + weights["output_bias"]

    def _make_up(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's log length and scaled square roots of its character class ratios."""
        in_range = (self.chars[:, None] >= _CHAR_RANGES[0]) & (
            self.chars[:, None] <= _CHAR_RANGES[1]
        )
        counts = np.add.reduceat(
            in_range, lengths_to_offsets(self.lengths)[:-1], dtype=int
        )[1::_ZONES]
        lengths = self.lengths[1::_ZONES, None]
        return np.log(lengths / 16), 4 * np.sqrt(counts / lengths)

    def backward(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        weights, dtype = self.weights, self.logits.dtype
        grad_logits = (sigmoid(self.logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (self.hidden > 0)
        grad_features = grad_hidden @ weights["hidden"][: _ZONES * _FILTERS].T
        grad_pooled = grad_features.reshape(-1, _FILTERS) * (self.pooled > 0)

        # Split the max-pooling gradient evenly among positions tied for the maximum.
        is_max = self.responses == np.repeat(self.peaks, self.lengths, axis=1)
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(self.lengths)[:-1], axis=1, dtype=dtype
        )
        grad_responses = (
            np.repeat(grad_pooled.T / tie_counts, self.lengths, axis=1) * is_max
        )
        grad_patches = (weights["filters"] @ grad_responses).reshape(
            _WIDTH, _EMBEDDING, -1
        )
        grads_by_offset = enumerate(grad_patches, start=-len(_EDGE))
        grad_embedded = sum(
            np.roll(grad, offset, axis=1) for offset, grad in grads_by_offset
        ).T
        return {
            "chars": np.eye(_ALPHABET, dtype=dtype)[self.chars].T @ grad_embedded,
            "zones": np.eye(_ZONES, dtype=dtype)[self.zones].T @ grad_embedded,
            "filters": (grad_responses @ self.patches).T,
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": self.features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ self.hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }
