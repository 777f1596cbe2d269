"""A convolutional text classifier (Kim, 2014) in NumPy.

Words are hashed to buckets, and each bucket has an embedding. Filters of several widths are convolved over the whole
text, followed by global max pooling and a logistic output layer. A few indicative words therefore have the same effect
in a long text as in a short one.
"""

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8

# Minimum document frequency. Rarer buckets share embedding row 0, which stays zero and is also used for padding.
MIN_TEXTS = 2
STEPS, BATCH_SIZE = 500, 32
LEARNING_RATE = 0.05
EMBEDDING_RATE = 0.05
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-4

# For the initial word scores: a pseudocount of negative texts, which penalizes rare words, and the EM iteration count.
_DOUBT, _CREDIT_PASSES = 3, 60
_WIDEST = max(FILTER_WIDTHS)
_WINDOWS_PER_BLOCK = 2**13


def hash_to_buckets(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> 32).astype(np.uint32)


@dataclass
class ConvNet:
    """Model weights. Only buckets seen in training are stored: ``buckets[i]`` maps to embedding row ``i + 1``."""

    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
    ) -> "ConvNet":
        """Train on texts, given as arrays of buckets, by gradient descent on the log loss of their 0/1 labels."""
        rng = np.random.default_rng(seed)
        network = cls._untrained(texts, labels, rng)
        rows = [network.rows_of(text).astype(np.int32) for text in texts]
        velocities = [np.zeros_like(weights) for weights in network._dense_weights()]
        for step in range(STEPS if len(texts) else 0):
            batch = rng.integers(len(texts), size=BATCH_SIZE)
            windows = np.stack([network._strongest_windows(rows[i]) for i in batch])
            dense_gradients, word_gradients = network._gradients(windows, labels[batch])
            lr_scale = 1 - step / STEPS
            for weights, velocity, gradient in zip(
                network._dense_weights(), velocities, dense_gradients, strict=True
            ):
                velocity[...] = MOMENTUM * velocity + gradient + WEIGHT_DECAY * weights
                weights -= lr_scale * LEARNING_RATE * velocity
            np.subtract.at(
                network.embeddings, windows, lr_scale * EMBEDDING_RATE * word_gradients
            )
            network.embeddings[0] = 0
        return network

    @classmethod
    def _untrained(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> "ConvNet":
        """Initialize the weights, setting one embedding dimension to how strongly each word indicates label 1.

        Max pooling propagates gradients to only one window per filter. With purely random initialization, training
        would rarely find the few indicative words in a long text and would overfit to rare words instead.
        """
        unique_buckets = [np.unique(text) for text in texts]
        buckets, doc_freqs = np.unique(
            np.concatenate([np.empty(0, np.uint32), *unique_buckets]),
            return_counts=True,
        )
        buckets, doc_freqs = (
            pd.Index(buckets[doc_freqs >= MIN_TEXTS]),
            doc_freqs[doc_freqs >= MIN_TEXTS],
        )
        positives = [
            buckets.get_indexer(unique_buckets[i]) for i in np.flatnonzero(labels)
        ]
        embeddings = rng.normal(0, 0.02, (len(buckets) + 1, DIMENSIONS))
        embeddings[0], embeddings[1:, 0] = 0, _score_indicative_words(
            [words[words >= 0] for words in positives], doc_freqs
        )

        prior = (labels.sum() + 0.5) / (len(labels) + 2)
        mask = _width_mask()
        filters = rng.normal(0, 0.2, (*mask.shape[:2], DIMENSIONS))
        filters[:, :, 0] = np.abs(filters[:, :, 0]) + 0.3
        dense = (
            filters * mask,
            np.zeros(len(mask)),
            np.full(len(mask), 0.2),
            np.array([math.log(prior / (1 - prior))]),
        )
        return cls(
            buckets, *(weights.astype(np.float32) for weights in (embeddings, *dense))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "ConvNet":
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(pd.Index(arrays.pop("buckets")), **arrays)

    def to_bytes(self) -> bytes:
        """Serialize the weights in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Look up the embedding row of each bucket."""
        return self.buckets.get_indexer(buckets) + 1

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for texts given as embedding rows, which may be empty or of any length."""
        return self._forward(
            np.stack([self._strongest_windows(rows) for rows in texts])
        )[-1]

    def _dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_biases, self.output_weights, self.output_bias]

    def _strongest_windows(self, rows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool: return the embedding rows of the window with the highest activation per filter."""

        def select_max_windows(windows: np.ndarray) -> np.ndarray:
            inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
            return windows[
                (self.filters.reshape(len(self.filters), -1) @ inputs.T).argmax(axis=1)
            ]

        padding = np.zeros(_WIDEST - 1, rows.dtype)
        windows = sliding_window_view(np.concatenate([padding, rows, padding]), _WIDEST)
        while len(windows) > _WINDOWS_PER_BLOCK:
            blocks = np.array_split(
                windows, math.ceil(len(windows) / _WINDOWS_PER_BLOCK)
            )
            windows = np.concatenate([select_max_windows(block) for block in blocks])
        return select_max_windows(windows)

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = self.embeddings[windows]
        features = np.maximum(
            (inputs * self.filters).sum(axis=(2, 3)) + self.filter_biases, 0
        )
        return (
            inputs,
            features,
            _sigmoid((features * self.output_weights).sum(axis=1) + self.output_bias),
        )

    def _gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the gradients of the mean log loss for the dense weights and for each word in the pooled windows."""
        inputs, features, scores = self._forward(windows)
        errors = (scores - labels) / len(labels)
        conv_grads = errors[:, None] * self.output_weights * (features > 0)
        expanded_grads = conv_grads[:, :, None, None]
        dense = [
            (expanded_grads * inputs).sum(axis=0) * _width_mask(),
            conv_grads.sum(axis=0),
            errors @ features,
            errors.sum(),
        ]
        return dense, (expanded_grads * self.filters).astype(self.embeddings.dtype)


def _score_indicative_words(
    positives: list[np.ndarray], doc_freqs: np.ndarray
) -> np.ndarray:
    """Score from 0 to 1 how strongly each word indicates label 1, given the positive texts and document frequencies.

    An indicative word is rare in negative texts and has a high expected count in a noisy-OR model fitted by
    expectation maximization. In that model, a word that merely co-occurs with an indicative word is explained away.
    """
    words = np.concatenate([np.empty(0, np.int64), *positives])
    text_indices = np.repeat(
        np.arange(len(positives)), [len(text) for text in positives]
    )
    word_probs = np.full(len(doc_freqs), 0.01)
    for _ in range(_CREDIT_PASSES):
        text_probs = -np.expm1(np.bincount(text_indices, np.log1p(-word_probs[words])))
        expected_counts = np.bincount(
            words, word_probs[words] / text_probs[text_indices], len(doc_freqs)
        )
        word_probs = expected_counts / (doc_freqs + _DOUBT)
    precision = np.bincount(words, minlength=len(doc_freqs)) / (doc_freqs + 1)
    return precision**3 * expected_counts / (expected_counts + 1)


def _width_mask() -> np.ndarray:
    """Return a mask of the positions each filter uses, since all filters are padded to the maximum width."""
    return (np.arange(_WIDEST) < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None])[
        :, :, None
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))
