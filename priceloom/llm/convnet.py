"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's embedding is the sum of several rows of a hashed table: two for the full word, so that a
single hash collision cannot conflate two words, and one per stem, to generalize to unseen
inflections. Convolution filters of several widths are followed by global max pooling and a
logistic output layer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from priceloom.llm.learning import sigmoid
from priceloom.llm.texts import (
    NON_ALPHANUMERIC,
    TextBuffer,
    lengths_to_offsets,
    iter_chunk_slices,
)

STEM_BYTES = (4, 6, 8)

_BATCH_WORDS = 32_768
_BATCH_BYTES = 128 * 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and training hyperparameters.

    Positive examples are weighted by `positive_weight`, so a true probability of 0.5 scores
    about 0.7.
    """

    hash_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 4
    learning_rate: float = 0.05
    positive_weight: float = 2.5
    word_dropout: float = 0.1
    decay_per_epoch: float = 0.1
    seed: int = 0


@dataclass
class ConvNet:
    """A text CNN. `filters[tap, dimension, filter]` is zero-padded beyond each filter's width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: TextBuffer) -> np.ndarray:
        """Predict each text's probability of label 1. A text with no words activates no filter."""
        pooled = [
            self.peaks(indices)[0]
            for indices in hash_words(texts, len(self.embeddings))
        ]
        return sigmoid(
            np.array([x @ self.weights for x in pooled], np.float64) + self.bias
        )

    def peaks(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation for one text, and its word offset."""
        taps, _, num_filters = self.filters.shape
        pooled = np.zeros(num_filters, np.float32)
        offsets = np.zeros(num_filters, np.int64)
        for start in range(0, indices.shape[1], _BATCH_WORDS):
            vectors = self.embed(indices[:, start : start + _BATCH_WORDS + taps - 1]).T
            feature_maps = self.filters[0].T @ vectors
            for tap in range(1, taps):
                feature_maps[:, :-tap] += self.filters[tap].T @ vectors[:, tap:]
            batch_argmax = feature_maps[:, :_BATCH_WORDS].argmax(axis=1)
            batch_max = (
                feature_maps[np.arange(num_filters), batch_argmax] + self.filter_bias
            )
            offsets = np.where(batch_max > pooled, start + batch_argmax, offsets)
            pooled = np.maximum(pooled, batch_max)
        return pooled, offsets

    def embed(self, indices: np.ndarray) -> np.ndarray:
        return self.embeddings.take(indices, axis=0).sum(axis=0)


def hash_words(texts: TextBuffer, num_buckets: int) -> list[np.ndarray]:
    """Return a matrix of embedding table indices for each text, with one column per word.

    A word is identified by its length and its first and last eight bytes.
    """
    words = texts.words(NON_ALPHANUMERIC)
    uint64_view = np.ndarray(
        len(words.data), "<u8", words.data + bytes(8), strides=(1,)
    )
    byte_masks = _LOW_BYTE_MASKS[np.minimum(words.lengths, 8)]
    prefix = uint64_view[words.starts] & byte_masks
    suffix = uint64_view[np.maximum(words.starts, words.ends - 8)] & byte_masks
    word_keys = _mix_hash(_mix_hash(prefix) + words.lengths.astype(np.uint64)) + suffix
    stem_keys = (prefix & _LOW_BYTE_MASKS[size] for size in STEM_BYTES)
    indices = np.empty((2 + len(STEM_BYTES), len(word_keys)), np.int32)
    for salt, keys in enumerate(chain([word_keys, word_keys], stem_keys)):
        indices[salt] = _mix_hash(_mix_hash(keys) + np.uint64(salt)) & np.uint64(
            num_buckets - 1
        )
    return np.split(indices, words.bounds[1:-1], axis=1)


def train(
    texts: Sequence[bytes], labels: np.ndarray, config: ConvNetConfig = ConvNetConfig()
) -> ConvNet:
    """Train a network with SGD on the logistic loss. Deterministic for a given seed."""
    rng = np.random.default_rng(config.seed)
    net = _init_network(texts, labels, config, rng)
    tap_mask = net.filters != 0
    for epoch in range(config.epochs):
        lr = config.learning_rate * (1 - epoch / config.epochs)
        # Weight decay shrinks spuriously correlated words; SGD restores those max pooling selects.
        net.embeddings *= 1 - config.decay_per_epoch
        for i, indices in _encode_texts(
            texts, rng.permutation(len(texts)), len(net.embeddings)
        ):
            keep_mask = rng.random(indices.shape[1]) >= config.word_dropout
            weight = config.positive_weight if labels[i] else 1
            _sgd_step(
                net,
                indices.compress(keep_mask, axis=1),
                labels[i],
                lr * weight,
                tap_mask,
            )
    return net


def _sgd_step(
    net: ConvNet, indices: np.ndarray, label: int, lr: float, tap_mask: np.ndarray
) -> None:
    """Apply an SGD update for one text. Only words selected by max pooling get a gradient."""
    pooled, offsets = net.peaks(indices)
    step = np.float32(lr * (sigmoid(pooled @ net.weights + net.bias) - label))
    filter_steps = step * net.weights * (pooled > 0)
    net.weights -= step * pooled
    net.bias -= step
    if pooled.any():
        positions = offsets + np.arange(len(net.filters))[:, None]
        window_indices = indices.take(positions, axis=1, mode="clip")
        tap_steps = (filter_steps * (positions < indices.shape[1]))[:, None, :]
        vectors = net.embed(window_indices).swapaxes(1, 2)
        np.subtract.at(
            net.embeddings, window_indices, (tap_steps * net.filters).swapaxes(1, 2)
        )
        net.filters -= tap_steps * vectors * tap_mask
        net.filter_bias -= filter_steps


def _init_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    config: ConvNetConfig,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize weights randomly, seeding one embedding dimension with label 1 association.

    Max pooling propagates gradients to only a few words, so a fully random initialization would be
    slow to find the rare words that are predictive.
    """
    embeddings = rng.standard_normal(
        (1 << config.hash_bits, config.dimensions), np.float32
    )
    embeddings *= 0.01
    embeddings[:, 0] += _estimate_label_association(texts, labels, len(embeddings))

    widths = np.repeat(config.widths, config.filters_per_width)
    filters = rng.normal(0, 0.1, (widths.max(), config.dimensions, len(widths)))
    filters[:, 0] += 0.5 / widths
    filters *= np.arange(widths.max())[:, None, None] < widths
    return ConvNet(
        embeddings,
        filters.astype(np.float32),
        filter_bias=np.zeros(len(widths), np.float32),
        weights=np.full(len(widths), 0.2 if labels.any() else 0, np.float32),
        bias=np.array(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )


def _estimate_label_association(
    texts: Sequence[bytes], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return each bucket's conservatively smoothed positive rate minus the base rate, at least 0."""
    counts = np.zeros((2, num_buckets), np.float32)
    for i, indices in _encode_texts(texts, np.arange(len(texts)), num_buckets):
        counts[labels[i], indices] += 1
    positive_rate = (counts[1] - 1) / (counts.sum(axis=0) + 3)
    return np.maximum(positive_rate - labels.sum() / max(len(labels), 1), 0)


def _encode_texts(
    texts: Sequence[bytes], order: np.ndarray, num_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in iter_chunk_slices(
        lengths_to_offsets([len(texts[i]) + 1 for i in order]), _BATCH_BYTES
    ):
        ids = order[batch]
        yield from zip(
            ids, hash_words(TextBuffer.of([texts[i] for i in ids]), num_buckets)
        )


def _mix_hash(keys: np.ndarray) -> np.ndarray:
    product = keys * _GOLDEN_RATIO
    return product ^ (product >> np.uint64(32))
