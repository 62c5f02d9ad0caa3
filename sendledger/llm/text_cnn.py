"""A small convolutional text classifier in NumPy.

See Kim, "Convolutional neural networks for sentence classification" (2014). Filters of several widths are
convolved over word embeddings, followed by global max pooling and a linear layer. A single offending
phrase therefore has the same effect regardless of text length.

Hash embeddings replace a vocabulary. A word's embedding is the sum of three embedding table rows: two indexed
by hashes of the word, so that both rarely collide, and one by a hash of its stem, which its inflections share.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sendledger.llm.batches import (
    hash_words,
    normalize_letters,
    sizes_to_offsets,
    pad_rows,
    split_words,
    iter_chunks,
)

# A word code packs three embedding indices into 64 bits. Code 0 is padding, and embedding row 0 stays zero.
_EMBEDDING_INDEX_BITS = 19
_EMBEDDING_INDEX_SHIFTS = (0, _EMBEDDING_INDEX_BITS, 2 * _EMBEDDING_INDEX_BITS)
_STEM_CHARS = 5
_WORDS_PER_CHUNK = 1 << 12


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_size: int = 16
    learning_rate: float = 0.05
    word_dropout: float = 0.3
    seed: int = 0


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes and the offsets of each text, ignoring case, digits and ASCII punctuation."""
    words, offsets = split_words(normalize_letters(texts))
    word_hashes = hash_words(words)
    stem_hashes = hash_words(pc.utf8_slice_codeunits(words, 0, _STEM_CHARS))
    return (
        word_hashes >> 64 - 2 * _EMBEDDING_INDEX_BITS << _EMBEDDING_INDEX_BITS
        | stem_hashes >> 64 - _EMBEDDING_INDEX_BITS
    ).view(np.int64), offsets


@dataclass
class TextCnn:
    """Model parameters. All filters are stored at ``width`` words, with narrower ones zero-padded."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        """The width of the widest filter, in words."""
        return self.filters.shape[1] // self.embeddings.shape[1]

    def logits(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the logit of each text. Chunking keeps memory use independent of text length."""
        codes, offsets = self._pad(codes, offsets)
        pooled = np.zeros((len(self.filters), len(offsets) - 1), np.float32)
        for chunk, rows, chunk_offsets in iter_chunks(offsets, _WORDS_PER_CHUNK):
            feature_maps = self._respond(
                self._windows(codes[chunk.start : chunk.stop + self.width - 1])
            )
            pooled[:, rows] = np.maximum(
                pooled[:, rows],
                np.maximum.reduceat(feature_maps, chunk_offsets[:-1], axis=1),
            )
        return self.weights.astype(float) @ pooled + self.bias

    def gradients(
        self, codes: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, "TextCnn"]:
        """Return the active embedding indices and the mean log loss gradients for those rows and all other parameters."""
        codes, offsets = self._pad(codes, offsets)
        windows = self._windows(codes)
        feature_maps = self._respond(windows)
        max_positions = np.stack(
            [
                start + feature_maps[:, start:end].argmax(1)
                for start, end in pairwise(offsets)
            ],
            1,
        )
        pooled = np.maximum(np.take_along_axis(feature_maps, max_positions, 1), 0)

        grad_logits = (sigmoid(self.weights @ pooled + self.bias) - labels) / len(
            labels
        )
        grad_conv = self.weights[:, None] * grad_logits * (pooled > 0)
        grad_words = (grad_conv[:, :, None] * self.filters[:, None, :]).reshape(
            -1, self.embeddings.shape[1]
        )
        active_codes = codes[max_positions[:, :, None] + np.arange(self.width)].ravel()
        embedding_indices, inverse = np.unique(
            _to_embedding_indices(active_codes), return_inverse=True
        )
        grad_embeddings = np.stack(
            [
                np.bincount(
                    inverse.ravel(), np.tile(column, len(_EMBEDDING_INDEX_SHIFTS))
                )
                for column in grad_words.T
            ],
            1,
        )
        grad_filters = np.einsum("ft,ftw->fw", grad_conv, windows[max_positions])
        return embedding_indices, TextCnn(
            grad_embeddings,
            grad_filters,
            grad_conv.sum(1),
            pooled @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _pad(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad both sides of each text so that no window spans two texts and empty texts still get a window."""
        padded_codes, padded_offsets = pad_rows(codes, offsets, self.width)
        return (
            np.concatenate([np.zeros(self.width - 1, np.int64), padded_codes]),
            padded_offsets,
        )

    def _windows(self, codes: np.ndarray) -> np.ndarray:
        vectors = sum(
            self.embeddings.take(indices, 0) for indices in _to_embedding_indices(codes)
        )
        return np.hstack(
            [
                vectors[shift : len(codes) - self.width + 1 + shift]
                for shift in range(self.width)
            ]
        )

    def _respond(self, windows: np.ndarray) -> np.ndarray:
        return self.filters @ windows.T + self.filter_biases[:, None]


def train_cnn(
    encoded_texts: Sequence[np.ndarray], labels: np.ndarray, settings: CnnSettings
) -> TextCnn:
    """Train the classifier on encoded texts using AdaGrad and class-balanced mini-batches."""
    rng = np.random.default_rng(settings.seed)
    filter_sizes = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.dimensions
    )
    filter_mask = np.arange(filter_sizes.max()) < filter_sizes[:, None]
    network, is_trainable = _initialize_network(
        encoded_texts, labels, filter_mask, settings, rng
    )
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(len(indices) for indices in indices_by_label):
        network.weights[:] = 0
        network.bias[:] = np.log(
            (len(indices_by_label[1]) + 1) / (len(indices_by_label[0]) + 1)
        )
        return network

    squared_grad_sums = {
        name: np.full_like(values, 1e-3) for name, values in vars(network).items()
    }
    for _ in range(settings.steps):
        batch = np.concatenate(
            [
                rng.choice(indices, settings.batch_size // 2)
                for indices in indices_by_label
            ]
        )
        codes = np.concatenate([encoded_texts[index] for index in batch])
        codes[rng.random(len(codes)) < settings.word_dropout] = 0
        embedding_indices, gradients = network.gradients(
            codes,
            sizes_to_offsets([len(encoded_texts[index]) for index in batch]),
            labels[batch],
        )
        gradients.embeddings *= is_trainable[embedding_indices, None]
        gradients.filters *= filter_mask
        for name, gradient in vars(gradients).items():
            update_indices = embedding_indices if name == "embeddings" else ...
            squared_grad_sums[name][update_indices] += gradient**2
            getattr(network, name)[update_indices] -= (
                settings.learning_rate
                * gradient
                / np.sqrt(squared_grad_sums[name][update_indices])
            )
    return network


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _initialize_network(
    encoded_texts: Sequence[np.ndarray],
    labels: np.ndarray,
    filter_mask: np.ndarray,
    settings: CnnSettings,
    rng,
) -> tuple[TextCnn, np.ndarray]:
    """Return a network initialized to favour discriminative words, and a mask of trainable embedding rows.

    Max pooling routes the gradient to one word in thousands, so a randomly initialized network would
    overfit to whatever it saw first. The first dimension is therefore initialized to each row's log-odds ratio.
    Rows that occur in only one text could only be memorized, so they are frozen at zero like unseen rows.
    """
    doc_frequencies = np.zeros((2, 1 << _EMBEDDING_INDEX_BITS), np.float32)
    for codes, label in zip(encoded_texts, labels):
        doc_frequencies[label, _to_embedding_indices(codes)] += 1
    is_trainable = doc_frequencies.sum(0) > 1
    is_trainable[0] = False
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    log_odds_ratios = np.log(
        (np.maximum(doc_frequencies[1] - 1, 0) / positive_rate + 10)
        / (doc_frequencies[0] / (1 - positive_rate) + 10)
    )

    embeddings = 0.02 * rng.standard_normal(
        (1 << _EMBEDDING_INDEX_BITS, settings.dimensions), np.float32
    )
    embeddings[:, 0] = log_odds_ratios / len(_EMBEDDING_INDEX_SHIFTS)
    embeddings *= is_trainable[:, None]
    filters = 0.1 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask
    filters[:, 0] = 1
    num_filters = len(filters)
    biases = -rng.random(num_filters, np.float32)
    weights = np.full(num_filters, 2 / num_filters, np.float32)
    return (
        TextCnn(embeddings, filters, biases, weights, np.full(1, -2, np.float32)),
        is_trainable,
    )


def _to_embedding_indices(codes: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            codes >> shift & (1 << _EMBEDDING_INDEX_BITS) - 1
            for shift in _EMBEDDING_INDEX_SHIFTS
        ]
    )
