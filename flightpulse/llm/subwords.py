"""A bag-of-subwords text classifier, based on Joulin et al. and Bojanowski et al. (both 2017).

Each text is represented by the mean embedding of its words and their character n-grams, which is
fed to a linear softmax layer. A misspelt word shares most of its n-grams with the correct spelling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightpulse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    from_binary,
    mix64,
    lengths_to_offsets,
    ranges,
)
from flightpulse.llm.frames import slice_texts
from flightpulse.llm.words import (
    PUNCTUATION,
    WHITE_SPACE,
    dictionary_encode_words,
    find_words,
    lowercase_texts,
)

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 21
DIMENSIONS = 4

# Only the most discriminative buckets get trained embeddings; the rest stay zero. Above this
# minimum, one bucket is trained per two texts, which is too few to memorise the training set.
MIN_TRAINED_BUCKETS = 1024

# Zero vectors added to every bag, so that one spurious n-gram cannot dominate a very short text.
SMOOTHING_SUBWORDS = 1000

TRAINING_STEPS = 300
LEARNING_RATE = 0.5
_BIAS_LEARNING_RATE_SCALE = 0.2
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.99

_NUM_BUCKETS = 2**BUCKET_BITS
_BUCKETS_PER_BATCH = 2**16
_TRAINING_BATCH_BYTES = 2**16


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    lowercased = lowercase_texts(texts)
    return dictionary_encode_words(
        lowercased, find_words(lowercased, WHITE_SPACE + PUNCTUATION)
    )


def hash_subwords(words: pa.Array) -> Ragged:
    """Return the hash buckets of each word and its n-grams, after wrapping it in ``<`` and ``>``."""
    delimiters = [
        pa.scalar(delimiter, pa.large_string()) for delimiter in ("<", ">", "")
    ]
    wrapped_words = pc.binary_join_element_wise(
        delimiters[0], words.view(pa.large_string()), *delimiters[1:]
    )
    lengths = pc.utf8_length(wrapped_words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    joined_text = from_binary(wrapped_words).values.tobytes().decode()
    code_points = np.frombuffer(
        (joined_text + " " * max(NGRAM_SIZES)).encode("utf-32-le"), np.uint32
    )
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])

    buckets = np.zeros((len(remaining_chars), len(NGRAM_SIZES) + 1), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    hashes = np.zeros(len(remaining_chars), np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes ^ hashes >> 32) + code_points[size - 1 :][
            : len(remaining_chars)
        ]
        hashes *= GOLDEN_GAMMA
        if size in NGRAM_SIZES:
            column = NGRAM_SIZES.index(size)
            buckets[:, column], is_valid[:, column] = (
                hashes >> 64 - BUCKET_BITS,
                remaining_chars >= size,
            )
    word_hashes = np.add.reduceat(
        mix64(
            code_points[: len(remaining_chars)]
            + remaining_chars.view(np.uint64) * GOLDEN_GAMMA
        ),
        offsets[:-1],
    )
    buckets[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
        word_hashes >> 64 - BUCKET_BITS,
        True,
    )
    subword_counts = 1 + sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES)
    return Ragged(buckets[is_valid], lengths_to_offsets(subword_counts))


@dataclass(frozen=True)
class SubwordModel:
    """Embeddings for the trained ``buckets``, and a softmax layer over classes 0 and 1."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _margins(self) -> np.ndarray:
        """Per-bucket logit margins. The layer is linear, so it can be applied before averaging."""
        margins = np.zeros(_NUM_BUCKETS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of class 1. Texts with no words use only the bias."""
        unique_words, word_indices = _tokenize_words(texts)
        subword_buckets = hash_subwords(unique_words)
        margin_sums = word_indices.sums_of(
            subword_buckets.sums_of(self._margins).astype(np.float64)
        )
        margin = (
            margin_sums / _compute_bag_sizes(word_indices, subword_buckets)
            + self.bias[1]
            - self.bias[0]
        )
        return np.exp(-np.logaddexp(0, -margin))


def _compute_bag_sizes(word_indices: Ragged, subword_buckets: Ragged) -> np.ndarray:
    return word_indices.sums_of(subword_buckets.lengths) + SMOOTHING_SUBWORDS


def _iter_subword_bags(
    texts: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sparse features as (row index, bucket, relative frequency) arrays."""
    for batch_slice in slice_texts(texts, _TRAINING_BATCH_BYTES):
        unique_words, word_indices = _tokenize_words(
            texts[batch_slice].combine_chunks()
        )
        subword_buckets = hash_subwords(unique_words)
        subword_counts = subword_buckets.lengths[word_indices.values]
        buckets = subword_buckets.values[
            ranges(subword_buckets.offsets[word_indices.values], subword_counts)
        ]
        keys = (
            np.repeat(word_indices.row_numbers(), subword_counts) * _NUM_BUCKETS
            + buckets
        )
        keys, occurrences = np.unique(keys, return_counts=True)
        rows, buckets = np.divmod(keys, _NUM_BUCKETS)
        yield batch_slice.start + rows, buckets, occurrences / _compute_bag_sizes(
            word_indices, subword_buckets
        )[rows]


def _select_discriminative_buckets(
    texts: pa.ChunkedArray, labels: np.ndarray, num_selected: int
) -> tuple:
    """Return top buckets and their scores: significance (z-score) times effect size (log ratio)."""
    doc_counts = np.zeros((2, _NUM_BUCKETS), np.min_scalar_type(len(texts)))
    for rows, buckets, _ in _iter_subword_bags(texts):
        np.add.at(
            doc_counts.ravel(),
            labels[rows] * _NUM_BUCKETS + buckets,
            doc_counts.dtype.type(1),
        )
    positive_rate = (doc_counts[1].sum() + 1) / (doc_counts.sum() + 2)

    top_buckets = np.zeros(0, np.int64)
    scores = np.zeros(0)
    for start in range(0, _NUM_BUCKETS, _BUCKETS_PER_BATCH):
        negative, positive = doc_counts[:, start : start + _BUCKETS_PER_BATCH].astype(
            np.float64
        )
        total = negative + positive
        z_score = (positive - total * positive_rate) / np.sqrt(
            (total + 1) * positive_rate * (1 - positive_rate)
        )
        log_ratio = np.log(
            (positive / positive_rate + 2) / (negative / (1 - positive_rate) + 2)
        )
        top_buckets = np.append(top_buckets, start + np.arange(len(total)))
        scores = np.append(scores, np.abs(z_score * log_ratio))
        top_indices = np.argsort(-scores, kind="stable")[:num_selected]
        top_buckets = top_buckets[top_indices]
        scores = scores[top_indices]
    return top_buckets, scores


def fit(
    texts: pa.ChunkedArray, labels: np.ndarray, sample_weights: np.ndarray
) -> SubwordModel:
    """Jointly train the embeddings and softmax with full-batch Adam on weighted cross-entropy.

    A single predictive word barely shifts the mean of a long text, so embeddings must grow large.
    Each embedding's learning rate is therefore scaled by its feature selection score, which keeps
    spurious subwords from growing as well.
    """
    weights = np.random.default_rng(0).normal(size=(DIMENSIONS, 2))
    trained_buckets, scores = _select_discriminative_buckets(
        texts, labels, max(len(texts) // 2, MIN_TRAINED_BUCKETS)
    )
    embedding_lr_scale = scores[:, None] / max(scores.max(), 1)
    bucket_to_index = np.full(_NUM_BUCKETS, -1, np.int32)
    bucket_to_index[trained_buckets] = np.arange(len(trained_buckets))
    feature_batches = (
        [
            column[bucket_to_index[buckets] >= 0]
            for column in (rows, bucket_to_index[buckets], frequencies)
        ]
        for rows, buckets, frequencies in _iter_subword_bags(texts)
    )
    rows, feature_indices, frequencies = map(np.concatenate, zip(*feature_batches))

    def sparse_matmul(
        values: np.ndarray,
        source_indices: np.ndarray,
        target_indices: np.ndarray,
        num_targets: int,
    ):
        sums = [
            np.bincount(
                target_indices, frequencies * column[source_indices], num_targets
            )
            for column in values.T
        ]
        return np.column_stack(sums)

    def compute_gradients(
        embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> tuple:
        logits = (
            sparse_matmul(embeddings @ weights, feature_indices, rows, len(labels))
            + bias
        )
        softmax = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        errors = (softmax - np.eye(2)[labels]) * (
            sample_weights / sample_weights.sum()
        )[:, None]
        bucket_errors = sparse_matmul(
            errors, rows, feature_indices, len(trained_buckets)
        )
        return (
            bucket_errors @ weights.T,
            embeddings.T @ bucket_errors,
            errors.sum(axis=0),
        )

    parameters = [np.zeros((len(trained_buckets), DIMENSIONS)), weights, np.zeros(2)]
    _minimise_with_adam(
        parameters,
        compute_gradients,
        paces=(embedding_lr_scale, 1, _BIAS_LEARNING_RATE_SCALE),
    )
    return SubwordModel(trained_buckets, *parameters)


def _minimise_with_adam(
    parameters: list[np.ndarray], gradient_fn, paces: tuple
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015).

    ``paces`` holds the learning rate multiplier for each parameter.
    """
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, TRAINING_STEPS + 1):
        grads = gradient_fn(*parameters)
        for param, (first_moment, second_moment), grad, lr_scale in zip(
            parameters, moments, grads, paces
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARES_MOMENTUM) * (grad**2 - second_moment)
            grad_rms = np.sqrt(second_moment / (1 - _SQUARES_MOMENTUM**step)) + 1e-12
            param -= (
                LEARNING_RATE
                * lr_scale
                * first_moment
                / (1 - _MOMENTUM**step)
                / grad_rms
            )
