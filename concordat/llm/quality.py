"""A quality classifier using supervised subword embeddings, based on Joulin et al. (2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. A text is represented by
the mean of its embeddings, which a softmax layer maps to the probability of good quality.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from concordat.llm.batches import map_texts, offsets, count_by_key
from concordat.llm.features import (
    SparseRows,
    count_char_ngrams,
    hash_words,
    hash_word_ngrams,
)
from concordat.llm.training import fit_on_sample, sample_labelled_docs, softmax
from concordat.storage.scratch import scratch_scope

CHAR_ORDERS = (1, 2, 3)
WORD_ORDERS = (1, 2)
BITS = 17

# The embedding table holds character n-grams, then word n-grams, then one vector for consecutive
# repeated words. Without it, repetition would be learnt only for words repeated in the training data.
_WORD_VECTOR_OFFSET = 1 << BITS
_REPEAT_VECTOR_INDEX = 2 << BITS


class QualityModel(NamedTuple):
    """One embedding per hash bucket, and the softmax layer over the labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    dimensions: int = 8,
    updates: int = 30_000,
    learning_rate: float = 0.4,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on `docs (doc_id, text)` whose `labels (doc_id, <label>)` are 0 or 1.

    Runs `updates` steps of stochastic gradient descent, one text per step, on a sample from
    `sample_labelled_docs` limited to `max_rows` texts and `max_bytes`. With no labels, every text
    scores 0.5.
    """
    fit = partial(_fit_sgd, dimensions, updates, learning_rate, seed)
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, label, max_rows, max_bytes, seed)
        embeddings, output_weights, bias = fit_on_sample(
            sample, _extract_subword_features, fit
        )
    return QualityModel(
        embeddings.reshape(-1, dimensions), output_weights.reshape(dimensions, 2), bias
    )


def score_quality(
    docs: DataFrame, model: QualityModel, into: str = "quality"
) -> DataFrame:
    """Add or replace column `into` with the probability that each row's `text` is good quality.

    Null text is scored as an empty string, whose only n-grams are its two boundary markers. Long
    texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    # Mean pooling and the output layer are both linear, so project the embedding table once.
    projected = np.ascontiguousarray((model.vectors @ model.output).T)
    broadcast = docs.sparkSession.sparkContext.broadcast((projected, model.bias))

    def score_batch(texts: list[str]) -> pa.Array:
        weights_by_label, bias = broadcast.value
        rows = _extract_subword_features(texts)
        sums = np.stack(
            [
                rows.sums(weights[rows.features] * rows.counts)
                for weights in weights_by_label
            ],
            1,
        )
        return pa.array(softmax(sums / rows.sums(rows.counts)[:, None] + bias)[:, 1])

    return docs.withColumn(into, map_texts("text", score_batch, "double"))


def _extract_subword_features(texts: list[str]) -> SparseRows:
    char_ngrams = count_char_ngrams(texts, CHAR_ORDERS, BITS)
    features, counts = [], []
    for text, start, stop in zip(texts, char_ngrams.starts, char_ngrams.starts[1:]):
        word_hashes = hash_words(text.encode())
        word_ngrams = np.concatenate(
            [hash_word_ngrams(word_hashes, order) for order in WORD_ORDERS]
        )
        buckets, bucket_counts = count_by_key(
            (word_ngrams >> (64 - BITS)).astype(np.int32) + _WORD_VECTOR_OFFSET
        )
        num_repeats = np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
        features.append(
            np.concatenate(
                [char_ngrams.features[start:stop], buckets, [_REPEAT_VECTOR_INDEX]]
            )
        )
        counts.append(
            np.concatenate(
                [char_ngrams.counts[start:stop], bucket_counts, [num_repeats]]
            )
        )
    starts = offsets([len(row) for row in features])
    return SparseRows(starts, np.concatenate(features), np.concatenate(counts))


def _fit_sgd(
    dimensions: int,
    updates: int,
    learning_rate: float,
    seed: int,
    rows: SparseRows,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Minimise cross-entropy one text at a time, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1, 1, (_REPEAT_VECTOR_INDEX + 1, dimensions)).astype(
        np.float32
    )
    embeddings /= dimensions
    output_weights = np.zeros((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    if not len(labels):
        return [embeddings, output_weights, bias]
    epochs = [rng.permutation(len(labels)) for _ in range(updates // len(labels) + 1)]
    for step, row in enumerate(np.concatenate(epochs)[:updates]):
        row_slice = slice(rows.starts[row], rows.starts[row + 1])
        features = rows.features[row_slice]
        freqs = rows.counts[row_slice].astype(np.float32)
        freqs /= freqs.sum()
        row_embeddings = embeddings.take(features, axis=0)
        mean_embedding = freqs @ row_embeddings
        error = softmax(mean_embedding @ output_weights + bias)
        error[labels[row]] -= 1
        if abs(error[0]) < 1e-3:
            continue
        error *= learning_rate * (1 - step / updates)
        # Dividing by the squared norm makes the mean embedding's update independent of text length.
        embeddings[features] = row_embeddings - np.outer(
            freqs / (freqs @ freqs), output_weights @ error
        )
        output_weights -= np.outer(mean_embedding, error)
        bias -= error
    return [embeddings, output_weights, bias]
