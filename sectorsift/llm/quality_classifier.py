"""A fastText-style classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016):
a softmax layer over the mean embedding of a text's hashed words, word bigrams and character n-grams.
Each text also has one end-of-text token, whose weight in the mean gives the model a signal of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectorsift.llm.classifiers import (
    SampleLimits,
    SubwordFeatures,
    sample_texts,
    score_texts,
)
from sectorsift.llm.words import TokenizedTexts, chunks, expand_ranges

GRAM_SIZES = (3, 4)
N_BUCKETS = 1 << 18
N_DIMENSIONS = 8
N_STEPS = 12_000
LEARNING_RATE = 0.5
_END_BUCKET = 1

_FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Embeddings of the hash buckets, and the softmax layer over their mean."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. A text with no words is scored on its end-of-text token."""
        words = TokenizedTexts(texts)
        subwords = SubwordFeatures(words, GRAM_SIZES)
        margins = np.add.reduceat(
            self._margins[_buckets(subwords.features)], subwords.offsets[:-1]
        )
        margins = margins[subwords.kinds] + self._margins[_bigram_buckets(words)]
        n_features = (
            np.bincount(words.owners, subwords.counts[subwords.kinds] + 1, len(texts))
            + 1
        )
        mean_margin = (
            np.bincount(words.owners, margins, len(texts)) + self._margins[_END_BUCKET]
        ) / n_features
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - mean_margin))

    @cached_property
    def _margins(self) -> np.ndarray:
        # The layer is linear, so applying it to each embedding before averaging is equivalent and cheaper.
        return (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])).astype(
            np.float64
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Fit the model by stochastic gradient descent on a sample of `labels` (columns `doc_id` and `label`).

    Labels other than 0 and 1, and labels of unknown documents, are ignored. If none remain, every text scores 0.5.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    sample = sample_texts(docs, valid_labels, limits)
    return _fit_sgd(
        list(_iter_feature_bags(sample)),
        sample["label"].to_numpy(),
        np.random.default_rng(seed),
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1. Null text is treated as empty."""
    return score_texts(docs, model.probabilities)


def _fit_sgd(
    bags: list[_FeatureBag], labels: np.ndarray, rng: np.random.Generator
) -> QualityModel:
    embeddings = np.zeros((N_BUCKETS, N_DIMENSIONS), np.float32)
    weights = rng.normal(0, N_DIMENSIONS**-0.5, (N_DIMENSIONS, 2))
    bias = np.zeros(2)
    epochs = (
        [rng.permutation(len(bags)) for _ in range(0, N_STEPS, len(bags))]
        if bags
        else [[]]
    )
    order = np.concatenate(epochs)
    for index, learning_rate in zip(
        order, np.linspace(LEARNING_RATE, 0, len(order), endpoint=False)
    ):
        buckets, frequencies = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = mean @ weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[index]] -= 1
        if len(buckets):
            # Scale the step so that the change in the mean embedding is independent of text length.
            step = (
                learning_rate / (frequencies @ frequencies) * (weights @ error)
            ).astype(np.float32)
            embeddings[buckets] = vectors - frequencies[:, None] @ step[None]
        weights -= learning_rate * np.outer(mean, error) / (1 + mean @ mean) / 10
        bias -= learning_rate * error / 10
    return QualityModel(embeddings, weights, bias)


def _iter_feature_bags(sample: pa.Table) -> Iterator[_FeatureBag]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in chunks(sample.to_batches()):
        words = TokenizedTexts(chunk["text"])
        subwords = SubwordFeatures(words, GRAM_SIZES)
        subword_ids = _buckets(subwords.features)
        bigram_ids = _bigram_buckets(words)
        for start, end in pairwise(words.offsets):
            word_ids = subwords.kinds[start:end]
            text_subword_ids = subword_ids[
                expand_ranges(subwords.offsets[word_ids], subwords.counts[word_ids])
            ]
            buckets, counts = np.unique(
                np.r_[text_subword_ids, bigram_ids[start:end], np.int32(_END_BUCKET)],
                return_counts=True,
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _bigram_buckets(words: TokenizedTexts) -> np.ndarray:
    """Bucket each (previous word, word) bigram by hash difference, so all doubled words share one bucket."""
    previous_hashes = np.roll(words.hashes, 1)
    previous_hashes[words.offsets[:-1][words.counts > 0]] = 0
    return _buckets(words.hashes - previous_hashes)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(N_BUCKETS - 1)).astype(np.int32)
