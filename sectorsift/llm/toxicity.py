"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic and unlabelled texts with no negatives.

Unlabelled text is a mixture with a known toxic class prior, so its loss against the negative label, minus the prior
times the positives' loss against that label, estimates the risk on true negatives. A flexible model can drive that
estimate below zero by overfitting, which the non-negative correction undoes (Kiryo, Niu, du Plessis and Sugiyama,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from sectorsift.llm.blocks import first_occurrence_mask
from sectorsift.llm.classifiers import (
    SampleLimits,
    SubwordFeatures,
    sample_texts,
    score_texts,
)
from sectorsift.llm.words import (
    LOWER_CASE_NO_PUNCTUATION,
    TokenizedTexts,
    chunks,
    expand_ranges,
)

GRAM_SIZES = (5,)
MAX_FEATURES = 1000
MIN_EVIDENCE = 4.0
N_STEPS = 400
LEARNING_RATE = 0.1
# Weights are initialised to, and regularised towards, a common value, so that rare features still contribute.
USUAL_WEIGHT, SHRINKAGE = 2.5, 3e-5
_EXPLAINED_THRESHOLD = 0.99
_INITIAL_BIAS = -5.0
_LENGTH_DECAY_WORDS = 200
_DEDUP_SHINGLE_SIZE = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose features (`cues`) are hashed words and character n-grams associated with toxic texts."""

    cues: pd.Index
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. A text without words is scored by the bias alone."""
        rows, columns, values = _build_feature_matrix(texts, self.cues)
        return _sigmoid(
            np.bincount(rows, values * self.weights[columns], len(texts)) + self.bias
        )


def train(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit on one sample of the confirmed `toxic_ids` and one of all `docs`. `prior` is the toxic fraction of `docs`.

    `limits` applies to each sample. Null and unknown ids are ignored. With no positive examples, the model
    predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    positives = sample_texts(docs, toxic_ids.select("doc_id"), limits)
    unlabelled = sample_texts(docs, docs.select("doc_id"), limits)
    return fit(positives, unlabelled, prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that it is toxic. Null text is treated as empty."""
    return score_texts(docs, model.probabilities)


def fit(positives: pa.Table, unlabelled: pa.Table, prior: float) -> ToxicityModel:
    """Minimise the non-negative PU risk on two tables of `text`, using Adam with squared loss."""
    if not len(positives) or not len(unlabelled):
        return ToxicityModel(
            pd.Index([], np.uint64), np.zeros(0), float(np.log(prior / (1 - prior)))
        )
    positives = _deduplicate_by_minhash(positives)
    unlabelled = _deduplicate_by_minhash(unlabelled)
    features = _select_features(positives, unlabelled, prior)
    rows, columns, values = _build_stacked_feature_matrix(
        pa.concat_tables([positives, unlabelled]), features
    )
    is_positive = np.arange(len(positives) + len(unlabelled)) < len(positives)
    pos_loss_weights = is_positive * prior / len(positives)
    neg_loss_weights = ~is_positive / len(unlabelled) - pos_loss_weights
    parameters = np.append(np.full(len(features), USUAL_WEIGHT), _INITIAL_BIAS)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, N_STEPS + 1):
        probs = _sigmoid(
            np.bincount(rows, values * parameters[columns], len(is_positive))
            + parameters[-1]
        )
        has_overfitted = neg_loss_weights @ probs**2 < 0
        errors = (
            -neg_loss_weights * probs
            if has_overfitted
            else neg_loss_weights * probs - pos_loss_weights * (1 - probs)
        )
        logit_gradients = errors * probs * (1 - probs)
        gradient = np.append(
            np.bincount(columns, values * logit_gradients[rows], len(features)),
            logit_gradients.sum(),
        )
        gradient[:-1] += SHRINKAGE * (parameters[:-1] - USUAL_WEIGHT)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        # Keep weights non-negative, so padding an insult with harmless words does not cancel it.
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return ToxicityModel(features, parameters[:-1], float(parameters[-1]))


def _deduplicate_by_minhash(sample: pa.Table) -> pa.Table:
    """Keep one text per minimum shingle hash. Otherwise every word shared by near-duplicates would look predictive."""
    min_hashes = []
    for chunk in chunks(sample.to_batches()):
        words = TokenizedTexts(chunk["text"], LOWER_CASE_NO_PUNCTUATION)
        starts, shingles = words.windows(_DEDUP_SHINGLE_SIZE)
        shingles_by_text = np.split(shingles, starts.searchsorted(words.offsets[1:-1]))
        min_hashes += [
            hashes.min() if len(hashes) else None for hashes in shingles_by_text
        ]
    dedup_keys = pd.Series(min_hashes, dtype=object)
    return sample.filter(pa.array(dedup_keys.isna() | ~dedup_keys.duplicated()))


def _select_features(
    positives: pa.Table, unlabelled: pa.Table, prior: float
) -> pd.Index:
    """Select the features that are significantly more frequent among the positives, by a likelihood-ratio test.

    With more positives, more features pass by chance, so weak features are included only if the strong ones
    cover too few of the positives.
    """
    counts = pd.Series(index=pd.Index([], np.uint64), dtype=float)
    for text_indices, hashes in _iter_feature_occurrences(positives):
        unique_hashes, n_texts = np.unique(
            hashes[first_occurrence_mask(text_indices, hashes)], return_counts=True
        )
        counts = counts.add(pd.Series(n_texts, unique_hashes), fill_value=0)
    features = counts.index[counts > 1]
    positive_counts = counts[counts > 1].to_numpy()
    columns = (
        _build_feature_matrix(chunk["text"], features)[1]
        for chunk in chunks(unlabelled.to_batches())
    )
    unlabelled_counts = sum(
        np.bincount(part, minlength=len(features)) for part in columns
    )
    pooled_rate = (positive_counts + unlabelled_counts) / (
        len(positives) + len(unlabelled)
    )
    llr = positive_counts * np.log(positive_counts / (pooled_rate * len(positives)))
    llr += unlabelled_counts * np.log(
        np.maximum(unlabelled_counts, 1) / (pooled_rate * len(unlabelled))
    )
    precision = (
        prior
        * positive_counts
        * len(unlabelled)
        / (np.maximum(unlabelled_counts, 1) * len(positives))
    )
    candidates = np.flatnonzero((llr >= MIN_EVIDENCE) & (precision >= (1 + prior) / 2))
    top_indices = candidates[np.argsort(-llr[candidates], kind="stable")[:MAX_FEATURES]]
    strong_features = features[top_indices[llr[top_indices] >= np.log(len(positives))]]
    n_covered = len(
        np.unique(_build_stacked_feature_matrix(positives, strong_features)[0])
    )
    return (
        strong_features
        if n_covered >= _EXPLAINED_THRESHOLD * len(positives)
        else features[top_indices]
    )


def _iter_feature_occurrences(
    sample: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in chunks(sample.to_batches()):
        words = TokenizedTexts(chunk["text"], LOWER_CASE_NO_PUNCTUATION)
        subwords = SubwordFeatures(words, GRAM_SIZES)
        counts = subwords.counts[subwords.kinds]
        features = subwords.features[
            expand_ranges(subwords.offsets[subwords.kinds], counts)
        ]
        yield np.repeat(words.owners, counts), features


def _build_feature_matrix(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse text-by-feature matrix in COO format. Values increase with count and decay with text length."""
    words = TokenizedTexts(texts, LOWER_CASE_NO_PUNCTUATION)
    subwords = SubwordFeatures(words, GRAM_SIZES)
    columns = features.get_indexer(subwords.features)
    matched = np.flatnonzero(columns >= 0)
    offsets = np.searchsorted(matched, subwords.offsets)
    n_matches = np.diff(offsets)[subwords.kinds]
    cells = (
        np.repeat(words.owners, n_matches) << 32
        | columns[matched[expand_ranges(offsets[subwords.kinds], n_matches)]]
    )
    cells, counts = np.unique(cells, return_counts=True)
    rows, columns = np.divmod(cells, 1 << 32)
    return (
        rows,
        columns,
        np.sqrt(counts / (1 + words.counts[rows] / _LENGTH_DECAY_WORDS)),
    )


def _build_stacked_feature_matrix(
    sample: pa.Table, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts, n_rows = [], 0
    for chunk in chunks(sample.to_batches()):
        rows, columns, values = _build_feature_matrix(chunk["text"], features)
        parts.append((rows + n_rows, columns, values))
        n_rows += len(chunk)
    return tuple(map(np.concatenate, zip(*parts)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
