"""Shared text classifier utilities: bounded training samples, subword features and corpus scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from sectorsift.llm.columns import text_or_empty
from sectorsift.llm.words import (
    TokenizedTexts,
    chunks,
    hash_spans,
    counts_to_offsets,
    expand_ranges,
)


class SampleLimits(NamedTuple):
    """Maximum document count and total text bytes for a training sample. These limits do not apply to scoring."""

    n_docs: int = 6000
    n_bytes: int = 16 << 20


def sample_texts(
    docs: DataFrame, candidates: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Return a reproducible random sample of `candidates`, with all its columns and each document's full text.

    Texts are deduplicated so that a model does not overfit to a heavily duplicated document.
    """
    spark = docs.sparkSession
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first, or every partition would send a full sample to the task that applies the global limit.
    candidates = candidates.dropna().where(
        sample_key * candidates.count() <= 4 * limits.n_docs
    )
    candidates = (
        candidates.distinct()
        .orderBy(sample_key, *candidates.columns)
        .limit(limits.n_docs)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    text_stats = texts.join(broadcast(candidates), "doc_id").select(
        *candidates.columns,
        xxhash64("text").alias("digest"),
        octet_length("text").alias("n_bytes"),
    )
    text_stats = (
        text_stats.distinct()
        .orderBy("digest", *candidates.columns)
        .limit(limits.n_docs)
        .toArrow()
    )
    text_stats = text_stats.filter(
        pa.array(~pd.Index(text_stats["digest"].to_numpy()).duplicated())
    )
    selected_indices = []
    remaining_bytes = limits.n_bytes
    for index, n_bytes in enumerate(text_stats["n_bytes"].to_pylist()):
        if n_bytes <= remaining_bytes:
            selected_indices.append(index)
            remaining_bytes -= n_bytes
    selected_docs = spark.createDataFrame(
        text_stats.take(pa.array(selected_indices, pa.int64()))
    )
    sample = (
        texts.join(broadcast(selected_docs), "doc_id")
        .where(xxhash64("text") == col("digest"))
        .distinct()
    )
    return (
        sample.toArrow()
        .sort_by("digest")
        .select([*candidates.columns, "text"])
        .combine_chunks()
    )


def score_texts(
    docs: DataFrame, predict: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Score each row's full text without a shuffle, returning `doc_id` and `score`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": pa.array(predict(chunk["text"]), pa.float64()),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


class SubwordFeatures:
    """Hashed whole-word and character n-gram features for each distinct word in a batch of texts.

    The n-grams include a space on either side of the word to mark its boundaries. The features of distinct word
    `i` are `features[offsets[i]:offsets[i + 1]]`; `kinds` maps each word occurrence to its distinct word index.
    """

    def __init__(self, words: TokenizedTexts, ngram_sizes: Sequence[int]):
        self.kinds, hashes = pd.factorize(words.hashes)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[self.kinds] = np.arange(len(self.kinds))
        n_bytes = words.ends[word_indices] - words.starts[word_indices] + 2
        padded = np.frombuffer(words.data, np.uint8)[
            expand_ranges(words.starts[word_indices] - 1, n_bytes)
        ]
        char_offsets = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
        word_offsets = np.searchsorted(char_offsets, counts_to_offsets(n_bytes))
        ngram_counts = [
            np.maximum(np.diff(word_offsets) - size + 1, 0) for size in ngram_sizes
        ]
        self.counts = sum(ngram_counts, np.ones(len(hashes), np.int64))
        self.offsets = counts_to_offsets(self.counts)
        self.features = np.empty(self.offsets[-1], np.uint64)
        self.features[self.offsets[:-1]] = ~hashes
        data = padded.tobytes() + bytes(8)
        write_offsets = self.offsets[:-1] + 1
        for size, n in zip(ngram_sizes, ngram_counts):
            char_indices = expand_ranges(word_offsets[:-1], n)
            starts = char_offsets[char_indices]
            self.features[expand_ranges(write_offsets, n)] = hash_spans(
                data, starts, char_offsets[char_indices + size] - starts
            )
            write_offsets += n
