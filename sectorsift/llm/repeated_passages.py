"""Deduplicate long passages across documents, using Aho-Corasick automata for exact matching.

A single automaton of all repeated passages would grow with the corpus, as would the cost of scanning every
document against all of its shards. Instead, hashes route each passage to the document blocks that may contain
it, and each block builds automata for only those candidates:

1. Prefilter. Equal windows have the same anchor: the minimum hash of their half-length n-grams. Adjacent
   windows usually share an anchor, so counting anchors is cheap, and it rules out nearly all unique text.
2. Confirm. The remaining windows are shuffled by their full hashes to find the first occurrence of each.
3. Extract. Consecutive windows in the source document are merged into a passage, which is sliced from its text.
4. Match. Each document is scanned with its block's automata. They match words exactly, so a hash collision
   can never cause text to be removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, floor, sort_array

from sectorsift.llm.blocks import (
    DocumentBlocks,
    DocumentFrequencyCounter,
    apply_per_shard,
    first_occurrence_mask,
    pack_by_destination,
    unpack,
)
from sectorsift.llm.words import (
    RollingHash,
    TokenizedTexts,
    counts_to_offsets,
    run_starts,
)

WINDOW = 50
WORDS_PER_AUTOMATON = 500_000
_BLOCKS_PER_COPY = 1024

_WINDOWS_SCHEMA = (
    "block int, key array<bigint>, source_id array<bigint>, position array<int>"
)
RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start:int,end:int>>"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, and sequences
    repeated only within one document are kept. Returns `doc_id`, the remaining `text` with its layout preserved,
    `n_words`, `n_removed`, and the removed `spans` as zero-based, end-exclusive word positions.

    Null text is treated as empty. Rows with a null `doc_id` are dropped, and the rest are deduplicated by
    `doc_id`, keeping the row whose text has the smallest MD5.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = DocumentBlocks(docs)
    passages = _extract_candidate_passages(
        blocks, _find_first_occurrences(blocks, window), window
    )
    return blocks.apply_with(passages, _remove_passages, RESULT_SCHEMA)


def _find_first_occurrences(blocks: DocumentBlocks, window: int) -> DataFrame:
    """Return, per block, the first occurrence of each of its windows that also appears in an earlier document."""
    n_shards = blocks.n_blocks
    # There is roughly one anchor per `window / 4` words.
    anchor_counter = DocumentFrequencyCounter(math.ceil(n_shards * min(1, 8 / window)))

    def get_distinct_anchors(docs: pa.Table) -> np.ndarray:
        words = TokenizedTexts(docs["text"])
        starts, _, anchors = _anchored_windows(words, window)
        boundaries = run_starts(anchors, words.owners[starts])
        return anchors[boundaries][
            first_occurrence_mask(words.owners[starts[boundaries]], anchors[boundaries])
        ]

    def build_requests(docs: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        words = TokenizedTexts(docs["text"])
        starts, keys, anchors = _anchored_windows(words, window)
        is_candidate = anchor_counter.look_up(anchor_counts, anchors) > 1
        starts = starts[is_candidate]
        keys = keys[is_candidate]
        doc_indices = words.owners[starts]
        keys, earliest, codes = np.unique(keys, return_index=True, return_inverse=True)
        return pack_by_destination(
            "shard",
            keys % np.uint64(n_shards),
            block=docs["block"][0],
            key=keys.view(np.int64),
            source_id=docs["doc_id"].to_numpy()[doc_indices[earliest]],
            position=starts[earliest] - words.offsets[doc_indices[earliest]],
            recurs=np.bincount(codes, doc_indices != doc_indices[earliest][codes]) > 0,
        )

    def resolve_requests(requests: pa.Table) -> pa.Table:
        keys, source_ids, positions = (
            unpack(requests, name) for name in ("key", "source_id", "position")
        )
        codes = pd.factorize(keys)[0]
        order = np.lexsort((source_ids, codes))
        earliest = order[run_starts(codes[order])][codes]
        is_duplicate = (source_ids != source_ids[earliest]) | unpack(requests, "recurs")
        block_ids = unpack(requests, "block", along="key")[is_duplicate]
        earliest = earliest[is_duplicate]
        return pack_by_destination(
            "block",
            block_ids,
            key=keys[earliest],
            source_id=source_ids[earliest],
            position=positions[earliest],
        )

    shared_anchors = anchor_counter.gather(blocks, get_distinct_anchors)
    requests = blocks.apply_with(
        shared_anchors,
        build_requests,
        f"shard int, {_WINDOWS_SCHEMA}, recurs array<boolean>",
    )
    return apply_per_shard(requests, resolve_requests, _WINDOWS_SCHEMA)


def _anchored_windows(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, hash and anchor of each window."""
    starts, keys = words.windows(window)
    ngram_size = (window + 1) // 2
    min_hashes = RollingHash(words.hashes).windows(ngram_size)
    n_covered = ngram_size
    while n_covered < window:
        step = min(n_covered - ngram_size + 1, window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return starts, keys, min_hashes[starts]


def _extract_candidate_passages(
    blocks: DocumentBlocks, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return, per block, each `passage` that it may duplicate from an earlier document, with its `source_id`."""

    def find_source_spans(docs: pa.Table, occurrences: pa.Table) -> pa.Table:
        words = TokenizedTexts(docs["text"])
        starts, keys = words.windows(window)
        match_indices = pd.Index(unpack(occurrences, "key")).get_indexer(
            keys.view(np.int64)
        )
        starts = starts[match_indices >= 0]
        match_indices = match_indices[match_indices >= 0]
        is_duplicate = (
            unpack(occurrences, "source_id")[match_indices]
            < docs["doc_id"].to_numpy()[words.owners[starts]]
        )
        starts = starts[is_duplicate]
        match_indices = match_indices[is_duplicate]
        source_ids = unpack(occurrences, "source_id")[match_indices]
        positions = unpack(occurrences, "position")[match_indices]
        runs = run_starts(
            words.owners[starts],
            source_ids,
            starts - np.arange(len(starts)),
            starts - positions,
        )
        ends = positions[runs] + np.diff(runs, append=len(starts)) + window - 1
        block = pa.repeat(docs["block"][0], len(runs))
        return pa.table(
            [block, source_ids[runs], positions[runs], ends], ["block", *span_columns]
        )

    def extract_passages(docs: pa.Table, requests: pa.Table) -> pa.Table:
        source_ids, doc_indices = np.unique(
            requests["source_id"].to_numpy(), return_inverse=True
        )
        words = TokenizedTexts(
            docs["text"].take(np.searchsorted(docs["doc_id"].to_numpy(), source_ids))
        )
        starts = words.starts[words.offsets[doc_indices] + requests["start"].to_numpy()]
        ends = words.ends[words.offsets[doc_indices] + requests["end"].to_numpy() - 1]
        return requests.append_column(
            "passage",
            pa.array([words.data[a:b] for a, b in zip(starts, ends)], pa.string()),
        )

    span_columns = ("source_id", "start", "end")
    spans = blocks.apply_with(
        first_occurrences,
        find_source_spans,
        "block int, source_id bigint, start int, end int",
    )
    # Even if every block requests a passage, its source task emits only a few copies; other tasks fan them out.
    target_blocks = sort_array(collect_set("block")).alias("to")
    requests = spans.groupBy(*span_columns, floor(col("block") / _BLOCKS_PER_COPY)).agg(
        target_blocks
    )
    requests = requests.select(
        *span_columns, "to", blocks.block_of("source_id").alias("block")
    )
    passages = blocks.apply_with(
        requests, extract_passages, "source_id bigint, passage string, to array<int>"
    )
    return passages.repartition("source_id", "to").select(
        explode("to").alias("block"), "source_id", "passage"
    )


def _remove_passages(docs: pa.Table, passages: pa.Table) -> pa.Table:
    texts = docs["text"]
    words = TokenizedTexts(
        pa.chunked_array([*texts.chunks, *passages["passage"].chunks], texts.type)
    )
    symbols = words.spellings().dictionary_encode().indices.to_numpy()
    doc_ids = docs["doc_id"].to_pylist()
    offsets = words.offsets.tolist()
    is_removed = np.zeros(offsets[len(docs)], bool)
    for automaton in _build_automata(
        symbols, words.offsets[len(docs) :], passages["source_id"].to_numpy()
    ):
        for doc_id, doc_start, doc_end in zip(doc_ids, offsets, offsets[1:]):
            for match_end, (source_id, length) in automaton.iter(
                tuple(symbols[doc_start:doc_end].tolist())
            ):
                if source_id < doc_id:
                    is_removed[
                        doc_start + match_end + 1 - length : doc_start + match_end + 1
                    ] = True

    cleaned_texts, removed_spans = [], []
    for text, doc_start, doc_end, byte_offset in zip(
        texts.cast(pa.binary()).to_pylist(), offsets, offsets[1:], words.text_starts
    ):
        word_bounds = np.flatnonzero(
            np.diff(is_removed[doc_start:doc_end], prepend=False, append=False)
        )
        # Remove each span together with its trailing whitespace.
        byte_bounds = [
            0,
            *np.append(words.starts[doc_start:doc_end] - byte_offset, len(text))[
                word_bounds
            ],
            len(text),
        ]
        cleaned_texts.append(
            b"".join(text[a:b] for a, b in zip(byte_bounds[::2], byte_bounds[1::2]))
        )
        removed_spans.append(
            list(zip(word_bounds[::2].tolist(), word_bounds[1::2].tolist()))
        )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": pa.array(cleaned_texts, pa.string()),
            "n_words": words.counts[: len(docs)],
            "n_removed": [
                sum(end - start for start, end in spans) for spans in removed_spans
            ],
            "spans": pa.array(
                removed_spans,
                pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
            ),
        }
    )


def _build_automata(
    symbols: np.ndarray, offsets: np.ndarray, source_ids: np.ndarray
) -> Iterator[ahocorasick.Automaton]:
    """Yield word-level automata of bounded size that together match all passages."""
    # Adding a duplicate passage overwrites its value, so add the earliest source last.
    order = np.argsort(source_ids)[::-1]
    shards = counts_to_offsets(np.diff(offsets)[order])[:-1] // WORDS_PER_AUTOMATON
    for shard in np.split(order, run_starts(shards))[1:]:
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE
        )
        for index in shard:
            passage = tuple(symbols[offsets[index] : offsets[index + 1]].tolist())
            automaton.add_word(passage, (int(source_ids[index]), len(passage)))
        automaton.make_automaton()
        yield automaton
