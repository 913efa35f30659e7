"""Benchmark contamination detection using greedy string tiling, which also matches reordered passages.

The algorithm follows Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching", 1993.
Words are compared as hashes, with A-Z lowercased and ASCII punctuation treated as whitespace.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from sectorsift.common.arrow import flat_map
from sectorsift.common.joins import lookup_join, skew_join
from sectorsift.common.scratch import spill, spill_measured
from sectorsift.llm.words import (
    LOWER_CASE_NO_PUNCTUATION,
    RollingHash,
    TokenizedTexts,
    chunks,
    to_list_array,
    counts_to_offsets,
)

MIN_MATCH = 4
MIN_COVERAGE = 0.5
# A seed (hashed word n-gram) found in more items than this is boilerplate, such as a question template.
MAX_ITEMS_PER_SEED = 32
_FIRST_SEARCH_LENGTH = 16
_MAX_FILTER_WORDS = 1 << 22
_ITEM_MARK, _DOCUMENT_MARK = 0, 1

_MATCH_FIELDS = (
    "n_covered bigint, tiles array<struct<item_start:int,doc_start:int,length:int>>"
)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched item count `n_items`, and the best match's
    `item_id` and `coverage`. The last two are null for clean rows, which include rows with no id or no text.
    """
    matches = find_leaks(docs, benchmark, min_coverage, min_match)
    best_match = F.min(struct((-col("coverage")).alias("rank"), "item_id", "coverage"))
    leaks = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    flagged = lookup_join(
        docs.select("doc_id"),
        leaks.select("doc_id", "n_items", "best.*"),
        ["doc_id"],
        "left",
    )
    return flagged.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coverage",
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose `tiles` give an item `coverage` of at least `min_coverage`.

    Tiles have at least `min_match` words, do not overlap on either side and may appear in any order. To avoid
    false positives from a single chance tile, they must also cover `2 * min_match` words or the whole item.

    Null texts, items shorter than `min_match` words and documents with a null id never match. Duplicate rows
    count once, and rows with the same id but different texts are matched separately.
    """
    if not 0 < min_coverage <= 1 or min_match < 1:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and min_match at least 1"
        )
    min_covered = greatest(
        ceil(size("words") * min_coverage), least(size("words"), lit(2 * min_match))
    )
    items, metrics = spill_measured(
        _prepare_benchmark_items(benchmark, min_match).withColumn(
            "needed", min_covered
        ),
        n=F.sum(size("seeds")),
    )
    seeds = items.select("item", "needed", posexplode("seeds").alias("start", "seed"))
    hits = spill(
        _hits(docs, _build_seed_bloom_filter(seeds, metrics["n"] or 0), min_match)
    )

    # Boilerplate seeds would join every item to every document that contains one. Exclude them from candidate
    # generation, but assume they match until tiling verifies the pair.
    seeds = spill(_flag_common_phrases(seeds, min_match))
    doc_keys = ["doc_id", "version"]
    hit_set = collect_set(struct("position", "seed"))
    pairs = lookup_join(
        hits,
        seeds.filter("NOT is_stock").select("seed", "item", "missing").distinct(),
        ["seed"],
    )
    pairs = pairs.groupBy(*doc_keys, "item", "missing").agg(hit_set.alias("hits"))
    pairs = pairs.filter(size("hits") * min_match >= col("missing"))
    boilerplate_hits = lookup_join(
        hits, seeds.filter("is_stock").select("seed").distinct(), ["seed"]
    )
    pairs = skew_join(
        pairs,
        boilerplate_hits.groupBy(*doc_keys).agg(hit_set.alias("stock_hits")),
        doc_keys,
        "left",
    )
    pairs = skew_join(pairs, items.drop("seeds"), ["item"])
    pairs = pairs.withColumn(
        "hits", expr("sort_array(array_union(hits, coalesce(stock_hits, array())))")
    )

    def compute_tiles(
        words: list[int], positions: list[int], hit_seeds: list[int]
    ) -> Iterator[tuple]:
        item = np.array(words, np.int64)
        excerpt, doc_positions = _reconstruct_excerpt(
            item, np.array(positions), hit_seeds, min_match
        )
        tiles = [
            (a, int(doc_positions[b]), length)
            for a, b, length in greedy_string_tiling(item, excerpt, min_match)
        ]
        yield sum(length for *_, length in tiles), sorted(tiles)

    passthrough_cols = ["doc_id", "item_id", "needed", size("words").alias("n_words")]
    tiled = flat_map(
        pairs,
        passthrough_cols,
        ["words", "hits.position", "hits.seed"],
        compute_tiles,
        _MATCH_FIELDS,
    )
    leaks = tiled.filter("n_covered >= needed")
    return leaks.selectExpr(
        "doc_id", "item_id", "n_covered / n_words AS coverage", "tiles"
    )


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches as (item start, document start, length), picking the longest, then leftmost."""
    item, document, tiles = item.copy(), document.copy(), []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        queue = [
            (-length, a, b)
            for a, b, length in _find_maximal_matches(item, document, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            neg_length, a, b = heapq.heappop(queue)
            length = -neg_length
            is_unmarked = item[a : a + length] == document[b : b + length]
            if is_unmarked.all():
                item[a : a + length], document[b : b + length] = (
                    _ITEM_MARK,
                    _DOCUMENT_MARK,
                )
                tiles.append((a, b, length))
                continue
            boundaries = np.flatnonzero(
                np.diff(is_unmarked, prepend=False, append=False)
            ).tolist()
            for start, end in zip(boundaries[::2], boundaries[1::2]):
                if end - start >= search_length:
                    heapq.heappush(queue, (start - end, a + start, b + start))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item: np.ndarray, document: np.ndarray, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal matches of at least `width` words, using rolling hashes."""
    # Also index by the previous word, to skip positions inside a long or periodic match.
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for a, (key, prev_word) in enumerate(
        zip(_window_hashes(item, width), [_ITEM_MARK, *item.tolist()])
    ):
        starts_by_hash[key][prev_word].append(a)
    for b, (key, prev_word) in enumerate(
        zip(_window_hashes(document, width), [_DOCUMENT_MARK, *document.tolist()])
    ):
        for a in (
            a
            for word, starts in starts_by_hash.get(key, {}).items()
            if word != prev_word
            for a in starts
        ):
            max_length = min(len(item) - a, len(document) - b)
            length = int(
                np.append(
                    item[a : a + max_length] == document[b : b + max_length], False
                ).argmin()
            )
            if length >= width:
                yield a, b, length


def _window_hashes(words: np.ndarray, width: int) -> list[int]:
    return RollingHash(words.view(np.uint64)).windows(width).view(np.int64).tolist()


def _reconstruct_excerpt(
    item: np.ndarray, positions: np.ndarray, seeds: list[int], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document words that a tile could cover, and their positions in the document.

    These words belong to seeds shared with the item, so they are recovered without shuffling or rereading documents.
    """
    start_by_seed = {
        seed: start for start, seed in enumerate(_window_hashes(item, width))
    }
    starts = np.array([start_by_seed.get(seed, -1) for seed in seeds])
    positions = positions[starts >= 0]
    starts = starts[starts >= 0]
    excerpt_starts = counts_to_offsets(np.minimum(np.diff(positions), width + 1))
    excerpt, doc_positions = np.full((2, excerpt_starts[-1] + width), _DOCUMENT_MARK)
    for i in range(width):
        excerpt[excerpt_starts + i], doc_positions[excerpt_starts + i] = (
            item[starts + i],
            positions + i,
        )
    return excerpt, doc_positions


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = TokenizedTexts(chunk["text"], LOWER_CASE_NO_PUNCTUATION)
            seeds = to_list_array(
                np.maximum(words.counts - width + 1, 0),
                words.windows(width)[1].view(np.int64),
            )
            hashed = chunk.drop_columns("text").append_column(
                "words", to_list_array(words.counts, words.hashes.view(np.int64))
            )
            yield hashed.append_column("seeds", seeds)

    items = benchmark.selectExpr(
        "xxhash64(item_id, text) AS item", "bigint(item_id) AS item_id", "text"
    ).distinct()
    return items.mapInArrow(
        hash_batches,
        "item bigint, item_id bigint, words array<bigint>, seeds array<bigint>",
    )


def _flag_common_phrases(seeds: DataFrame, width: int) -> DataFrame:
    """Add the boilerplate flag `is_stock` and `missing`, the word count still required if all boilerplate matches.
    If common seeds alone could meet an item's coverage threshold, none of its seeds are flagged.
    """
    seed_flags = seeds.groupBy("seed").agg(
        (count_distinct("item") > MAX_ITEMS_PER_SEED).alias("is_common")
    )
    seeds = skew_join(seeds, seed_flags, ["seed"])
    words = seeds.filter("is_common").withColumn(
        "at", expr(f"explode(sequence(start, start + {width - 1}))")
    )
    coverage = (
        words.groupBy("item", "needed")
        .agg(count_distinct("at").alias("credit"))
        .filter("credit < needed")
    )
    return skew_join(seeds, coverage, ["item", "needed"], "left").selectExpr(
        "seed",
        "item",
        "is_common AND credit IS NOT NULL AS is_stock",
        "needed - coalesce(credit, 0) AS missing",
    )


def _build_seed_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of at most 32 MiB over the seeds. The downstream join removes false positives."""
    n_words = min(1 << n_seeds.bit_length(), _MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (40, 48, 56)
    )
    masks = (
        seeds.groupBy(expr(f"seed & {n_words - 1} AS word"))
        .agg(expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bloom_filter


def _hits(docs: DataFrame, bloom_filter: np.ndarray, width: int) -> DataFrame:
    """Return the `position` and `seed` of each `width`-word n-gram passing the filter, in one pass with no shuffle."""

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = TokenizedTexts(chunk["text"], LOWER_CASE_NO_PUNCTUATION)
            starts, seeds = words.windows(width)
            seeds = seeds.view(np.int64)
            for shift in (40, 48, 56):
                is_bit_set = (
                    bloom_filter[seeds & len(bloom_filter) - 1] >> (seeds >> shift & 63)
                    & 1
                ).astype(bool)
                starts = starts[is_bit_set]
                seeds = seeds[is_bit_set]
            doc_indices = words.owners[starts]
            hits = (
                chunk.drop_columns("text")
                .take(doc_indices)
                .append_column("seed", pa.array(seeds))
            )
            yield hits.append_column(
                "position", pa.array(starts - words.offsets[doc_indices], pa.int32())
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    ).filter("doc_id IS NOT NULL")
    return texts.mapInArrow(
        probe_batches, "doc_id bigint, version bigint, seed bigint, position int"
    )
