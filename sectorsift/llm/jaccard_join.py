"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses the PPJoin+ filters (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection",
2008). With each set sorted by ascending document frequency, two similar sets must share a shingle in their
prefixes, so only the prefixes are joined. Most prefixes contain only unique shingles and never enter the join.

A document's set contains its distinct `width`-word n-grams, with A-Z lowercased; a shorter text is a single
shingle. Null texts and texts with no words never match. Rows with a null `doc_id` are dropped, and for duplicate
ids the row whose text has the smallest MD5 is used. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    min_by,
    posexplode,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from sectorsift.common.components import connected_components
from sectorsift.common.joins import (
    ROWS_PER_SHARD,
    Lookup,
    fan_out_join,
    lookup_join,
    get_shuffle_partitions,
    skew_join,
)
from sectorsift.common.scratch import spill, spill_measured
from sectorsift.llm.blocks import (
    DocumentBlocks,
    DocumentFrequencyCounter,
    corpus_bytes,
    first_occurrence_mask,
)
from sectorsift.llm.columns import text_or_empty
from sectorsift.llm.words import (
    LOWER_CASE,
    RollingHash,
    TokenizedTexts,
    to_list_array,
    expand_ranges,
)

SHINGLE_SIZE = 5
THRESHOLD = 0.75
# Switch to the all-pairs join once it needs at most this many comparisons per shingle of the candidate texts.
PAIRS_PER_SHINGLE = 8
_SUFFIX_PARTS = 64

_SETS_SCHEMA = "text_id bigint, size bigint, suffix array<bigint>, parts array<int>"


class SimilarTexts(NamedTuple):
    """Similarity join result. Each text is identified by the smallest `doc_id` among its exact duplicates."""

    pairs: DataFrame  # a, b, jaccard: two distinct texts, a < b
    members: DataFrame  # doc_id, text_id


def find_similar_texts(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_SIZE
) -> SimilarTexts:
    """Return all pairs of distinct texts with similarity of at least `threshold`, and each document's `text_id`.

    A cluster of near-duplicates has quadratically many pairs; `find_duplicate_groups` avoids enumerating them.
    """
    join = _PrefixJoin(docs, threshold, width)
    postings, _ = join.undecided(join.postings())
    similar_pairs = join.verify(join.all_pairs(postings)).filter(isnotnull("jaccard"))
    return SimilarTexts(similar_pairs, join.members().select("doc_id", "text_id"))


def find_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_SIZE
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts that are already connected need not be compared. Each text is first compared with one hub from its
    buckets, repeating while the buckets stay large, which connects a near-duplicate cluster at linear cost. All
    remaining cross-component pairs are then joined, so the result matches that of the full join.
    """
    join = _PrefixJoin(docs, threshold, width)
    scored_pairs = (
        docs.sparkSession.range(0)
        .selectExpr("id AS a", "id AS b", "double(id) AS jaccard")
        .limit(0)
    )
    postings, n_pairs = join.postings(), math.inf
    for iteration in count():
        scored_pairs = scored_pairs.union(
            spill(join.verify(join.hub_pairs(postings, iteration), skip=scored_pairs))
        )
        relabelled = _build_component_lookup(scored_pairs).join_to(
            postings.select("shingle", *_POSTING_COLUMNS[:-1]), ["text_id"], "left"
        )
        relabelled = relabelled.withColumn(
            "component", coalesce("component", "text_id")
        )
        prev_n_pairs, (postings, n_pairs) = n_pairs, join.undecided(relabelled)
        if n_pairs <= PAIRS_PER_SHINGLE * join.n_shared or n_pairs > 0.8 * prev_n_pairs:
            break
    scored_pairs = scored_pairs.union(
        spill(join.verify(join.all_pairs(postings), skip=scored_pairs))
    )
    grouped = _build_component_lookup(scored_pairs).join_to(
        join.members(), ["text_id"], "left"
    )
    return grouped.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, text_id) AS component_id"
    )


def deduplicate_documents(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_SIZE
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest `doc_id` in each group from `find_duplicate_groups`."""
    docs = docs.filter(isnotnull("doc_id"))
    duplicates = find_duplicate_groups(docs, threshold, width).filter(
        "doc_id != component_id"
    )
    repeated_ids = docs.groupBy("doc_id").count().filter("count > 1")
    flagged_ids = duplicates.selectExpr("doc_id", "true AS goes").union(
        repeated_ids.selectExpr("doc_id", "false")
    )
    flagged_ids = Lookup(
        flagged_ids.groupBy("doc_id").agg(bool_or("goes").alias("goes"))
    )
    deduped = flagged_ids.join_to(docs, ["doc_id"], "left_anti")
    repeated_ids = flagged_ids.table.filter("NOT goes")
    if not repeated_ids.isEmpty():
        rows = lookup_join(docs, repeated_ids, ["doc_id"], "left_semi").select(
            "doc_id", "text", struct("*").alias("row")
        )
        canonical_row = min_by("row", struct(md5(text_or_empty()), to_json("row")))
        deduped = deduped.unionByName(
            rows.groupBy("doc_id").agg(canonical_row.alias("row")).select("row.*")
        )
    return deduped.to(docs.schema.toNullable())


# Set metadata stored with each prefix shingle. `rest` counts the remaining shingles, including this one.
_POSTING_COLUMNS = ("text_id", "size", "rest", "component")


class _PrefixJoin:
    """Builds the ordered shingle sets of the distinct texts and provides the prefix-filter join stages."""

    def __init__(self, docs: DataFrame, threshold: float, width: int):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and width at least 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        valid_docs = docs.select(col("doc_id").cast("long"), "text").filter(
            isnotnull("doc_id")
        )
        digests = valid_docs.groupBy("doc_id").agg(
            F.min(unhex(md5(text_or_empty()))).alias("digest"),
            corpus_bytes().alias("n_bytes"),
        )
        digests, metrics = spill_measured(digests, n_bytes=F.sum("n_bytes"))
        canonical_ids = digests.groupBy("digest").agg(
            F.min("doc_id").alias("text_id"), F.count("*").alias("n_docs")
        )
        exact_duplicates = skew_join(
            digests, canonical_ids.filter("n_docs > 1"), ["digest"]
        ).filter("doc_id != text_id")
        self.copies = spill(exact_duplicates.select("doc_id", "text_id"))
        blocks = DocumentBlocks(docs, metrics["n_bytes"] or 0, without=self.copies)
        self.sets, metrics = spill_measured(
            _build_ordered_shingle_sets(blocks, self.threshold, width),
            n=F.sum(F.size("suffix")),
        )
        self.n_shared = metrics["n"] or 0

    def members(self) -> DataFrame:
        """Return each `doc_id` with its `text_id` and `size`. Duplicates of a text with no words are not grouped."""
        sizes = self.sets.select("text_id", "size")
        duplicates = skew_join(self.copies, sizes, ["text_id"])
        duplicates = duplicates.selectExpr(
            "doc_id", "if(size > 0, text_id, doc_id) AS text_id", "size"
        )
        return sizes.selectExpr("text_id AS doc_id", "text_id", "size").union(
            duplicates
        )

    def postings(self) -> DataFrame:
        """Return one row per shared `shingle` in each prefix, with each text in its own component."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        sets = self.sets.filter(F.size("suffix") > 0).withColumn(
            "n_shared", F.size("suffix").cast("long")
        )
        prefix = F.slice("suffix", 1, (col("n_shared") - min_overlap + 1).cast("int"))
        postings = sets.select(
            "text_id",
            "size",
            "n_shared",
            posexplode(prefix).alias("position", "shingle"),
        )
        return postings.selectExpr(
            "shingle",
            "text_id",
            "size",
            "n_shared - position AS rest",
            "text_id AS component",
        )

    def undecided(self, postings: DataFrame) -> tuple[DataFrame, int]:
        """Return the postings and pair count of the buckets that could still connect two components."""
        # The smaller set in a pair needs at least the overlap required between two sets of its own size.
        may_be_smaller = bool_or(self._suffices(col("rest"), col("size"), col("size")))
        counts = postings.groupBy("shingle", "component").agg(
            F.count("*").alias("n"), may_be_smaller.alias("viable")
        )
        buckets = counts.groupBy("shingle").agg(
            F.sum("n").alias("n_postings"),
            F.max(struct("n", "component")).alias("largest"),
            bool_or("viable").alias("viable"),
        )
        buckets = buckets.filter("viable AND largest.n < n_postings")
        buckets = buckets.selectExpr(
            "shingle", "n_postings", "largest.component AS main"
        )
        n_pairs = expr("coalesce(sum(if(component = main, 0, n_postings)), 0)")
        active_postings, metrics = spill_measured(
            skew_join(postings, buckets, ["shingle"]), n_pairs=n_pairs
        )
        return active_postings, metrics["n_pairs"]

    def hub_pairs(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Pair each text with at most one hub. Hubs are the least modified texts in iteration 0, then random."""
        rank = (
            xxhash64("text_id", lit(iteration))
            if iteration
            else col("size") - col("rest")
        )
        ranked = postings.select(
            "shingle", struct(rank.alias("rank"), *_POSTING_COLUMNS).alias("x")
        )
        hubs = ranked.groupBy("shingle").agg(F.min("x").alias("y"))
        candidates = skew_join(ranked, hubs, ["shingle"]).filter(self._may_link())
        return candidates.groupBy(col("x.text_id").alias("a")).agg(
            F.min("y")["text_id"].alias("b")
        )

    def all_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs. A bucket's largest component is never joined to itself."""
        left = postings.select(
            "shingle", "n_postings", "main", struct(*_POSTING_COLUMNS).alias("x")
        )
        right = postings.filter("component != main").select(
            "shingle", "n_postings", struct(*_POSTING_COLUMNS).alias("y")
        )
        candidates = fan_out_join(left, right, "shingle", "n_postings")
        candidates = candidates.filter(
            "x.component = main OR x.text_id < y.text_id"
        ).filter(self._may_link())
        return candidates.selectExpr("x.text_id AS a", "y.text_id AS b")

    def verify(self, candidates: DataFrame, skip: DataFrame | None = None) -> DataFrame:
        """Compute `jaccard` for each distinct candidate pair not in `skip`. It is null below the threshold."""
        pairs = candidates.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        pairs = spill(
            pairs if skip is None else pairs.join(skip, ["a", "b"], "left_anti")
        )
        # A hub's set is replicated to each of its pairs. The pair rows are too small for Spark to detect this skew.
        degree = least(
            F.count("*"), lit(ROWS_PER_SHARD * get_shuffle_partitions(pairs))
        ).alias("degree")
        degrees = Lookup(
            pairs.selectExpr("explode(array(a, b)) AS text_id")
            .groupBy("text_id")
            .agg(degree)
        )
        sets = degrees.join_to(self.sets, ["text_id"]).select(
            "text_id", "degree", struct("size", "suffix", "parts")
        )
        with_degree_b = degrees.join_to(
            pairs.selectExpr("b AS text_id", "a"), ["text_id"]
        ).toDF("b", "text_id", "degree_b")
        pairs = degrees.join_to(with_degree_b, ["text_id"]).toDF(
            "a", "b", "degree_b", "degree_a"
        )
        pairs = fan_out_join(pairs, sets.toDF("a", "degree_a", "x"), "a", "degree_a")
        pairs = fan_out_join(pairs, sets.toDF("b", "degree_b", "y"), "b", "degree_b")
        sizes = col("x.size"), col("y.size")
        # Suffix filter: both suffixes use the same partitions, so the smaller count bounds the overlap in each.
        max_overlap = expr(
            "aggregate(zip_with(x.parts, y.parts, (m, n) -> least(m, n)), 0L, (total, n) -> total + n)"
        )
        overlap = when(
            self._suffices(max_overlap, *sizes),
            F.size(array_intersect("x.suffix", "y.suffix")).cast("long"),
        )
        pairs = pairs.withColumn("overlap", overlap)
        jaccard = when(
            self._suffices(col("overlap"), *sizes),
            expr("overlap / (x.size + y.size - overlap)"),
        )
        return pairs.select("a", "b", jaccard.alias("jaccard"))

    def _may_link(self) -> Column:
        """Build the length and positional filters for cross-component postings `x` and `y` of the same shingle."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = col("x.size"), col("y.size")
        length_filter = least(*sizes) * denominator >= greatest(*sizes) * numerator
        positional_filter = self._suffices(least("x.rest", "y.rest"), *sizes)
        return (
            (col("x.component") != col("y.component"))
            & length_filter
            & positional_filter
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator


def _build_component_lookup(scored_pairs: DataFrame) -> Lookup:
    """Map each matched `text_id` to its `component`, identified by the smallest `text_id` in it."""
    roots = connected_components(
        scored_pairs.filter(isnotnull("jaccard")).select("a", "b")
    )
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return Lookup(
        skew_join(roots, component_ids, ["root"]).selectExpr(
            "node AS text_id", "component"
        )
    )


def _build_ordered_shingle_sets(
    blocks: DocumentBlocks, threshold: Fraction, width: int
) -> DataFrame:
    """Return each text's shingle set `size` and its `suffix` of shared shingles, by ascending document frequency.

    `parts` counts the suffix's shingles per hash partition. Both arrays are empty if the suffix is too short to match.
    """
    counter = DocumentFrequencyCounter(blocks.n_blocks)

    def build_block_sets(docs: pa.Table, frequencies: pa.Table) -> pa.Table:
        doc_indices, shingles = _hash_shingles(docs["text"], width)
        doc_freqs = counter.look_up(frequencies, shingles)
        sizes = np.bincount(doc_indices, minlength=len(docs))
        n_shared = np.bincount(doc_indices[doc_freqs > 1], minlength=len(docs))
        is_candidate = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        suffix_idx = np.flatnonzero((doc_freqs > 1) & is_candidate[doc_indices])
        suffix_idx = suffix_idx[
            np.lexsort(
                (shingles[suffix_idx], doc_freqs[suffix_idx], doc_indices[suffix_idx])
            )
        ]
        partition_ids = (shingles[suffix_idx] % np.uint64(_SUFFIX_PARTS)).view(np.int64)
        bin_indices = (np.cumsum(is_candidate) - 1)[
            doc_indices[suffix_idx]
        ] * _SUFFIX_PARTS + partition_ids
        partition_counts = np.bincount(
            bin_indices, minlength=is_candidate.sum() * _SUFFIX_PARTS
        )
        return pa.table(
            {
                "text_id": docs["doc_id"],
                "size": sizes,
                "suffix": to_list_array(
                    n_shared * is_candidate, shingles[suffix_idx].view(np.int64)
                ),
                "parts": to_list_array(_SUFFIX_PARTS * is_candidate, partition_counts),
            }
        )

    frequencies = counter.gather(
        blocks, lambda docs: _hash_shingles(docs["text"], width)[1]
    )
    return blocks.apply_with(frequencies, build_block_sets, _SETS_SCHEMA)


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of document indices and hashes for each text's distinct shingles."""
    words = TokenizedTexts(texts, LOWER_CASE)
    n_shingles = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    starts = expand_ranges(words.offsets[:-1], n_shingles)
    shingles = RollingHash(words.hashes).spans(
        starts, starts + np.minimum(words.counts, width)[doc_indices]
    )
    is_first_occurrence = first_occurrence_mask(doc_indices, shingles)
    return doc_indices[is_first_occurrence], shingles[is_first_occurrence]
