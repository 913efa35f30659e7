"""Deduplicate and analyze reads, the attempts to fetch byte ranges of disk images.

A range can be read many times, and rows can be duplicated. A read is *complete* if its content has
exactly `range_length` bytes. The content of a range comes from its latest complete read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    rank,
    struct,
    unix_micros,
    when,
)

from sectorsift.common.arrow import flat_map
from sectorsift.common.joins import Lookup
from sectorsift.common.ordered import with_preceding_max
from sectorsift.common.scratch import checkpoint

RANGE_KEY = ("path", "range_start")
HIGH_ENTROPY_BITS_PER_BYTE = 7.5

_SKEWED_RANGE_ROWS = 64
_GAP_BLOCK_BYTES = 16 << 20


def is_complete() -> Column:
    """Return a null-safe predicate for whether a read delivered exactly the requested number of bytes."""
    return expr("length(content) <=> range_length")


def get_latest_reads(reads: DataFrame) -> DataFrame:
    """Return the latest read for each range. Spark keeps one row per range and partition before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*RANGE_KEY).orderBy(desc("read_at"))
    )
    return (
        reads.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_skewed_ranges(reads: DataFrame) -> DataFrame:
    """Reduce skewed ranges to their latest read, preferring complete ones, so that they can share a task.

    Only the key columns are read to detect skew, and the content of other ranges is not shuffled.
    """
    row_counts = reads.groupBy(*RANGE_KEY).count()
    skewed_keys = Lookup(
        row_counts.filter(col("count") > _SKEWED_RANGE_ROWS).drop("count")
    )
    if skewed_keys.is_empty:
        return reads
    window = Window.partitionBy(*RANGE_KEY).orderBy(
        is_complete().desc(), desc("read_at")
    )
    ranked = skewed_keys.join_to(reads, RANGE_KEY, "left_semi").withColumn(
        "_position", F.row_number().over(window)
    )
    return skewed_keys.join_to(reads, RANGE_KEY, "left_anti").unionByName(
        ranked.filter("_position = 1").drop("_position")
    )


def flat_map_ranges(
    reads: DataFrame,
    map_fn: Callable[..., Iterable[tuple]],
    schema: str,
    *arg_cols: Column | str,
) -> DataFrame:
    """Return the rows that `map_fn(content, *arg_cols)` yields for each range, prefixed with its path and start.

    `content` is None for a range without a complete read, and `map_fn` must yield at least one row.
    It runs map-side on every read, and rows from superseded or duplicate reads are dropped
    afterwards, because a few redundant calls cost far less than shuffling all the content.
    """
    keep_cols = [
        *RANGE_KEY,
        unix_micros("read_at").alias("_time"),
        is_complete().alias("_is_complete"),
        monotonically_increasing_id().alias("_copy"),
    ]
    content = when(is_complete(), col("content"))
    rows = flat_map(
        reads, keep_cols, [content, *arg_cols], map_fn, schema, n_identifying=3
    )
    window = Window.partitionBy(*RANGE_KEY).orderBy(
        desc("_is_complete"), desc("_time"), "_copy"
    )
    deduplicated = rows.withColumn("_rank", rank().over(window)).filter("_rank = 1")
    return deduplicated.drop("_rank", "_is_complete", "_time", "_copy")


def find_unreadable_ranges(reads: DataFrame) -> DataFrame:
    """Return ranges without a complete read, with the number of attempts and the cause of the last failure."""
    cause = expr("coalesce(error, if(content IS NULL, 'no content', 'wrong length'))")
    failure = when(~is_complete(), struct("read_at", cause.alias("cause")))
    return (
        reads.select(*RANGE_KEY, "range_length", failure.alias("failure"))
        .groupBy(*RANGE_KEY, "range_length")
        .agg(
            count_distinct("failure.read_at").alias("n_attempts"),
            F.max("failure").alias("last"),
            bool_or(isnull("failure")).alias("was_read"),
        )
        .filter("NOT was_read")
        .selectExpr(
            *RANGE_KEY,
            "range_length",
            "n_attempts",
            "last.read_at AS last_read_at",
            "last.cause",
        )
    )


def find_conflicting_reads(reads: DataFrame) -> DataFrame:
    """Return ranges whose complete reads differ, which indicates failing media or an image modified between reads."""
    versions = (
        reads.filter(is_complete())
        .groupBy(*RANGE_KEY, md5("content").alias("md5"))
        .agg(F.min("read_at").alias("first_at"), F.max("read_at").alias("last_at"))
    )
    return (
        versions.groupBy(*RANGE_KEY)
        .agg(
            count("*").alias("n_versions"),
            min_by("md5", "first_at").alias("first_md5"),
            max_by("md5", "last_at").alias("scanned_md5"),
        )
        .filter("n_versions > 1")
    )


def find_image_gaps(
    reads: DataFrame, catalogue: DataFrame, block_bytes: int = _GAP_BLOCK_BYTES
) -> DataFrame:
    """Return each maximal byte interval of an image not covered by a complete read, with its failed byte count.

    Each range is assigned the maximum end offset of the preceding complete ranges. Grouping by that offset
    collects the failed ranges of one gap along with the complete range, or image end, that closes it.
    """
    ranges = checkpoint(
        reads.groupBy(*RANGE_KEY, "range_length").agg(
            bool_or(is_complete()).alias("is_covered")
        )
    )
    image_ends = (
        ranges.groupBy("path")
        .agg(expr("max(range_start + range_length) AS read_end"))
        .join(catalogue.select("path", "length"), "path", "left")
        .selectExpr(
            "path",
            "greatest(read_end, length) AS range_start",
            "0L AS range_length",
            "true AS is_covered",
        )
    )
    blocks = ranges.unionByName(image_ends).withColumn(
        "block", expr(f"range_start div {block_bytes:d}")
    )
    covered_end = expr("if(is_covered, range_start + range_length, 0)")
    return (
        with_preceding_max(
            blocks, "path", "block", "range_start", covered_end, "gap_start"
        )
        .fillna(0, "gap_start")
        .filter("range_start > gap_start OR NOT is_covered")
        .groupBy("path", "gap_start")
        .agg(
            expr("max(range_start) - gap_start AS gap_length"),
            expr("sum(if(is_covered, 0, range_length)) AS failed_bytes"),
        )
    )


def compute_byte_entropy(content: bytes) -> tuple[int, float]:
    """Return the number of distinct byte values in non-empty content and its Shannon entropy in bits per byte."""
    counts = np.bincount(np.frombuffer(content, np.uint8))
    probabilities = counts[counts > 0] / len(content)
    return len(probabilities), abs(float(probabilities @ np.log2(probabilities)))


def classify_range_entropy(reads: DataFrame) -> DataFrame:
    """Classify each readable range by entropy as `blank`, `dense` (compressed or encrypted) or `mixed`."""
    complete_reads = reads.filter(is_complete())
    stats = flat_map_ranges(
        complete_reads,
        lambda content: [compute_byte_entropy(content)],
        "n_values int, entropy double",
    )
    area_kind = when(col("n_values") == 1, "blank").when(
        col("entropy") > HIGH_ENTROPY_BITS_PER_BYTE, "dense"
    )
    return stats.withColumn("area_kind", area_kind.otherwise("mixed"))
