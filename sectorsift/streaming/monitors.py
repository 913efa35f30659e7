"""Streaming aggregations over reads and findings, kept in Spark's state store and upserted into tables.

There is no watermark: reads can arrive days late and must still be counted, so state is never evicted.
`build_session` therefore configures the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from sectorsift.common.arrow import flat_map, small_batches
from sectorsift.functions.descent import (
    DEFAULT_RULES,
    FINDING_FIELDS,
    ScanRules,
    scan_bytes,
)
from sectorsift.operators.archive import email_occurrences
from sectorsift.operators.reads import is_complete
from sectorsift.operators.watchlists import match_watchlist
from sectorsift.sources.store import StoredTable
from sectorsift.streaming.sinks import start, upsert_into

_MICROS_PER_HOUR = 3_600_000_000


def get_progress_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of hourly totals written by `follow_read_progress`."""
    schema = "hour_start timestamp, n_attempts bigint, n_failed bigint, bytes_read bigint, n_images bigint"
    return StoredTable(spark, f"{folder}/table", schema, ["hour_start"])


def follow_read_progress(
    reads: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count distinct attempts, failures, bytes and images per UTC hour."""
    attempts_df = reads.withColumns(
        {
            "time": unix_micros("read_at"),
            "n_bytes": when(is_complete(), col("range_length")),
        }
    ).selectExpr(
        f"time - pmod(time, {_MICROS_PER_HOUR}) AS hour",
        "path",
        "(range_start, time, n_bytes) AS attempt",
    )
    # Emit two rows per read: one for the attempt, and one with null attempt fields to count distinct images per hour.
    deduped_df = _deduplicate_stream(
        attempts_df.selectExpr("hour", "path", "inline(array(attempt, NULL))")
    )
    totals_df = deduped_df.groupBy(timestamp_micros("hour").alias("hour_start")).agg(
        count("time").alias("n_attempts"),
        expr("count(time) - count(n_bytes) AS n_failed"),
        expr("coalesce(sum(n_bytes), 0) AS bytes_read"),
        expr("count_if(time IS NULL) AS n_images"),
    )
    return start(
        upsert_into(get_progress_table(reads.sparkSession, folder), totals_df),
        folder,
        interval,
    )


def get_alerts_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the alerts table written by `raise_watchlist_alerts`."""
    schema = "term_id bigint, path string, first_read_at timestamp, n_places bigint"
    return StoredTable(spark, f"{folder}/table", schema, ["path", "term_id"])


def raise_watchlist_alerts(
    reads: DataFrame,
    terms_df: DataFrame,
    folder: str,
    interval: str | None = None,
    rules: ScanRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain one alert per watchlist term and image, starting from the first complete read that matches.

    Each read is scanned independently on arrival. A later read of the same range never retracts an alert.
    """
    findings_df = flat_map(
        reads.filter(is_complete()),
        ["path", "range_start", unix_micros("read_at").alias("time")],
        ["content", "range_start"],
        lambda content, range_start: scan_bytes(content, rules, range_start),
        FINDING_FIELDS,
        n_identifying=3,
    )
    # Emit each match's location and read time as separate rows, so re-reads do not inflate the location count.
    matches_df = match_watchlist(findings_df, terms_df).selectExpr(
        "term_id",
        "path",
        "stack(2, recursion_prefix, byte_offset, NULL, NULL, NULL, time) AS (prefix, offset, time)",
    )
    alerts_df = (
        _deduplicate_stream(matches_df)
        .groupBy("term_id", "path")
        .agg(
            timestamp_micros(F.min("time")).alias("first_read_at"),
            count("offset").alias("n_places"),
        )
    )
    with small_batches(reads.sparkSession):
        return start(
            upsert_into(get_alerts_table(reads.sparkSession, folder), alerts_df),
            folder,
            interval,
        )


def get_address_index_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the address index table written by `index_addresses`."""
    schema = "address string, first_seen_at timestamp, last_seen_at timestamp, first_path string, n_images bigint"
    return StoredTable(spark, f"{folder}/table", schema, ["address"])


def index_addresses(
    findings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the first-seen and last-seen times, first path and distinct image count of each email address."""
    occurrences_df = email_occurrences(findings, "scanned_at")
    address_images_df = _deduplicate_stream(occurrences_df.drop("scanned_at"))
    index_df = (
        address_images_df.unionByName(occurrences_df, allowMissingColumns=True)
        .groupBy("address")
        .agg(
            F.min("scanned_at").alias("first_seen_at"),
            F.max("scanned_at").alias("last_seen_at"),
            expr(
                "(min(struct(scanned_at, path)) FILTER (WHERE scanned_at IS NOT NULL)).path AS first_path"
            ),
            expr("count_if(scanned_at IS NULL) AS n_images"),
        )
    )
    return start(
        upsert_into(get_address_index_table(findings.sparkSession, folder), index_df),
        folder,
        interval,
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Streaming deduplication shuffles every row, so each Arrow batch is deduplicated first."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()
