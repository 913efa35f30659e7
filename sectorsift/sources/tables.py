"""Schemas and readers for the lab's input tables. Each is a file or directory at `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_READS_SCHEMA = "path string, range_start bigint, range_length bigint, content binary, error string, read_at timestamp"

SCHEMAS = {
    # One row per attempt to read a byte range of a newly acquired disk image.
    "image_ranges": _READS_SCHEMA,
    # Same as `image_ranges`, for degraded disks submitted for recovery.
    "worn_ranges": _READS_SCHEMA,
    # One row per file in the evidence directory, with its full content.
    "evidence_files": "path string, modified_at timestamp, content binary",
    # Change log of the evidence directory: one row per subsequent `put` or `delete`.
    "file_changes": "change_id bigint, path string, change_kind string, changed_at timestamp, content binary",
    # One row per file in each listing snapshot of long-term storage.
    "store_listing": "path string, length bigint, block_size bigint, modified_at timestamp, listed_at timestamp",
    # The catalogue of disk images and their cases.
    "disk_images": "path string, case_id bigint, media_kind string, length bigint, acquired_at timestamp",
    # Payload hashes to `ignore` or to `alert` on.
    "known_hashes": "md5 string, verdict string, set_name string",
    # The investigators' watchlist: one row per `address`, `domain` or `keyword`.
    "watch_terms": "term_id bigint, term_kind string, term string",
    # One row per finding from a previous scan.
    "archived_findings": (
        "path string, run_id bigint, scanned_at timestamp, recursion_prefix string, byte_offset bigint, "
        "artifact_class string, artifact string, payload_size bigint"
    ),
    # One row per address hit that a partner lab found in its own images.
    "partner_hits": "hit_id bigint, path string, byte_offset bigint, address string",
    # One row per log line from a previous scan run.
    "run_logs": "run_id bigint, log_name string, line_no bigint, line_text string",
    # One row per reviewed address hit, with the analyst's verdict.
    "hit_reviews": (
        "review_id bigint, address string, bytes_before binary, bytes_after binary, found_at timestamp, "
        "is_genuine boolean"
    ),
    # One row per analyst request for the bytes at a reported location.
    "byte_requests": "request_id bigint, path string, place string, n_bytes int",
    # General text corpora.
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
}


def read_table(
    spark: SparkSession, folder: str, name: str, *other_names: str
) -> DataFrame:
    """Read an input table, or the union of several tables with the same schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        *(f"{folder}/{table}.parquet" for table in (name, *other_names))
    )


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning across all cores if it has few partitions."""
    df = read_table(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, df.columns[0])
        if 3 * df.rdd.getNumPartitions() < n_cores
        else df
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `input_dir`, using the schema of the named input table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
