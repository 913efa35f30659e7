"""Plan scans using only file listings: select files, assign them to runs and split them into byte ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, struct, when

from sectorsift.common.ordered import with_preceding_sum

DEFAULT_BLOCK_BYTES = 128 << 20
MIN_BLOCK_BYTES = 1 << 20
RUN_BUDGET_BYTES = 3_510_000_000_000

_RANGES_PER_SPAN = 4096
_MAX_TOP_N = 100_000


def get_latest_listing(listings: DataFrame) -> DataFrame:
    """Return the files in the latest listing, deduplicated by path."""
    latest = listings.agg(F.max("listed_at")).scalar()
    return (
        listings.filter(col("listed_at") == latest)
        .drop("listed_at")
        .dropDuplicates(["path"])
    )


def block_bytes() -> Column:
    """Return a listed file's block size, falling back to the default if it is missing or too small."""
    return when(col("block_size") >= MIN_BLOCK_BYTES, col("block_size")).otherwise(
        DEFAULT_BLOCK_BYTES
    )


def split_into_ranges(files: DataFrame, range_bytes: Column | int) -> DataFrame:
    """Split each file into ranges of `range_bytes`, regardless of content. Empty files produce no ranges.

    Files are first split into spans of a few thousand ranges and repartitioned, so the ranges of a
    multi-terabyte file are not materialized in a single array or processed by a single task.
    """
    if isinstance(range_bytes, int) and range_bytes < 1:
        raise ValueError("range_bytes must be positive")
    spans = (
        files.filter("length > 0")
        .select("path", "length", lit(range_bytes).cast("bigint").alias("size"))
        .withColumn("last_no", expr("(length - 1) div size"))
        .withColumn(
            "first_no", expr(f"explode(sequence(0, last_no, {_RANGES_PER_SPAN}))")
        )
        .repartition("path", "first_no")
    )
    range_no = expr(
        f"explode(sequence(first_no, least(last_no, first_no + {_RANGES_PER_SPAN - 1})))"
    )
    return spans.withColumn("range_no", range_no).selectExpr(
        "path",
        "range_no * size AS range_start",
        "least(size, length - range_no * size) AS range_length",
        "length AS file_length",
    )


def compute_folder_totals(files: DataFrame) -> DataFrame:
    """Compute the recursive file count and total size of each folder. The root `/` is always included."""
    by_parent = files.groupBy(
        expr("left(path, length(path) - length(substring_index(path, '/', -1)))").alias(
            "parent"
        )
    )
    by_parent = by_parent.agg(
        count("*").alias("n_files"), F.sum("length").alias("total_bytes")
    )
    root = files.sparkSession.sql(
        "SELECT '/' AS parent, 0L AS n_files, 0L AS total_bytes"
    )
    return (
        by_parent.union(root)
        .withColumn("level", expr("explode(sequence(1, regexp_count(parent, '/')))"))
        .groupBy(
            expr("if(level = 1, '/', substring_index(parent, '/', level))").alias(
                "folder"
            )
        )
        .agg(
            F.sum("n_files").alias("n_files"), F.sum("total_bytes").alias("total_bytes")
        )
    )


def limit_files(files: DataFrame, max_files: int) -> DataFrame:
    """Return the first `max_files` files in path order, with a 1-based `file_no`."""
    if max_files <= _MAX_TOP_N:
        # The unpartitioned window only processes the top-N rows.
        row_number = F.row_number().over(Window.orderBy("path")).cast("bigint")
        return files.orderBy("path").limit(max_files).withColumn("file_no", row_number)
    numbered = with_preceding_sum(files, "path", lit(1), "file_no").withColumn(
        "file_no", col("file_no") + 1
    )
    return numbered.filter(col("file_no") <= max_files)


def limit_bytes(files: DataFrame, budget_bytes: int = RUN_BUDGET_BYTES) -> DataFrame:
    """Select files in path order, up to and including the first whose `running_bytes` exceeds the budget."""
    return (
        with_preceding_sum(files, "path", col("length"), "bytes_before")
        .filter(col("bytes_before") <= budget_bytes)
        .withColumn("running_bytes", expr("bytes_before + length"))
        .drop("bytes_before")
    )


def plan_scan_runs(files: DataFrame, budget_bytes: int = RUN_BUDGET_BYTES) -> DataFrame:
    """Assign files in path order to runs of about `budget_bytes`; a file belongs to the run where it starts."""
    with_offsets = with_preceding_sum(files, "path", col("length"), "bytes_before")
    return with_offsets.withColumn("run_no", expr(f"bytes_before div {budget_bytes:d}"))


def diff_listings(listings: DataFrame) -> DataFrame:
    """Return the files added, removed or modified between the last two listings."""
    last_two = (
        listings.select("listed_at").distinct().orderBy(desc("listed_at")).limit(2)
    )
    last_two = last_two.withColumn(
        "is_new", F.row_number().over(Window.orderBy(desc("listed_at"))) == 1
    )
    file_versions = (
        # Safe to broadcast: at most two rows, regardless of the number of listings.
        listings.join(broadcast(last_two), "listed_at")
        .groupBy("path")
        .agg(
            expr("max(length) FILTER (WHERE NOT is_new) AS old_length"),
            expr("max(length) FILTER (WHERE is_new) AS new_length"),
            expr("max(modified_at) FILTER (WHERE NOT is_new) AS old_time"),
            expr("max(modified_at) FILTER (WHERE is_new) AS new_time"),
        )
    )
    return file_versions.filter(
        "NOT (old_length <=> new_length AND old_time <=> new_time)"
    ).selectExpr(
        "path",
        "CASE WHEN old_length IS NULL THEN 'added' WHEN new_length IS NULL THEN 'removed' ELSE 'modified' END"
        " AS change_kind",
        "old_length",
        "new_length",
    )


def find_scan_backlog(files: DataFrame, archive: DataFrame) -> DataFrame:
    """Return non-empty files that have no recorded scan, changed since their last scan, or had read errors in it."""
    runs = archive.groupBy("path", "run_id").agg(
        F.max("scanned_at").alias("scanned_at"),
        expr("bool_or(artifact_class = 'error') AS had_errors"),
    )
    last_runs = runs.groupBy("path").agg(
        F.max(struct("scanned_at", "run_id", "had_errors")).alias("last_run")
    )
    reason = """CASE WHEN last_run IS NULL THEN 'no_record'
                     WHEN modified_at > last_run.scanned_at THEN 'modified'
                     WHEN last_run.had_errors THEN 'read_errors' END"""
    return (
        files.filter("length > 0")
        .join(last_runs, "path", "left")
        .selectExpr(
            "path",
            "length",
            f"{reason} AS reason",
            "last_run.scanned_at AS last_scanned_at",
        )
        .filter("reason IS NOT NULL")
    )
