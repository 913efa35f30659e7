"""End-to-end job that scans evidence files and folders for email addresses and containers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, format_string

from sectorsift.common import hadoop
from sectorsift.functions import columns as C
from sectorsift.functions.descent import DEFAULT_RULES, ScanRules
from sectorsift.operators.reports import ADDING_LINE
from sectorsift.operators.scan import scan_file_ranges
from sectorsift.operators.scheduling import split_into_ranges, limit_bytes, limit_files
from sectorsift.sources.folders import (
    filter_files,
    list_entries,
    explode_path_and_ancestors,
)
from sectorsift.sources.store import publish, publish_text

RANGE_BYTES = 32 << 20
BYTES_PER_TASK = 512 << 20
FILES_PER_TASK = 10_000


@dataclass(frozen=True)
class FolderScanResult:
    """The outputs of a scan, with the count and total size of the scheduled files."""

    findings: DataFrame
    schedule: DataFrame
    files: DataFrame
    n_files: int
    total_bytes: int


def scan_folder(
    spark: SparkSession,
    source: str,
    output: str,
    rules: ScanRules = DEFAULT_RULES,
    range_bytes: int = RANGE_BYTES,
    max_files: int | None = None,
    max_bytes: int | None = None,
    inputs: DataFrame | None = None,
) -> FolderScanResult:
    """Scan the file or directory tree at `source` in parallel, in ranges of `range_bytes`.

    Writes one text line per scheduled file to `output/schedule` and the typed findings to `output/findings`.
    `max_files` and `max_bytes` limit a trial run, selecting files in path order. `inputs`, a column of file and
    folder paths relative to `source`, restricts the scan; a file matching several inputs is scanned once.
    Listing, read and scan failures are recorded as `error` findings and do not fail the job.
    """
    if range_bytes < 1 or min(max_files or 0, max_bytes or 0) < 0:
        raise ValueError(
            "range_bytes must be positive, and max_files and max_bytes must not be negative"
        )
    if not source or not output or _is_subpath(spark, output, source):
        raise ValueError(
            "source and output must be given, and the output must not lie inside the evidence"
        )
    entries = list_entries(spark, source, inputs)
    files = filter_files(entries)
    if max_files is not None:
        files = limit_files(files, max_files)
    if max_bytes is not None:
        files = limit_bytes(files, max_bytes)
    n_files, total_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    lines = files.select(
        format_string(ADDING_LINE, "length", C.escape_field(col("path"))).alias(
            "line_text"
        )
    )
    schedule = publish(lines, f"{output}/schedule", "text")

    # Range metadata rows are tiny, so Spark cannot infer a suitable partition count from their size.
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK + n_files // FILES_PER_TASK,
    )
    ranges = split_into_ranges(files, range_bytes).repartition(
        n_tasks, "path", "range_start"
    )
    listing_errors = entries.filter("error IS NOT NULL").selectExpr(
        "path",
        "''",
        "0L",
        "'error'",
        "concat('unlisted: ', error)",
        "0",
        "bigint(NULL)",
    )
    findings = publish(
        scan_file_ranges(ranges, source, rules).union(listing_errors),
        f"{output}/findings",
    )
    return FolderScanResult(findings, schedule, files, n_files, total_bytes)


def summarise_inputs(scan_result: FolderScanResult, inputs: DataFrame) -> DataFrame:
    """Return the kind (`file`, `folder` or `missing`) and scan totals of each distinct input path."""
    finding_counts = scan_result.findings.groupBy("path").agg(
        count_if(C.is_email()).alias("n_emails"),
        count_if(C.is_container()).alias("n_containers"),
    )
    files = scan_result.files.join(finding_counts, "path", "left").withColumn(
        "input_path", explode_path_and_ancestors()
    )
    totals = files.groupBy("input_path").agg(
        expr("if(bool_or(path = input_path), 'file', 'folder') AS input_kind"),
        count("*").alias("n_files"),
        F.sum("length").alias("total_bytes"),
        F.sum("n_emails").alias("n_emails"),
        F.sum("n_containers").alias("n_containers"),
    )
    input_paths = inputs.toDF("input_path").dropna().distinct()
    return (
        input_paths.join(totals, "input_path", "left")
        .fillna("missing", "input_kind")
        .fillna(0)
    )


def write_report(findings: DataFrame, output_dir: str) -> DataFrame:
    """Write one UTF-8 text line per finding, overwriting any existing report, and return the stored lines."""
    return publish_text(
        findings.select(C.format_report_line().alias("line_text")), output_dir
    )


def _is_subpath(spark: SparkSession, path: str, parent: str) -> bool:
    return f"{hadoop.qualify_path(spark, path)}/".startswith(
        hadoop.qualify_path(spark, parent).rstrip("/") + "/"
    )
