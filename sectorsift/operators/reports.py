"""Format findings as text reports and parse them back from historical run logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    when,
)

from sectorsift.functions import columns as C
from sectorsift.functions.addresses import ADDRESS
from sectorsift.functions.containers import FAILURES
from sectorsift.operators.reads import RANGE_KEY
from sectorsift.operators.scan import SCANNED

# Name and line formats of the log that records what a run scheduled.
SCHEDULE_LOG = "driver"
ADDING_LINE = "adding %s bytes at path %s"
TOTAL_LINE = "total bytes processed: %s"
DONE_LINE = "Done."


def build_range_reports(range_findings: DataFrame) -> DataFrame:
    """Build one text `report` per range from `account_for_ranges`, with lines in scan order ('' if there are none)."""
    line = struct(
        C.finding_sort_key(), concat(C.format_report_line(), lit("\n")).alias("text")
    )
    lines = sort_array(collect_list(when(col("artifact_class") != SCANNED, line)))
    return range_findings.groupBy(*RANGE_KEY).agg(
        array_join(lines["text"], "").alias("report")
    )


def parse_report_lines(run_logs: DataFrame) -> DataFrame:
    """Split each distinct non-empty worker line into `fields` and set a rejection `reason` on invalid lines."""
    lines = run_logs.filter(
        (col("log_name") != SCHEDULE_LOG) & (col("line_text") != "")
    ).distinct()
    location, kind, artifact = (get("fields", index) for index in (1, 2, 3))
    reason = (
        when(size("fields") != 4, "wrong_field_count")
        .when(array_contains("fields", ""), "empty_field")
        .when(~C.full_match(location, C.LOCATION_PATTERN), "bad_place")
        .when(~kind.isin("email", "zip", "gzip", "error"), "unknown_class")
        .when((kind == "email") & ~C.full_match(artifact, ADDRESS), "bad_address")
        .when(
            kind.isin("zip", "gzip")
            & ~C.full_match(artifact, "|".join((C.MD5, *FAILURES))),
            "bad_payload_label",
        )
    )
    return lines.withColumn("fields", split("line_text", "\t", 5)).withColumn(
        "reason", reason
    )


def count_reported_findings(parsed_lines: DataFrame) -> DataFrame:
    """Count how often each distinct finding was logged per run, given the output of `parse_report_lines`."""
    offset_sql = "substring_index(fields[1], '-', -1)"
    findings = parsed_lines.filter("reason IS NULL").select(
        "run_id",
        C.unescape_field(expr("fields[0]")).alias("path"),
        expr(
            f"left(fields[1], length(fields[1]) - length({offset_sql}) - 1) AS recursion_prefix"
        ),
        expr(f"bigint({offset_sql}) AS byte_offset"),
        expr("fields[2] AS artifact_class"),
        C.unescape_field(expr("fields[3]")).alias("artifact"),
    )
    return findings.groupBy(*findings.columns).agg(
        C.prefix_depth().alias("depth"), count("*").alias("times_printed")
    )


def audit_runs(run_logs: DataFrame) -> DataFrame:
    """Check that each run finished and that its reported total matches the total size of the files it added."""

    def extract_number(pattern: str) -> Column:
        return regexp_extract("line_text", rf"(?s)\A{pattern}\z", 1).try_cast("bigint")

    is_driver_log = col("log_name") == SCHEDULE_LOG
    # A run's worker lines collapse to a single row, which only records that the run exists.
    log_events = run_logs.select(
        "run_id",
        when(is_driver_log, col("line_no")).alias("line_no"),
        when(
            is_driver_log, extract_number(ADDING_LINE % ("([0-9]{1,15})", ".+"))
        ).alias("added"),
        when(is_driver_log, extract_number(TOTAL_LINE % "([0-9]{1,15})")).alias(
            "total"
        ),
        when(is_driver_log, col("line_text") == DONE_LINE).alias("is_done"),
    ).distinct()
    runs = log_events.groupBy("run_id").agg(
        count("added").alias("n_files"),
        expr("coalesce(sum(added), 0) AS bytes_added"),
        expr(
            "max_by(total, line_no) FILTER (WHERE total IS NOT NULL) AS bytes_reported"
        ),
        count("line_no").alias("n_lines"),
        count_if("is_done").alias("n_done"),
    )
    verdict = """CASE WHEN n_lines = 0 THEN 'no_driver_log'
                      WHEN bytes_reported IS NULL OR n_done = 0 THEN 'unfinished'
                      WHEN bytes_reported != bytes_added THEN 'mismatch'
                      ELSE 'ok' END"""
    return runs.withColumn("verdict", expr(verdict)).drop("n_lines", "n_done")
