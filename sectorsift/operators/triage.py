"""Summarize newly scanned disk images to help prioritize review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    when,
)

from sectorsift.functions import columns as C
from sectorsift.operators.archive import with_case
from sectorsift.operators.scan import SCANNED


def summarize_images(scan_results: DataFrame) -> DataFrame:
    """Aggregate the output of `scan_tiles` into bytes scanned and finding counts per image."""
    return scan_results.groupBy("path").agg(
        expr(
            f"sum(if(artifact_class = '{SCANNED}', payload_size, 0)) AS bytes_scanned"
        ),
        expr("count_if(artifact_class = 'error') AS n_unreadable"),
        count_if(C.is_email()).alias("n_emails"),
        count_distinct(C.address()).alias("n_addresses"),
        count_if(C.is_container()).alias("n_containers"),
        count_if(C.is_failed_container()).alias("n_failed"),
        F.max(when(C.is_email() | C.is_container(), col("depth"))).alias("max_depth"),
    )


def build_email_histogram(findings: DataFrame) -> DataFrame:
    """Count total occurrences, occurrences inside containers and distinct images for each lowercased address."""
    counts = (
        findings.filter(C.is_email())
        .groupBy(C.address().alias("address"))
        .agg(
            count("*").alias("n_occurrences"),
            expr("count_if(depth > 0) AS n_nested"),
            count_distinct("path").alias("n_images"),
        )
    )
    return counts.select(
        "address",
        C.extract_domain("address").alias("domain"),
        "n_occurrences",
        "n_nested",
        "n_images",
    )


def get_top_domains(
    findings: DataFrame, catalogue: DataFrame, n_domains: int = 10
) -> DataFrame:
    """Return each case's top email domains by distinct address count. Images without a case form one group."""
    emails = findings.filter(C.is_email()).select("path", C.address().alias("address"))
    rank_window = Window.partitionBy("case_id").orderBy(
        desc("n_addresses"), desc("n_occurrences"), "domain"
    )
    return (
        with_case(emails, catalogue, "left")
        .groupBy("case_id", C.extract_domain("address").alias("domain"))
        .agg(
            count_distinct("address").alias("n_addresses"),
            count("*").alias("n_occurrences"),
        )
        .withColumn("domain_rank", row_number().over(rank_window))
        .filter(col("domain_rank") <= n_domains)
        .select("case_id", "domain", "domain_rank", "n_addresses", "n_occurrences")
    )


def find_hidden_addresses(findings: DataFrame) -> DataFrame:
    """Return each image's addresses that occur only inside containers, where a raw byte search would miss them."""
    return (
        findings.filter(C.is_email())
        .groupBy("path", C.address().alias("address"))
        .agg(
            count("*").alias("n_occurrences"),
            F.min("depth").alias("min_depth"),
            F.min(C.outermost_offset()).alias("first_container_offset"),
        )
        .filter("min_depth > 0")
    )


def with_file_offsets(findings: DataFrame) -> DataFrame:
    """Add each finding's location (`place`) and the `file_offset` where it or its outermost container starts."""
    return findings.withColumns(
        {"place": C.finding_location(), "file_offset": C.outermost_offset()}
    )


def find_boundary_losses(full_scan: DataFrame, per_range_scan: DataFrame) -> DataFrame:
    """Diff a per-range scan against a full scan, labelling each mismatch as `lost`, `invented` or `altered`."""
    expected = full_scan.filter("artifact_class != 'error'").selectExpr(
        *C.FINDING_KEY, "artifact AS whole_artifact"
    )
    actual = per_range_scan.selectExpr(*C.FINDING_KEY, "artifact AS alone_artifact")
    effect = "if(alone_artifact IS NULL, 'lost', if(whole_artifact IS NULL, 'invented', 'altered'))"
    return (
        expected.join(actual, list(C.FINDING_KEY), "full")
        .filter("NOT whole_artifact <=> alone_artifact")
        .selectExpr(
            *C.FINDING_KEY, f"{effect} AS effect", "whole_artifact", "alone_artifact"
        )
    )
