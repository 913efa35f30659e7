"""Carve containers from whole files, and summarize the containers and payloads reported by a scan."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    startswith,
    when,
)

from sectorsift.common.arrow import flat_map
from sectorsift.functions import columns as C
from sectorsift.functions.containers import OK, SIGNATURES, TOO_LARGE
from sectorsift.functions.descent import DEFAULT_RULES, MAX_DEPTH, ScanRules, walk
from sectorsift.operators.scan import with_content

CONTAINER_EXTENSIONS = {"gzip": ("gz", "tgz"), "zip": ("zip", "jar", "docx")}

_TOP_LEVEL_ONLY = ScanRules(max_depth=0, stop_hashes=frozenset())


def carve_payloads(files: DataFrame, with_bytes: bool = True) -> DataFrame:
    """Decompress the stream at every container signature in each file, without scanning the payloads.

    `payload` holds the decoded bytes, including partial output from failed containers. Pass `with_bytes=False`
    to omit it so the bytes never leave the task. `payload_size` and `md5` are null unless `status` is `ok`.
    """

    def carve_file(data: bytes) -> Iterator[tuple]:
        for container in walk(data, _TOP_LEVEL_ONLY):
            status, size = (
                (OK, len(container.payload))
                if container.md5
                else (container.outcome, None)
            )
            yield container.offset, container.kind, status, size, container.md5, (
                container.payload if with_bytes else None
            )

    schema = "byte_offset bigint, artifact_class string, status string, payload_size bigint, md5 string, payload binary"
    payloads = flat_map(with_content(files), ["path"], ["content"], carve_file, schema)
    return payloads if with_bytes else payloads.drop("payload")


def drop_empty_payloads(payloads: DataFrame) -> DataFrame:
    """Drop carved containers that decompress successfully to zero bytes. Failed containers are kept."""
    return payloads.filter("NOT payload_size <=> 0")


def count_container_outcomes(
    files: DataFrame, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Count containers by depth, class and outcome, including the `empty` and `known` ones that a scan drops."""

    def iter_outcomes(data: bytes) -> Iterator[tuple]:
        for container in walk(data, rules):
            yield container.depth, container.kind, container.outcome, (
                len(container.payload) if container.md5 else None
            )

    schema = "depth int, artifact_class string, outcome string, payload_size bigint"
    return (
        flat_map(with_content(files), ["path"], ["content"], iter_outcomes, schema)
        .groupBy("depth", "artifact_class", "outcome")
        .agg(
            count("*").alias("n_containers"),
            count_distinct("path").alias("n_files"),
            F.sum("payload_size").alias("payload_bytes"),
        )
    )


def find_checksum_failures(
    files: DataFrame, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Find containers at any depth that decompress successfully but fail their CRC-32 check."""
    checksum_rules = replace(rules, checks_sums=True)

    def verify_checksums(data: bytes) -> Iterator[tuple]:
        for container in walk(data, checksum_rules):
            if container.fails_checksum:
                yield container.prefix, container.offset, container.kind

    schema = "recursion_prefix string, byte_offset bigint, artifact_class string"
    return flat_map(
        with_content(files), ["path"], ["content"], verify_checksums, schema
    )


def find_disguised_archives(files: DataFrame) -> DataFrame:
    """Flag files whose extension and magic bytes disagree (`misnamed`) and non-archives with payloads (`embedded`)."""

    def count_payloads(data: bytes) -> Iterator[tuple[int]]:
        yield (
            sum(container.outcome == OK for container in walk(data, _TOP_LEVEL_ONLY)),
        )

    extension_kind = signature_kind = lit("other")
    for kind, signature in SIGNATURES.items():
        extension_kind = when(
            col("path").rlike(rf"(?i)\.({'|'.join(CONTAINER_EXTENSIONS[kind])})\z"),
            kind,
        ).otherwise(extension_kind)
        signature_kind = when(startswith("content", lit(signature)), kind).otherwise(
            signature_kind
        )
    keep_cols = [
        "path",
        extension_kind.alias("named_as"),
        signature_kind.alias("starts_as"),
    ]
    flag = """CASE WHEN named_as != starts_as THEN 'misnamed'
                   WHEN named_as = 'other' AND n_payloads > 0 THEN 'embedded' END"""
    payload_counts = flat_map(
        with_content(files), keep_cols, ["content"], count_payloads, "n_payloads bigint"
    )
    return payload_counts.withColumn("flag", expr(flag)).filter("flag IS NOT NULL")


def fingerprint_payloads(findings: DataFrame) -> DataFrame:
    """Return one row per distinct payload with its size, container counts, image count and minimum depth."""
    return (
        findings.filter(C.is_container() & isnotnull("payload_size"))
        .groupBy(col("artifact").alias("md5"))
        .agg(
            F.max("payload_size").alias("payload_size"),
            expr("count_if(artifact_class = 'zip') AS n_zip"),
            expr("count_if(artifact_class = 'gzip') AS n_gzip"),
            count_distinct("path").alias("n_images"),
            F.min("depth").alias("min_depth"),
        )
    )


def summarize_failed_containers(findings: DataFrame) -> DataFrame:
    """Return containers that failed to decompress, with their status and counts of nested findings at any depth."""
    failed = findings.filter(C.is_failed_container()).select(
        *C.FINDING_KEY, col("artifact").alias("status"), C.inner_prefix().alias("scope")
    )
    nested_counts = (
        findings.filter("depth > 0")
        .withColumn("layer", C.explode_layers())
        .groupBy("path", C.prefix_to_layer().alias("scope"))
        .agg(
            count_if(C.is_email()).alias("n_emails_inside"),
            count_if(C.is_container()).alias("n_containers_inside"),
        )
    )
    count_cols = ["n_emails_inside", "n_containers_inside"]
    return (
        failed.join(nested_counts, ["path", "scope"], "left")
        .select(*C.FINDING_KEY, "status", *count_cols)
        .fillna(0, count_cols)
    )


def compute_expansion_totals(
    findings: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Aggregate the decompressed contents of each outermost container and flag any size or depth limit hit."""
    outermost_class = expr(
        "if(depth = 0, artifact_class, lower(split_part(recursion_prefix, '-', 2)))"
    )
    members = findings.filter(C.is_container() | (col("depth") > 0)).select(
        "path",
        C.outermost_offset().alias("byte_offset"),
        outermost_class.alias("artifact_class"),
        C.is_container().alias("is_container"),
        C.is_email().alias("is_email"),
        "artifact",
        "depth",
        "payload_size",
    )
    return members.groupBy("path", "byte_offset", "artifact_class").agg(
        count_if("is_container").alias("n_containers"),
        count_if("is_email").alias("n_emails"),
        F.max("depth").alias("max_depth"),
        expr("coalesce(sum(payload_size), 0) AS expanded_bytes"),
        expr(f"bool_or(is_container AND artifact = '{TOO_LARGE}') AS hit_size_limit"),
        expr(f"bool_or(is_container AND depth = {max_depth:d}) AS hit_depth_limit"),
    )
