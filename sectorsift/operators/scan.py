"""Scan whole files, individual ranges or a folder for addresses and containers, without shuffling file content.

Each finding has a `path`, `recursion_prefix`, `byte_offset`, `artifact_class`, `artifact` (the address,
the payload's MD5, or a failure reason), `depth` and `payload_size`. Top-level offsets are relative to the
start of the file, and nested offsets to the start of the enclosing payload.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectorsift.common.arrow import flat_map
from sectorsift.functions.columns import FINDING_COLUMNS
from sectorsift.functions.descent import (
    DEFAULT_RULES,
    FINDING_FIELDS,
    Finding,
    ScanRules,
    finish,
    scan_bytes,
    scan_view,
)
from sectorsift.operators.reads import flat_map_ranges, is_complete
from sectorsift.sources.folders import MARGIN_BYTES, Folder, read_view

FINDINGS_SCHEMA = f"path string, {FINDING_FIELDS}"

# Artifact class of the marker rows recording that `payload_size` bytes were scanned starting at `byte_offset`.
SCANNED = "scanned"

_READ_CHUNK_BYTES = 1 << 20


def make_scanned_marker(offset: int, length: int) -> Finding:
    """Create a marker row for a scanned byte range, whether or not it had findings."""
    return "", offset, SCANNED, "", 0, length


def make_error_finding(offset: int, cause: str = "unreadable") -> Finding:
    """Create an error row for a range that could not be read."""
    return "", offset, "error", cause, 0, None


def with_content(files: DataFrame) -> DataFrame:
    """Cast `content` to binary (UTF-8 for text) and drop rows where it is null or empty."""
    return files.withColumn("content", col("content").cast("binary")).filter(
        "length(content) > 0"
    )


def scan_contents(files: DataFrame, rules: ScanRules = DEFAULT_RULES) -> DataFrame:
    """Scan a table or stream in which each row is a whole file, with a `path` and a binary or text `content`."""
    return flat_map(
        with_content(files),
        ["path"],
        ["content"],
        lambda data: scan_bytes(data, rules),
        FINDING_FIELDS,
    )


def compare_scanners(
    files: DataFrame,
    scanner_sets: Sequence[Sequence[str]],
    rules: ScanRules = DEFAULT_RULES,
) -> DataFrame:
    """Read each file once and scan it with every scanner set, labelling the results in the `scanners` column."""
    rules_by_name = {
        ",".join(scanners): replace(rules, scanners=tuple(scanners))
        for scanners in scanner_sets
    }

    def scan(data: bytes) -> Iterator[tuple]:
        for name, scanner_rules in rules_by_name.items():
            for finding in scan_bytes(data, scanner_rules):
                yield name, *finding

    findings = flat_map(
        with_content(files),
        ["path"],
        ["content"],
        scan,
        f"scanners string, {FINDING_FIELDS}",
    )
    return findings.select("scanners", *FINDING_COLUMNS)


def account_for_ranges(reads: DataFrame, rules: ScanRules = DEFAULT_RULES) -> DataFrame:
    """Scan each range independently, returning its findings plus one `scanned` or `error` row."""

    def scan(content: bytes | None, range_start: int) -> Iterator[Finding]:
        if content is None:
            yield make_error_finding(range_start)
        else:
            yield make_scanned_marker(range_start, len(content))
            yield from scan_bytes(content, rules, range_start)

    return flat_map_ranges(reads, scan, FINDING_FIELDS, "range_start").select(
        *FINDING_COLUMNS, "range_start"
    )


def scan_ranges_alone(reads: DataFrame, rules: ScanRules = DEFAULT_RULES) -> DataFrame:
    """Scan each readable range independently. This is cheap, but findings at range boundaries are truncated or lost."""
    return account_for_ranges(reads.filter(is_complete()), rules).filter(
        f"artifact_class != '{SCANNED}'"
    )


def scan_file_ranges(
    ranges: DataFrame, location: str, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Read and scan a folder's file ranges from `split_into_ranges`; findings do not depend on range boundaries.

    A finding belongs to the range where it starts, and that task reads past the boundary to complete it.
    A range that cannot be read or scanned produces an `error` row with the cause, and the scan continues.
    """
    folder = Folder.at(ranges.sparkSession, location)

    def scan(
        path: str, range_start: int, range_length: int, file_length: int
    ) -> Iterator[Finding]:
        try:
            with folder.open(path) as file:
                view = read_view(
                    file, range_start, range_length, file_length, MARGIN_BYTES
                )
                for finding in scan_view(view, rules):
                    _, offset, kind, artifact, _, _ = finding
                    if artifact is None:
                        yield from finish(
                            kind, offset, _read_chunks(file, offset, file_length), rules
                        )
                    else:
                        yield finding
        except OSError as error:
            yield make_error_finding(range_start, f"unreadable: {error}")
        except Exception as error:
            yield make_error_finding(range_start, f"scan failed: {error!r}")

    return flat_map(
        ranges,
        ["path"],
        ["path", "range_start", "range_length", "file_length"],
        scan,
        FINDING_FIELDS,
    )


def _read_chunks(file: pa.NativeFile, offset: int, file_length: int) -> Iterator[bytes]:
    for position in range(offset, file_length, _READ_CHUNK_BYTES):
        yield read_view(
            file,
            position,
            min(_READ_CHUNK_BYTES, file_length - position),
            file_length,
            0,
        ).data
