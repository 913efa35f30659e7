"""Locate addresses and container signatures without decompressing or shuffling content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, contains, expr, lit, posexplode

from sectorsift.common.arrow import flat_map
from sectorsift.functions.addresses import find_addresses
from sectorsift.functions.containers import SIGNATURES
from sectorsift.operators.reads import RANGE_KEY, is_complete, get_latest_reads


def extract_emails(df: DataFrame, key_columns: Sequence[str], column: str) -> DataFrame:
    """Return `key_columns`, `byte_offset` and `address` per address in a binary or text column, without a shuffle."""
    content = col(column).cast("binary")
    candidates = df.filter(contains(content, lit(b"@")))
    return flat_map(
        candidates,
        key_columns,
        [content],
        find_addresses,
        "byte_offset bigint, address string",
    )


def find_containers(reads: DataFrame) -> DataFrame:
    """Find every zip and gzip signature in the images, including those that span adjacent ranges.

    Only offsets are shuffled. A signature within a range matches all of its bytes at once. Each signature
    byte near a range boundary is a partial match for the one start offset it implies. An offset is reported
    when all signature bytes are matched, however many ranges they span.
    """
    match_array = concat(
        *(
            _partial_signature_matches(kind, signature)
            for kind, signature in SIGNATURES.items()
        )
    )
    latest = get_latest_reads(
        reads.filter(is_complete()).select(
            *RANGE_KEY, "read_at", match_array.alias("marks")
        )
    )
    matches = latest.select(*RANGE_KEY, posexplode("marks").alias("no", "mark")).select(
        *RANGE_KEY, "no", "mark.*"
    )
    running_offset = F.sum("step").over(
        Window.partitionBy(*RANGE_KEY, "artifact_class").orderBy("no")
    )
    return (
        matches.withColumn("byte_offset", running_offset + expr("range_start + shift"))
        .groupBy("path", "byte_offset", "artifact_class")
        .agg(
            F.min("range_start").alias("range_start"),
            expr("sum(n_seen) >= max(n_needed) AS is_whole"),
        )
        .filter("is_whole")
        .drop("is_whole")
    )


def _partial_signature_matches(kind: str, signature: bytes) -> Column:
    """Build a range's matches for one signature: `n_seen` bytes at the running sum of `step` plus `shift`."""
    size = len(signature)

    def build_match_sql(step: str, shift: str, n_seen: str) -> str:
        return (
            f"named_struct('artifact_class', '{kind}', 'step', int({step}), 'shift', int({shift}), "
            f"'n_seen', {n_seen}, 'n_needed', {size})"
        )

    signature_bytes = ", ".join(f"X'{byte:02x}'" for byte in signature)
    signature_pos = (
        f"array_position(array({signature_bytes}), substring(content, i + 1, 1))"
    )
    boundary_offsets = f"array_union(sequence(0, {size - 2}), sequence(length(content) - {size - 1}, length(content) - 1))"
    boundary_matches = f"transform(filter({boundary_offsets}, i -> i >= 0 AND {signature_pos} > 0), i -> {build_match_sql('0', f'i + 1 - {signature_pos}', '1')})"

    literal = f"X'{signature.hex()}'"
    gaps = f"split(decode(content, 'ISO-8859-1'), decode({literal}, 'ISO-8859-1'))"
    # Each gap emits a match for the signature just before it; the first gap has none, so it matches zero bytes.
    gap_match = build_match_sql(
        f"length(gap) + {size}", f"-length(gap) - {2 * size}", f"if(n = 0, 0, {size})"
    )
    full_matches = f"if(contains(content, {literal}), transform({gaps}, (gap, n) -> {gap_match}), array())"
    return expr(f"concat({boundary_matches}, {full_matches})")
