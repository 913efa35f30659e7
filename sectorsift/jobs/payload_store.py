"""A content-addressed store of evidence payloads, deduplicated by MD5.

Payloads are split into parts. Spark reads and writes thousands of rows per batch, so rows of many MiB would
exhaust executor memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sectorsift.common.arrow import map_partitions
from sectorsift.common.joins import Lookup
from sectorsift.common.scratch import spill
from sectorsift.functions import columns as C
from sectorsift.functions.containers import OK
from sectorsift.functions.descent import DEFAULT_RULES, ScanRules, walk
from sectorsift.operators.scan import with_content
from sectorsift.sources.store import StoredTable, publish

PART_BYTES = 16 << 10

_PART_FIELDS = "md5 string, part_start int, part binary"
_HASH_CACHE_SIZE = 100_000


class PayloadStore:
    """Stores payloads in `folder/payloads` and the location of each occurrence in `folder/manifest`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.parts = StoredTable(
            spark, f"{folder}/payloads", _PART_FIELDS, ["md5", "part_start"]
        )

    def export(self, files: DataFrame, rules: ScanRules = DEFAULT_RULES) -> DataFrame:
        """Append new payloads to the store and overwrite the manifest.

        Returns one row per payload in `files` with its first location. MD5 and size come from the stored bytes.
        """
        carved = spill(_carve_payloads(files, rules))
        parts = (
            carved.filter("part IS NOT NULL")
            .select(*self.parts.schema.names)
            .dropDuplicates(self.parts.key)
        )
        self.parts.append_missing(parts.sortWithinPartitions(*self.parts.key))
        locations = carved.filter("path IS NOT NULL").select(
            "path", C.finding_location().alias("place"), "md5"
        )
        occurrences = (
            publish(locations, f"{self.folder}/manifest")
            .groupBy("md5")
            .agg(
                count("*").alias("n_occurrences"),
                F.min("path").alias("first_path"),
                expr("min(struct(path, place)).place AS first_place"),
            )
        )
        exported = Lookup(occurrences)
        return exported.join_to(self.inventory(exported), ["md5"])

    def inventory(self, md5_filter: Lookup | None = None) -> DataFrame:
        """Recompute each payload's `md5` and `payload_size` from its stored bytes, optionally limited to `md5_filter`."""

        def compute_hash_and_size(
            parts: Iterator[tuple[str, bytes]],
        ) -> Iterator[tuple[str, int]]:
            for _, group in groupby(parts, itemgetter(0)):
                payload = b"".join(part for _, part in group)
                yield hashlib.md5(payload, usedforsecurity=False).hexdigest(), len(
                    payload
                )

        parts = (
            self.parts.read()
            if md5_filter is None
            else md5_filter.join_to(self.parts.read(), ["md5"], "left_semi")
        )
        sorted_parts = parts.repartition("md5").sortWithinPartitions(*self.parts.key)
        return map_partitions(
            sorted_parts.select("md5", "part"),
            compute_hash_and_size,
            "md5 string, payload_size bigint",
        )

    def fetch(self, md5: str) -> bytes:
        """Collect one payload to the driver, or return empty bytes if not found. The scan rules bound its size."""
        return b"".join(
            row.part
            for row in sorted(self.parts.read().filter(col("md5") == md5).collect())
        )


def _carve_payloads(files: DataFrame, rules: ScanRules) -> DataFrame:
    """Extract payloads, returning one row with `path` set per occurrence and rows with `part` set for the bytes."""

    def carve_partition(rows: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
        # A common payload can occur millions of times, so each task emits its bytes once until the cache is cleared.
        seen_hashes = set()
        for path, content in rows:
            for container in (
                candidate
                for candidate in walk(content, rules)
                if candidate.outcome == OK
            ):
                yield container.md5, None, None, path, container.prefix, container.offset
                if container.md5 not in seen_hashes:
                    seen_hashes.add(container.md5)
                    for start in range(0, len(container.payload), PART_BYTES):
                        yield container.md5, start, container.payload[
                            start : start + PART_BYTES
                        ], None, None, None
            if len(seen_hashes) > _HASH_CACHE_SIZE:
                seen_hashes.clear()

    schema = f"{_PART_FIELDS}, path string, recursion_prefix string, byte_offset bigint"
    return map_partitions(
        with_content(files).select("path", "content"), carve_partition, schema
    )
