"""Scan containers nested beyond the standard scan's depth limit, a few layers per pass.

A task holds one payload per layer in memory, and deep nesting is typical of decompression bombs. Each pass
therefore stops after as many layers as the standard scan and returns the unscanned payloads to Spark. These
are deduplicated by digest and scanned once by any available task, and their findings are joined back to every
location where they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from sectorsift.common.arrow import flat_map
from sectorsift.common.joins import skew_join
from sectorsift.common.scratch import spill_measured
from sectorsift.functions.columns import FINDING_COLUMNS
from sectorsift.functions.descent import (
    DEFAULT_RULES,
    FINDING_FIELDS,
    KNOWN,
    ContainerWalker,
    ScanRules,
    search_text,
)
from sectorsift.operators.scan import with_content

DEEP_SCAN_DEPTH = 32


def scan_deep_layers(
    files: DataFrame, max_depth: int = DEEP_SCAN_DEPTH, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Scan whole files for findings nested deeper than `rules.max_depth`, up to `max_depth`."""
    buffers = with_content(files).selectExpr("path AS source", "content AS payload")
    locations, depth, findings = None, 0, []
    while True:
        depth_limit = min(depth + rules.max_depth, max_depth)
        scanned = _scan_layers(
            buffers,
            depth,
            replace(rules, max_depth=depth_limit),
            hands_on=depth_limit < max_depth,
        )
        scanned, metrics = spill_measured(scanned, n_unentered=count("digest"))
        if locations is None:
            located = scanned.withColumnRenamed("source", "path")
        else:
            prefix = expr("concat_ws('-', outer_prefix, nullif(recursion_prefix, ''))")
            located = skew_join(
                locations, scanned.drop("payload"), ["source"]
            ).withColumn("recursion_prefix", prefix)
        findings.append(located.filter("digest IS NULL").select(*FINDING_COLUMNS))
        if not metrics["n_unentered"]:
            return reduce(DataFrame.union, findings)
        deferred = located.filter("digest IS NOT NULL")
        locations = deferred.selectExpr(
            "digest AS source", "path", "recursion_prefix AS outer_prefix"
        )
        payloads = scanned.filter("payload IS NOT NULL").dropDuplicates(["digest"])
        buffers = payloads.selectExpr("digest AS source", "payload")
        depth = depth_limit + 1


def _scan_layers(
    buffers: DataFrame, depth: int, rules: ScanRules, hands_on: bool
) -> DataFrame:
    """Scan buffers at `depth`, returning findings and, if `hands_on` is set, the payloads deferred to the next pass.

    A deferred payload is emitted compressed, in a row with its prefix and a `digest` instead of a finding.
    The first pass does not search for findings, because the standard scan already covers those layers.
    """
    null_finding = (None,) * 5
    null_payload = (None, None)

    def scan_buffer(data: bytes) -> Iterator[tuple]:
        walker = ContainerWalker(rules)
        emitted_digests = set()
        if depth > 0:
            data = zlib.decompress(data)
            yield from (
                ("", *hit, depth, None, *null_payload)
                for hit in search_text(data, rules)
            )
        for container in walker.walk(data, depth):
            if depth > 0:
                yield from (
                    finding + null_payload for finding in walker.own_findings(container)
                )
            if (
                hands_on
                and container.payload
                and container.outcome != KNOWN
                and not container.is_entered
            ):
                compressed = (
                    None
                    if container.digest in emitted_digests
                    else zlib.compress(container.payload, 1)
                )
                yield container.inner_prefix, *null_finding, container.digest, compressed
                emitted_digests.add(container.digest)

    return flat_map(
        buffers,
        ["source"],
        ["payload"],
        scan_buffer,
        f"{FINDING_FIELDS}, digest string, payload binary",
    )
