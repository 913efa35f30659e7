"""Extract the raw bytes of findings from whole files and their nested payloads."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, count, expr, struct, when

from sectorsift.common.arrow import flat_map
from sectorsift.common.joins import Lookup
from sectorsift.functions import columns as C
from sectorsift.functions.addresses import find_addresses
from sectorsift.functions.containers import SIGNATURES, Cursor, iter_chunks, unpack
from sectorsift.functions.descent import DEFAULT_RULES, ScanRules, search_layers
from sectorsift.operators.scan import with_content

CONTEXT_BYTES = 16
REQUESTS_PER_BATCH = 20_000

_ADDRESS_FIELDS = "recursion_prefix string, byte_offset bigint, address string"


def extract_email_context(
    files: DataFrame, width: int = CONTEXT_BYTES, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Return each address at any depth, with up to `width` bytes of hex-encoded context before and after it."""

    def search(buffer: bytes) -> Iterator[tuple]:
        for start, address in find_addresses(buffer):
            end = start + len(address)
            yield start, address, buffer[max(0, start - width) : start].hex(), buffer[
                end : end + width
            ].hex()

    return _search_files(
        files, rules, search, f"{_ADDRESS_FIELDS}, before_hex string, after_hex string"
    )


def extract_emails_utf16(
    files: DataFrame, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Return each address encoded as little-endian UTF-16, at an even or odd offset and at any depth."""

    def search(buffer: bytes) -> Iterator[tuple]:
        for alignment in {match.start() % 2 for match in re.finditer(b"@\0", buffer)}:
            code_units = np.frombuffer(
                buffer, "<u2", (len(buffer) - alignment) // 2, alignment
            )
            for index, address in find_addresses(
                np.minimum(code_units, 0xFF).astype(np.uint8).tobytes()
            ):
                yield alignment + 2 * index, address

    return _search_files(files, rules, search, _ADDRESS_FIELDS)


def _search_files(
    files: DataFrame, rules: ScanRules, search: Callable[[bytes], Iterator], fields: str
) -> DataFrame:
    return flat_map(
        with_content(files),
        ["path"],
        ["content"],
        lambda data: search_layers(data, rules, search),
        fields,
    )


def fetch_located_bytes(
    requests: DataFrame, files: DataFrame, bundle_size: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Fetch `n_bytes` at each requested location (`place`) in a file, unpacking any enclosing containers.

    The outcome is `ok`, `bad_request`, `no_file` or `no_container`. A file's requests are processed in
    batches of about `bundle_size`, so a hot file is neither replicated per request nor handled by a single task.
    """
    is_valid = (col("n_bytes") >= 0) & C.full_match(col("place"), C.LOCATION_PATTERN)
    valid_requests = requests.filter(is_valid)
    batch_counts = Lookup(
        valid_requests.groupBy("path").agg(
            ceil(count("*") / bundle_size).alias("n_bundles")
        )
    )
    batches = (
        batch_counts.join_to(valid_requests, ["path"])
        .groupBy("path", expr("pmod(xxhash64(request_id), n_bundles)").alias("bundle"))
        .agg(collect_list(struct("request_id", "place", "n_bytes")).alias("requests"))
    )
    replicated_files = batch_counts.join_to(
        files.filter("content IS NOT NULL"), ["path"]
    ).selectExpr("path", "content", "explode(sequence(0, n_bundles - 1)) AS bundle")
    results = flat_map(
        replicated_files.join(batches.hint("merge"), ["path", "bundle"]),
        [],
        ["content", "requests"],
        _process_requests,
        "request_id bigint, outcome string, excerpt binary",
    )
    fallback_outcome = (
        when(is_valid, "no_file").otherwise("bad_request").alias("unanswered")
    )
    return (
        requests.select("request_id", fallback_outcome)
        .join(results.hint("merge"), "request_id", "left")
        .selectExpr(
            "request_id",
            "coalesce(outcome, unanswered) AS outcome",
            "lower(hex(excerpt)) AS bytes_hex",
        )
    )


def _process_requests(content: bytes, requests: list[dict]) -> Iterator[tuple]:
    # Sort by location so that requests for the same container are adjacent and it is unpacked only once.
    open_segments, buffers = [], [content]
    for request in sorted(requests, key=lambda request: request["place"]):
        *segments, offset = re.split("(?<=ZIP)-", request["place"])
        for depth, segment in enumerate(segments):
            if open_segments[depth : depth + 1] != [segment]:
                open_segments[depth:], buffers[depth + 1 :] = [segment], [
                    _open_container(buffers[depth], segment)
                ]
        buffer = buffers[len(segments)]
        if buffer is None:
            yield request["request_id"], "no_container", None
        else:
            yield request["request_id"], "ok", buffer[
                int(offset) : int(offset) + request["n_bytes"]
            ]


def _open_container(buffer: bytes | None, segment: str) -> bytes | None:
    offset, kind = segment.lower().split("-")
    if buffer is None or not buffer.startswith(SIGNATURES[kind], int(offset)):
        return None
    return unpack(kind, Cursor(iter_chunks(buffer, int(offset))))[1]
