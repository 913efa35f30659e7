"""Recover addresses from damaged compressed data that the regular scan cannot decode.

Decompression stops at the first corruption, or never starts if the header is missing, even when the remaining
data is intact. Dynamic and stored blocks are detected by their block headers, and fixed blocks by the text they
decode to. Blocks of any type are also detected after a flush marker or a gzip header with invalid flags.
Back-references into the lost data cannot be resolved and decode to unknown bytes.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from sectorsift.functions import columns as C
from sectorsift.functions.addresses import find_addresses
from sectorsift.functions.containers import (
    SIGNATURES,
    TRUNCATED,
    Cursor,
    iter_chunks,
    find_signatures,
    unpack,
)
from sectorsift.functions.descent import (
    DEFAULT_RULES,
    Finding,
    BufferExhaustedError,
    ScanRules,
    ScanWindow,
    search_layers,
)
from sectorsift.functions.recovery import (
    UNKNOWN,
    dynamic_block_starts,
    fixed_code_text,
    inflate_from_bit,
    stored_block_starts,
)
from sectorsift.operators.images import SPAN, search_tiles, with_decoded_until
from sectorsift.operators.tiles import Tiling

# Random data occasionally decodes to a few characters, but not to an address within a text run this long.
MIN_TEXT_BYTES = 20

_GZIP_HEADER_BYTES = 10
# Matches a flush marker or a gzip header with reserved flags; a block of any type may start at the next byte.
# The marker is matched from its end with a lookbehind, so zero-filled regions are skipped quickly.
_BEFORE_BLOCK = re.compile(
    rb"\xff\xff(?<=\x00\x00\xff\xff)|\x1f\x8b\x08[\x20-\xff].{6}", re.DOTALL
)
_TEXT = re.compile(rb"[\t\n\r\x20-\x7e]{%d}" % MIN_TEXT_BYTES)


def salvage_damaged_streams(
    reads: DataFrame, tiling: Tiling = Tiling(), rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Recover addresses from deflate data that is not reachable from any container header.

    `stream_offset` is the image offset where decoding resumed, and prefixes start with
    `<stream_offset>-DEFLATE`. `stream_end` is the final status: `ok`, `truncated`, `corrupt` or `too_large`.
    `is_whole` is false if the address is adjacent to unknown bytes and may be truncated. `is_sure` is false for
    possible false positives, which have neither a dynamic block header nor enough surrounding text.
    """
    tiling = replace(tiling, edge=None)
    findings = search_tiles(
        reads,
        partial(_salvage_view, rules=rules),
        partial(_salvage_long_stream, rules=rules),
        tiling,
    )
    return (
        with_decoded_until(findings, tiling)
        .filter("artifact_class LIKE 'email %'")
        .withColumn("stream_offset", C.outermost_offset())
        .filter("stream_offset >= decoded_until")
        .selectExpr(
            *(
                "path",
                "stream_offset",
                "recursion_prefix",
                "byte_offset",
                "artifact AS address",
            ),
            "boolean(split_part(artifact_class, ' ', 2)) AS is_whole",
            "boolean(split_part(artifact_class, ' ', 3)) AS is_sure",
            "split_part(artifact_class, ' ', 4) AS stream_end",
        )
    )


def _salvage_view(view: ScanWindow, rules: ScanRules) -> Iterator[Finding]:
    """Scan the window in offset order, skipping bytes already consumed by an earlier stream."""
    base, data, position, end, is_cut = view
    for stop, container_kind in [
        *sorted(find_signatures(data, SIGNATURES, position, end)),
        (end, None),
    ]:
        for offset, kind in chain(
            _find_candidate_blocks(data, position, stop), [(stop, container_kind)]
        ):
            if not position <= offset < end:
                continue
            status, output, n_consumed = _decode(kind, iter_chunks(data, offset), rules)
            findings = list(
                _extract_recovered_findings(
                    kind, base + offset, status, output, n_consumed, rules
                )
            )
            yield from (
                [("", base + offset, kind, None, 0, None)]
                if is_cut and status == TRUNCATED
                else findings
            )
            if findings:
                position = offset + n_consumed


def _find_candidate_blocks(
    data: bytes, start: int, end: int
) -> Iterator[tuple[int, str]]:
    """Yield offsets where decoding could resume, each with its detection method and bit offset, e.g. `dynamic 3`."""
    markers = _BEFORE_BLOCK.finditer(data, max(start - _GZIP_HEADER_BYTES, 0), end - 1)
    return heapq.merge(
        (
            (marker.end(), "flushed 0" if len(marker.group()) == 2 else "headed 0")
            for marker in markers
        ),
        (
            (offset, f"dynamic {bit}")
            for offset, bit in dynamic_block_starts(data, start, end)
        ),
        ((offset, f"fixed {bit}") for offset, bit in fixed_code_text(data, start, end)),
        ((offset, "stored 0") for offset in stored_block_starts(data, start, end)),
        key=lambda candidate: (candidate[0], not _is_high_confidence(candidate[1])),
    )


def _salvage_long_stream(
    kind: str, offset: int, chunks: Iterable[bytes], rules: ScanRules
) -> Iterator[Finding]:
    try:
        yield from _extract_recovered_findings(
            kind, offset, *_decode(kind, chunks, rules), rules
        )
    except BufferExhaustedError:
        yield "", offset, kind, None, 0, None


def _decode(
    kind: str, chunks: Iterable[bytes], rules: ScanRules
) -> tuple[str, bytes, int]:
    """Return the decode status, the output not covered by the regular scan, and the number of bytes consumed."""
    cursor = Cursor(chunks)
    if kind in SIGNATURES:
        return unpack(kind, cursor, rules.max_payload_bytes)[0], b"", cursor.position
    # A stored block is uncompressed, so the regular scan covers it. It is only needed for later back-references.
    is_stored = kind.startswith(("stored", "flushed")) and cursor.peek(1)[0] & 6 == 0
    stored_length = int.from_bytes(cursor.peek(3)[1:], "little") if is_stored else 0
    bit = int(kind[-1])
    limit = rules.max_payload_bytes
    status, output, n_consumed = inflate_from_bit(
        iter(cursor.read, b""), bit, kind.startswith("fixed"), limit
    )
    return status, bytes(stored_length) + output[stored_length:], n_consumed


def _is_high_confidence(kind: str) -> bool:
    return kind in SIGNATURES or kind.startswith("dynamic")


def _extract_recovered_findings(
    kind: str,
    offset: int,
    status: str,
    output: bytes,
    n_consumed: int,
    rules: ScanRules,
) -> Iterator[Finding]:
    """Yield the addresses in a stream's output, then its span unless the stream may be a false positive."""

    def search(buffer: bytes) -> Iterator[tuple]:
        for start, address in find_addresses(buffer):
            end = start + len(address)
            is_whole = UNKNOWN not in buffer[max(start - 1, 0) : end + 1]
            text_match = _TEXT.search(
                buffer, max(min(end - MIN_TEXT_BYTES, start), 0), start + MIN_TEXT_BYTES
            )
            yield start, f"email {is_whole} {_is_high_confidence(kind) or bool(text_match)} {status}", address

    is_stream = _is_high_confidence(kind)
    for prefix, *hit in search_layers(output, rules, search):
        is_stream = True
        yield f"{offset}-DEFLATE-{prefix}".removesuffix("-"), *hit, 0, None
    if is_stream:
        yield "", offset, SPAN, "", 0, n_consumed
