"""A brute-force reference scanner that shares no code with the library.

It loads each input fully into memory, applies the full email address regex, and feeds zlib one byte at a time.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import namedtuple
from functools import cache, lru_cache

from tests.helpers import group_rows, table_rows

ADDRESS = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}"
STOP_HASH = "8da7a0b0144fc58332b03e90aaf7ba25"
MAX_PAYLOAD_BYTES = 64 * 1024 * 1024

Finding = namedtuple("Finding", "path prefix offset kind artifact depth size")
Buffer = namedtuple("Buffer", "prefix depth base data")


def addresses(data: bytes) -> list[tuple[int, str]]:
    return [
        (match.start(), match[0].decode())
        for match in re.finditer(ADDRESS.encode(), data)
    ]


def find_signatures(data: bytes) -> list[tuple[int, str]]:
    matches = re.finditer(b"\x1f\x8b\x08|PK\x03\x04", data)
    return [
        (match.start(), "zip" if match[0].startswith(b"PK") else "gzip")
        for match in matches
    ]


@lru_cache(maxsize=4096)
def unpack(
    data: bytes, offset: int, kind: str, limit: int = MAX_PAYLOAD_BYTES
) -> tuple[str, bytes]:
    stream = data[offset:]

    def read_uint16(position: int) -> int:
        return int.from_bytes(stream[position : position + 2], "little")

    if kind == "zip":
        start = 30 + read_uint16(26) + read_uint16(28)
        if len(stream) >= start and (read_uint16(6) & 1 or read_uint16(8) != 8):
            return (
                "ok"
                if read_uint16(8) == 0 and not read_uint16(6) & 1
                else "unsupported"
            ), b""
    else:
        flags = read_uint16(3) % 256
        if flags >= 32:
            return "corrupt", b""
        start = 12 + read_uint16(10) if flags & 4 else 10
        for flag in (8, 16):
            if flags & flag:
                start = stream.find(0, start) + 1 or len(stream) + 1
        start += flags & 2
    decompressor = zlib.decompressobj(-15)
    payload = bytearray()
    for position in range(start, len(stream)):
        try:
            payload += decompressor.decompress(stream[position : position + 1])
        except zlib.error:
            return "corrupt", bytes(payload)
        if len(payload) > limit:
            return "too_large", bytes(payload[:limit])
        if decompressor.eof:
            return "ok", bytes(payload)
    return "truncated", bytes(payload)


def outcome(data: bytes, offset: int, kind: str) -> tuple[str, str | None, bytes]:
    status, payload = unpack(data, offset, kind)
    md5 = hashlib.md5(payload).hexdigest() if status == "ok" else None
    return (
        "empty" if md5 and not payload else "known" if md5 == STOP_HASH else status,
        md5,
        payload,
    )


def format_location(prefix: str, offset: int) -> str:
    return f"{prefix}-{offset}" if prefix else str(offset)


def extract_buffers(
    data: bytes, base: int = 0, scanners=("email", "gzip", "zip"), max_depth: int = 8
) -> list[Buffer]:
    buffers = [Buffer("", 0, base, data)]
    for buffer in buffers:
        for offset, kind in find_signatures(buffer.data):
            status, _, payload = outcome(buffer.data, offset, kind)
            if kind in scanners and buffer.depth < max_depth and status != "known":
                prefix = f"{format_location(buffer.prefix, buffer.base + offset)}-{kind.upper()}"
                buffers.append(Buffer(prefix, buffer.depth + 1, 0, payload))
    return buffers


def scan(
    path: str,
    data: bytes,
    base: int = 0,
    scanners=("email", "gzip", "zip"),
    max_depth: int = 8,
) -> list[Finding]:
    findings = []
    for prefix, depth, start, content in extract_buffers(
        data, base, scanners, max_depth
    ):
        for offset, address in addresses(content):
            findings.append(
                Finding(path, prefix, start + offset, "email", address, depth, None)
            )
        for offset, kind in find_signatures(content):
            status, md5, payload = outcome(content, offset, kind)
            if status not in ("empty", "known"):
                findings.append(
                    Finding(
                        path,
                        prefix,
                        start + offset,
                        kind,
                        md5 or status,
                        depth,
                        md5 and len(payload),
                    )
                )
    return [finding for finding in findings if finding.kind in scanners]


def is_inside(finding: Finding, container: Finding) -> bool:
    child_prefix = f"{format_location(container.prefix, container.offset)}-{container.kind.upper()}-"
    return finding.path == container.path and f"{finding.prefix}-".startswith(
        child_prefix
    )


def format_report_line(finding: Finding) -> str:
    path = finding.path.translate({92: r"\\", 9: r"\t", 10: r"\n"})
    return "\t".join(
        [
            path,
            format_location(finding.prefix, finding.offset),
            finding.kind,
            finding.artifact,
        ]
    )


def get_range_contents(reads) -> dict[tuple[str, int], bytes | None]:
    contents = {}
    for key, attempts in sorted(
        group_rows(reads, lambda read: tuple(read[:2])).items()
    ):
        complete_reads = [
            (read_at, data)
            for _, _, length, data, _, read_at in attempts
            if len(data or b"") == length
        ]
        contents[key] = max(complete_reads)[1] if complete_reads else None
    return contents


def merge_contiguous_ranges(reads) -> list[tuple[str, int, bytes]]:
    merged = []
    for (path, start), content in get_range_contents(reads).items():
        if (
            content
            and merged
            and (merged[-1][0], merged[-1][1] + len(merged[-1][2])) == (path, start)
        ):
            merged[-1][2].extend(content)
        elif content:
            merged.append((path, start, bytearray(content)))
    return [(path, start, bytes(data)) for path, start, data in merged]


def find_unreadable_ranges(reads) -> list[Finding]:
    failed_ranges = [
        key for key, content in get_range_contents(reads).items() if content is None
    ]
    return [
        Finding(path, "", start, "error", "unreadable", 0, None)
        for path, start in failed_ranges
    ]


def scan_reads(reads) -> list[Finding]:
    return [
        row
        for path, start, data in merge_contiguous_ranges(reads)
        for row in scan(path, data, start)
    ] + find_unreadable_ranges(reads)


def read_file_contents(tables: str) -> dict[str, bytes]:
    return {
        file.path: file.content
        for file in table_rows(tables, "evidence_files")
        if file.content is not None
    }


@cache
def file_findings(tables: str) -> list[Finding]:
    return [
        finding
        for path, data in read_file_contents(tables).items()
        for finding in scan(path, data)
    ]


@cache
def image_findings(tables: str) -> list[Finding]:
    return scan_reads(table_rows(tables, "image_ranges"))


@cache
def range_findings(tables: str) -> dict[tuple[str, int], list[Finding]]:
    contents = get_range_contents(table_rows(tables, "image_ranges"))
    return {
        (path, start): scan(path, data, start)
        for (path, start), data in contents.items()
        if data
    }


@cache
def terms(tables: str, kind: str) -> list[tuple[int, str]]:
    raw_terms = [
        (row.term_id, row.term or "")
        for row in table_rows(tables, "watch_terms")
        if row.term_kind == kind
    ]
    return [
        (term_id, term.strip(" ").encode().lower().decode())
        for term_id, term in raw_terms
        if term.strip(" ")
    ]


def match_watchlist(tables: str, findings: list[Finding]) -> list[tuple[int, Finding]]:
    hits = []
    for row in (row for row in findings if row.kind == "email"):
        address = row.artifact.lower()
        hits += [
            (term_id, row)
            for term_id, term in terms(tables, "address")
            if term == address
        ]
        domain = "." + address.split("@")[1]
        hits += [
            (term_id, row)
            for term_id, term in terms(tables, "domain")
            if domain.endswith(f".{term}")
        ]
    return hits


def compute_alerts(tables: str) -> list[tuple]:
    hits = [
        (term_id, read.path, read.read_at, finding[1:3])
        for read in table_rows(tables, "image_ranges")
        if len(read.content or b"") == read.range_length
        for term_id, finding in match_watchlist(
            tables, scan(read.path, read.content, read.range_start)
        )
    ]
    return [
        (*min(rows)[:3], len({row[3] for row in rows}))
        for rows in group_rows(hits, lambda hit: hit[:2]).values()
    ]
