"""Builders for test input. All addresses, messages and damage here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib
from datetime import datetime, timedelta, timezone

GZIP_HEADER = bytes.fromhex("1f8b08000000000000ff")
MESSAGE = b"to: bob@example.org\n" + bytes(64)


def at(hours: float) -> datetime:
    return datetime(2025, 1, 10, tzinfo=timezone.utc) + timedelta(hours=hours)


def md5(data: bytes) -> str:
    return hashlib.md5(data).hexdigest()


def deflate(payload: bytes, level: int = 6, memory: int = 8) -> bytes:
    compressor = zlib.compressobj(level, wbits=-15, memLevel=memory)
    return compressor.compress(payload) + compressor.flush()


def make_gzip(
    payload: bytes, level: int = 6, flags: int = 0, fields: bytes = b"", memory: int = 8
) -> bytes:
    header = GZIP_HEADER[:3] + bytes([flags]) + GZIP_HEADER[4:] + fields
    return (
        header
        + deflate(payload, level, memory)
        + struct.pack("<II", zlib.crc32(payload), len(payload))
    )


def make_zip(
    payload: bytes, method: int = 8, flags: int = 0, extra: bytes = b""
) -> bytes:
    data = deflate(payload) if method == 8 else payload
    header_fields = zlib.crc32(payload), len(data), len(payload), 1, len(extra)
    return (
        struct.pack("<4sHHHIIIIHH", b"PK\x03\x04", 20, flags, method, 0, *header_fields)
        + b"m"
        + extra
        + data
    )


def make_nested_container(payload: bytes, n_layers: int) -> bytes:
    """Wrap `payload` in `n_layers` of gzip. Padding forces each layer to compress, which hides inner signatures."""
    for _ in range(n_layers):
        payload = make_gzip(payload + b" " * 256)
    return payload


def make_mailbox(n_messages: int, seed: int = 0) -> bytes:
    """Generate text that compresses poorly, with a distinct email address in each message."""
    rng = random.Random(seed)

    def rand_str(length: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))

    return "".join(
        f"<{rand_str(8)}@{rand_str(8)}.{rand_str(4)}> {rand_str(30)}\n"
        for _ in range(n_messages)
    ).encode()


def split_into_reads(
    path: str, data: bytes, sizes: list[int], start: int = 0
) -> list[tuple]:
    """Split `data` into contiguous, complete reads, cycling through `sizes` for their lengths."""
    reads, offset = [], 0
    while offset < len(data):
        content = data[offset : offset + sizes[len(reads) % len(sizes)]]
        reads.append(
            (
                path,
                start + offset,
                len(content),
                content,
                None,
                at(len(reads) % 7 * 0.4),
            )
        )
        offset += len(content)
    return reads


def make_archived_finding(
    path, offset, artifact, kind="email", prefix="", run_id=1, hours=0, size=None
) -> tuple:
    return path, run_id, at(hours), prefix, offset, kind, artifact, size
