"""Extract the decompressed bytes (the "payload") of a zip or gzip stream (a "container") at any offset.

Spark has no inflate function, so this runs inside tasks using `zlib`. Checksums, trailers and
declared sizes are ignored because carved data is often damaged and partial output is still worth scanning.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress

SIGNATURES = {"gzip": b"\x1f\x8b\x08", "zip": b"PK\x03\x04"}
MAX_PAYLOAD_BYTES = 64 << 20

OK = "ok"
TRUNCATED = "truncated"
CORRUPT = "corrupt"
UNSUPPORTED = "unsupported"
TOO_LARGE = "too_large"
FAILURES = (TRUNCATED, CORRUPT, UNSUPPORTED, TOO_LARGE)

# Flag bits of the gzip header (RFC 1952).
_GZIP_CRC = 0x02
_GZIP_EXTRA = 0x04
_GZIP_NAME = 0x08
_GZIP_COMMENT = 0x10
_GZIP_RESERVED = 0xE0
# Zip local header fields (flags, method, name length, extra length) and the relevant flag and method values.
_ZIP_HEADER = "<6xHH16xHH"
_ZIP_ENCRYPTED = 0x01
_ZIP_STORED = 0
_ZIP_DEFLATED = 8
# Data descriptor flag: the entry's checksum and sizes follow its data, optionally preceded by a signature.
_ZIP_DESCRIBED_AFTER = 0x08
_ZIP_DESCRIPTOR = b"PK\x07\x08"


class Cursor:
    """Sequential reader over non-empty byte chunks. Raises EOFError when they are exhausted."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = b""
        self.position = 0

    def read(self) -> bytes:
        chunk, self._held = self._held or next(self._chunks, b""), b""
        if not chunk:
            raise EOFError
        self.position += len(chunk)
        return chunk

    def unread(self, data: bytes) -> None:
        self._held = data + self._held
        self.position -= len(data)

    def take(self, size: int) -> bytes:
        data = b""
        while len(data) < size:
            data += self.read()
        self.unread(data[size:])
        return data[:size]

    def peek(self, size: int) -> bytes:
        """Return up to `size` bytes without advancing the cursor."""
        data = b""
        with suppress(EOFError):
            while len(data) < size:
                data += self.read()
        self.unread(data)
        return data[:size]

    def skip_past_zero(self) -> None:
        terminator = b""
        while not terminator:
            _, terminator, rest = self.read().partition(b"\0")
        self.unread(rest)


def iter_chunks(data: bytes, offset: int) -> Iterator[bytes]:
    """Yield `data[offset:]` in chunks of increasing size, to limit copying for a short stream in a large buffer."""
    chunk_size = 2048
    while offset < len(data):
        yield data[offset : offset + chunk_size]
        offset += chunk_size
        chunk_size = min(4 * chunk_size, 1 << 19)


def find_signatures(
    data: bytes, kinds: Iterable[str], start: int, end: int
) -> Iterator[tuple[int, str]]:
    """Yield the offset and class of each signature of the given classes that begins in `data[start:end]`."""
    for kind in kinds:
        signature = SIGNATURES[kind]
        # Fast path: blank regions and text lack the signature's last byte, and a single-byte search is 50x faster.
        offset = data.find(signature, start) if signature[-1] in data else -1
        while 0 <= offset < end:
            yield offset, kind
            offset = data.find(signature, offset + 1)


def unpack(
    kind: str, cursor: Cursor, limit: int = MAX_PAYLOAD_BYTES
) -> tuple[str, bytes]:
    """Return the status and payload of the container at the cursor, including any partial payload on failure."""
    status = skip_header(kind, cursor)
    return (status, b"") if status else inflate(cursor, limit)


def skip_header(kind: str, cursor: Cursor) -> str | None:
    """Advance to the deflate data, or return the container's status if the header alone determines it."""
    try:
        return _skip_gzip_header(cursor) if kind == "gzip" else _skip_zip_header(cursor)
    except EOFError:
        return TRUNCATED


def inflate(cursor: Cursor, limit: int, history: bytes = b"") -> tuple[str, bytes]:
    """Decompress raw deflate data. `history` is a preset dictionary representing output before the cursor."""
    decoder = zlib.decompressobj(-zlib.MAX_WBITS, zdict=history)
    parts, remaining_bytes, status = [], limit, None
    while status is None:
        decoder_snapshot = decoder.copy()
        try:
            chunk = cursor.read()
            part = decoder.decompress(chunk, remaining_bytes + 1)
        except EOFError:
            part, status = b"", TRUNCATED
        except zlib.error:
            part, status = _decode_until_error(decoder_snapshot, chunk), CORRUPT
        if len(part) > remaining_bytes:
            part, status = part[:remaining_bytes], TOO_LARGE
        elif decoder.eof:
            status = OK
        parts.append(part)
        remaining_bytes -= len(part)
    cursor.unread(decoder.unused_data or decoder.unconsumed_tail)
    return status, b"".join(parts)


def read_declared_checksum(header: bytes, trailer: bytes) -> int | None:
    """Return the CRC-32 declared in the container's header or trailer, or None if the field is truncated."""
    return _read_declared_field(header, trailer, 0)


def read_declared_size(header: bytes, trailer: bytes) -> int | None:
    """Return the declared payload size modulo 2^32, or None if the field is truncated."""
    return _read_declared_field(
        header, trailer, 8 if header.startswith(SIGNATURES["zip"]) else 4
    )


def read_declared_compressed_size(header: bytes) -> int | None:
    """Return the declared size of the deflate data, which only some zip entry headers provide."""
    return _read_declared_field(header, b"", 4)


def _read_declared_field(header: bytes, trailer: bytes, offset: int) -> int | None:
    if header.startswith(SIGNATURES["zip"]):
        trailer = (
            trailer.removeprefix(_ZIP_DESCRIPTOR)
            if header[6] & _ZIP_DESCRIBED_AFTER
            else header[14:26]
        )
    return (
        int.from_bytes(trailer[offset : offset + 4], "little")
        if len(trailer) >= offset + 4
        else None
    )


def _decode_until_error(decoder, chunk: bytes) -> bytes:
    # `decompress` discards its output when it raises, whereas `flush` stops at bad data and returns partial output.
    with suppress(zlib.error):
        decoder_copy = decoder.copy()
        return decoder_copy.decompress(chunk, 1) + decoder_copy.flush()
    decoded = b""
    with suppress(zlib.error):
        for index in range(len(chunk)):
            decoded += decoder.decompress(chunk[index : index + 1])
    return decoded


def _skip_gzip_header(cursor: Cursor) -> str | None:
    flags = cursor.take(4)[3]
    if flags & _GZIP_RESERVED:
        return CORRUPT
    cursor.take(6)
    if flags & _GZIP_EXTRA:
        cursor.take(int.from_bytes(cursor.take(2), "little"))
    if flags & _GZIP_NAME:
        cursor.skip_past_zero()
    if flags & _GZIP_COMMENT:
        cursor.skip_past_zero()
    if flags & _GZIP_CRC:
        cursor.take(2)
    return None


def _skip_zip_header(cursor: Cursor) -> str | None:
    flags, method, name_length, extra_length = struct.unpack(
        _ZIP_HEADER, cursor.take(30)
    )
    cursor.take(name_length + extra_length)
    if flags & _ZIP_ENCRYPTED or method not in (_ZIP_STORED, _ZIP_DEFLATED):
        return UNSUPPORTED
    # Treat a stored (uncompressed) entry as empty, since scanning the enclosing bytes already covers its content.
    return OK if method == _ZIP_STORED else None
