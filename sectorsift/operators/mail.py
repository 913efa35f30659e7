"""Extract sender-recipient traffic from the mail headers found in disk images and their containers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    min_by,
    split,
)

from sectorsift.functions.addresses import find_addresses
from sectorsift.functions.descent import (
    CONTAINERS_ONLY,
    Finding,
    BufferExhaustedError,
    ScanWindow,
    finish,
    scan_view,
)
from sectorsift.operators.images import search_tiles
from sectorsift.operators.tiles import Tiling

# Matches a `From:` line and the header fields and folded lines after it, within RFC 5322 length limits.
_HEADER = re.compile(
    rb"(?i)from:[^\r\n]{0,998}\r?\n(?:(?:[a-z-]{1,76}:|[ \t])[^\r\n]{0,998}\r?\n)*"
)
_MAX_LINE_BYTES = 76 + 1 + 998 + 2
_FIELD_END = re.compile(rb"\n(?![ \t])")
_RECIPIENT_FIELDS = (b"to:", b"cc:", b"bcc:")


def aggregate_mail_traffic(reads: DataFrame, tiling: Tiling = Tiling()) -> DataFrame:
    """Compute `n_messages` and `n_images` per `sender` and `recipient`, excluding self-addressed pairs.

    `n_returned` is the number of messages sent in the opposite direction.
    """
    scan_results = search_tiles(reads, _search_view, _complete_finding, tiling)
    # A search starting mid-header may match a later line as a new header. Deduplicate on the shared end offset.
    headers = scan_results.filter("artifact_class = 'keyword'").withColumn(
        "fields", split("artifact", " ")
    )
    headers = headers.groupBy(
        "path", "recursion_prefix", expr("byte_offset + bigint(fields[0])")
    )
    headers = headers.agg(min_by("fields", "byte_offset").alias("fields")).filter(
        "size(fields) > 2"
    )
    pairs = headers.selectExpr(
        "path",
        "fields[1] AS sender",
        "explode(slice(fields, 3, size(fields))) AS recipient",
    )
    totals = pairs.groupBy("sender", "recipient").agg(
        count("*").alias("n_messages"), count_distinct("path").alias("n_images")
    )
    pair_window = Window.partitionBy(
        least("sender", "recipient"), greatest("sender", "recipient")
    )
    return totals.withColumn(
        "n_returned", F.sum("n_messages").over(pair_window) - col("n_messages")
    )


def _serialize_header(header: re.Match) -> str:
    """Serialize a header as its length, sender and recipients (excluding the sender), separated by spaces."""
    from_field, *other_fields = _FIELD_END.split(header.group().lower())
    sender = [address for _, address in find_addresses(from_field)][:1]
    recipient_fields = (
        field
        for field in other_fields
        if sender and field.startswith(_RECIPIENT_FIELDS)
    )
    recipients = {
        address for field in recipient_fields for _, address in find_addresses(field)
    }
    return " ".join(
        [str(len(header.group())), *sender, *sorted(recipients.difference(sender))]
    )


def _find_headers(payload: bytes) -> Iterator[tuple[int, str]]:
    return (
        (header.start(), _serialize_header(header))
        for header in _HEADER.finditer(payload)
    )


_RULES = replace(CONTAINERS_ONLY, find_keywords=_find_headers)


def _search_view(view: ScanWindow) -> Iterator[Finding]:
    safe_end = view.base + len(view.data) - _MAX_LINE_BYTES
    for prefix, offset, kind, artifact, *rest in scan_view(view, _RULES):
        maybe_truncated = (
            view.is_cut
            and kind == "keyword"
            and not prefix
            and offset + int(artifact.split()[0]) > safe_end
        )
        yield prefix, offset, kind, None if maybe_truncated else artifact, *rest


def _complete_finding(
    kind: str, offset: int, chunks: Iterable[bytes]
) -> Iterator[Finding]:
    if kind != "keyword":
        yield from finish(kind, offset, chunks, _RULES)
        return
    buffer, checked_bytes = bytearray(), 0
    try:
        for chunk in chunks:
            buffer += chunk
            if len(buffer) > 2 * max(checked_bytes, _MAX_LINE_BYTES):
                if (
                    _HEADER.match(buffer).end()
                    <= (checked_bytes := len(buffer)) - _MAX_LINE_BYTES
                ):
                    break
        yield "", offset, kind, _serialize_header(_HEADER.match(bytes(buffer))), 0, None
    except BufferExhaustedError:
        yield "", offset, kind, None, 0, None
