"""Email address patterns, and functions to find addresses in a buffer or in one range of a larger input."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# An address is a leftmost, greedy, non-overlapping match of ADDRESS, with one byte per character.
LOCAL_PART = "[A-Za-z0-9._%+-]{1,64}"
DOMAIN = r"[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}"
ADDRESS = f"{LOCAL_PART}@{DOMAIN}"
LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAX_LOCAL_BYTES = 64
MAX_ADDRESS_BYTES = 343

# Bytes of context that `find_addresses_in_range` needs on each side of its range.
MIN_MARGIN_BYTES = 3 * MAX_ADDRESS_BYTES

_LOCAL_BYTES = LOCAL_CHARACTERS.encode()
_AT_DOMAIN = re.compile(f"@{DOMAIN}".encode())


def find_addresses(data: bytes, start: int = 0) -> Iterator[tuple[int, str]]:
    """Yield the offset and text of every address at or after `start`.

    The search finds each `@` and scans backward for the local part, so long runs of letters are skipped cheaply.
    """
    at_pos = data.find(b"@", start)
    while at_pos >= 0 and (domain_match := _AT_DOMAIN.search(data, at_pos)):
        at_pos, end = domain_match.span()
        address_start = _local_part_start(data, at_pos, start)
        if address_start < at_pos:
            yield address_start, data[address_start:end].decode()
            start = end
        at_pos = data.find(b"@", end)


def find_addresses_in_range(
    data: bytes, start: int, end: int, is_cut: bool
) -> Iterator[tuple[int, str | None]]:
    """Yield the addresses assigned to `data[start:end]` when a larger input is scanned in ranges.

    When addresses are concatenated, each match determines where the next begins. Both boundaries therefore
    advance to a position that no address can span, so adjacent ranges agree on the split.
    If the input continues past `data` (`is_cut`) and so does a run of concatenated addresses, the last item
    is `(resume_offset, None)`.
    """
    safe_end = _find_safe_boundary(data, end)
    max_reliable_offset = len(data) - MIN_MARGIN_BYTES if is_cut else len(data)
    for offset, address in find_addresses(data, _find_safe_boundary(data, start)):
        if offset >= safe_end:
            return
        if offset > max_reliable_offset:
            yield offset, None
            return
        yield offset, address


def _local_part_start(data: bytes, at_pos: int, min_start: int) -> int:
    if at_pos - min_start > MAX_LOCAL_BYTES:
        min_start = at_pos - MAX_LOCAL_BYTES
    return min_start + len(data[min_start:at_pos].rstrip(_LOCAL_BYTES))


def _find_safe_boundary(data: bytes, position: int) -> int:
    while 0 < position < len(data):
        matches = _AT_DOMAIN.finditer(
            data, max(0, position - MAX_ADDRESS_BYTES), position + MAX_ADDRESS_BYTES
        )
        match_ends = [
            match.end()
            for match in matches
            if _local_part_start(data, match.start(), 0) < position
        ]
        if not match_ends or match_ends[-1] <= position:
            break
        position = match_ends[-1]
    return position
