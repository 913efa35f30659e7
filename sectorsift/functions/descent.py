"""Scan a buffer for email addresses and containers, recursing into each container's payload.

The recursion runs within the task that holds the buffer. Payloads can be a thousand times larger than
their containers, so only findings, never payloads, are returned to Spark.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

from sectorsift.functions.addresses import (
    MIN_MARGIN_BYTES,
    find_addresses,
    find_addresses_in_range,
)
from sectorsift.functions.containers import (
    MAX_PAYLOAD_BYTES,
    OK,
    SIGNATURES,
    TRUNCATED,
    Cursor,
    iter_chunks,
    find_signatures,
    read_declared_checksum,
    unpack,
)

SCANNERS = ("email", "gzip", "zip")
MAX_DEPTH = 8
# Default stop list: MD5 hashes of known common, irrelevant payloads.
STOP_HASHES = frozenset({"8da7a0b0144fc58332b03e90aaf7ba25"})

EMPTY = "empty"
KNOWN = "known"

FINDING_FIELDS = (
    "recursion_prefix string, byte_offset bigint, artifact_class string, artifact string, "
    "depth int, payload_size bigint"
)
Finding = tuple[str, int, str, str | None, int, int | None]

_REMEMBERED_FINDINGS = 200_000
_REMEMBERED_BYTES = 4 * MAX_PAYLOAD_BYTES
_BYTES_PER_CONTAINER = 256


@dataclass(frozen=True)
class ScanRules:
    """Scan configuration: the enabled scanners and the depth and size limits.

    Container types not listed in `scanners` are neither reported nor recursed into. Containers at `max_depth`
    are reported but not recursed into. `find_keywords`, if given, maps bytes to (offset, keyword) pairs,
    which become findings of class `keyword`. CRC-32 checksums are verified only if `checks_sums` is set.
    """

    scanners: tuple[str, ...] = SCANNERS
    max_depth: int = MAX_DEPTH
    stop_hashes: frozenset[str] = STOP_HASHES
    max_payload_bytes: int = MAX_PAYLOAD_BYTES
    find_keywords: Callable[[bytes], Iterable[tuple[int, str]]] | None = None
    checks_sums: bool = False

    def __post_init__(self):
        if not self.scanners or not set(self.scanners) <= set(SCANNERS):
            raise ValueError(
                f"scanners must be one or more of {SCANNERS}, not {self.scanners!r}"
            )
        if self.max_depth < 0 or self.max_payload_bytes < 1:
            raise ValueError(
                "max_depth must not be negative and max_payload_bytes must be positive"
            )

    @property
    def container_kinds(self) -> list[str]:
        return [kind for kind in SIGNATURES if kind in self.scanners]


DEFAULT_RULES = ScanRules()
CONTAINERS_ONLY = ScanRules(scanners=("gzip", "zip"))


class Container(NamedTuple):
    """An unpacked container. `outcome` is its unpack status, or EMPTY or KNOWN if the scan filters it out."""

    prefix: str
    offset: int
    kind: str
    depth: int
    outcome: str
    digest: str
    payload: bytes
    fails_checksum: bool
    is_entered: bool

    @property
    def md5(self) -> str | None:
        """The payload's `digest`, or None if the payload was not fully decoded."""
        return self.digest if self.outcome in (OK, EMPTY, KNOWN) else None

    @property
    def inner_prefix(self) -> str:
        return f"{self.prefix}-{self.offset}-{self.kind.upper()}".removeprefix("-")


class ScanWindow(NamedTuple):
    """A window into a larger input, starting at offset `base`. The range to scan is `data[start:end]`."""

    base: int
    data: bytes
    start: int
    end: int
    is_cut: bool


class BufferExhaustedError(Exception):
    """Raised when a chunk source runs out of buffered data although the input may continue."""


class ContainerWalker:
    """Traverses nested containers, unpacking and searching each distinct payload once.

    A decompression bomb repeats the same few archives many times, in any order, at every level, so each
    payload's children and search hits are cached by digest. A full cache is cleared, which causes
    recomputation but never loses a finding.
    """

    def __init__(
        self,
        rules: ScanRules,
        search_fn: Callable[[bytes], Iterable[tuple]] | None = None,
    ):
        self._rules = rules
        self._search = search_fn or partial(search_text, rules=rules)
        self._children: dict[str, list[Container]] = {}
        self._payloads: dict[str, bytes] = {}
        self._hits: dict[str, list[tuple]] = {}
        self._n_bytes = self._n_hits = 0

    def walk(self, data: bytes, depth: int = 0) -> Iterator[Container]:
        """Yield all containers in a buffer in pre-order, starting at `depth` and including filtered ones."""
        for container in _iter_containers(data, self._rules, "", depth):
            yield from self._with_contents(container)

    def hits_in(self, container: Container) -> Iterable[tuple]:
        """Return the search hits directly in the payload; empty if the scan does not recurse into it."""
        if not container.is_entered:
            return ()
        if container.digest in self._hits:
            return self._hits[container.digest]
        hits = iter(self._search(container.payload))
        first_hits = list(islice(hits, _REMEMBERED_FINDINGS))
        self._n_hits += len(first_hits) + 1
        if self._n_hits > _REMEMBERED_FINDINGS:
            self._hits, self._n_hits = {}, 0
        else:
            self._hits[container.digest] = first_hits
        return chain(first_hits, hits)

    def own_findings(self, container: Container) -> Iterator[Finding]:
        """Yield the container's finding, unless filtered out, followed by the hits directly in its payload."""
        prefix, offset, kind, depth, outcome, *_ = container
        if outcome not in (EMPTY, KNOWN):
            yield prefix, offset, kind, container.md5 or outcome, depth, container.md5 and len(
                container.payload
            )
        inner_prefix = container.inner_prefix
        for hit in self.hits_in(container):
            yield inner_prefix, *hit, depth + 1, None

    def findings_from(self, container: Container) -> Iterator[Finding]:
        """Yield the findings of a container and all its descendants."""
        return chain.from_iterable(
            map(self.own_findings, self._with_contents(container))
        )

    def _with_contents(self, container: Container) -> Iterator[Container]:
        yield container
        if container.is_entered:
            for child in self._children_of(container):
                yield from self._with_contents(child)

    def _children_of(self, parent: Container) -> Iterator[Container]:
        prefix = parent.inner_prefix
        depth = parent.depth + 1
        if parent.digest in self._children:
            for child in self._children[parent.digest]:
                should_recurse = _should_recurse(
                    child.outcome, child.payload, depth, self._rules
                )
                yield child._replace(
                    prefix=prefix, depth=depth, is_entered=should_recurse
                )
            return
        cache, children = self._children, []
        for child in _iter_containers(parent.payload, self._rules, prefix, depth):
            self._make_room(0 if child.digest in self._payloads else len(child.payload))
            if cache is self._children:
                children.append(
                    child := child._replace(
                        payload=self._payloads.setdefault(child.digest, child.payload)
                    )
                )
            else:
                children.clear()
            yield child
        cache[parent.digest] = children
        self._make_room(0)

    def _make_room(self, n_bytes: int) -> None:
        self._n_bytes += n_bytes + _BYTES_PER_CONTAINER
        if self._n_bytes > _REMEMBERED_BYTES:
            self._children.clear()
            self._children, self._payloads, self._n_bytes = {}, {}, 0


def walk(data: bytes, rules: ScanRules) -> Iterator[Container]:
    """Yield all containers that a scan visits in pre-order, including filtered ones."""
    return ContainerWalker(rules).walk(data)


def search_layers(
    data: bytes, rules: ScanRules, search_fn: Callable[[bytes], Iterable[tuple]]
) -> Iterator[tuple]:
    """Apply `search_fn` to the buffer and every payload that a scan recurses into, yielding `(prefix, *hit)`."""
    yield from (("", *hit) for hit in search_fn(data))
    walker = ContainerWalker(rules, search_fn)
    for container in walker.walk(data):
        yield from ((container.inner_prefix, *hit) for hit in walker.hits_in(container))


def search_text(data: bytes, rules: ScanRules) -> Iterator[tuple[int, str, str]]:
    """Yield the offset, class and text of each email address and keyword in a buffer, without recursing."""
    if "email" in rules.scanners:
        yield from (
            (offset, "email", address) for offset, address in find_addresses(data)
        )
    if rules.find_keywords:
        yield from (
            (offset, "keyword", keyword)
            for offset, keyword in rules.find_keywords(data)
        )


def scan_bytes(data: bytes, rules: ScanRules, base: int = 0) -> Iterator[Finding]:
    """Yield the findings of a standalone buffer, adding `base` to top-level offsets."""
    return scan_view(ScanWindow(base, data, 0, len(data), False), rules)


def scan_view(view: ScanWindow, rules: ScanRules) -> Iterator[Finding]:
    """Yield the findings that start within the window's scan range.

    A container or a run of concatenated addresses that extends past a truncated window produces one
    incomplete finding with a null artifact, which `finish` completes.
    """
    (base, data, start, end, is_truncated), walker = view, ContainerWalker(rules)
    if "email" in rules.scanners:
        for offset, address in find_addresses_in_range(data, start, end, is_truncated):
            yield "", base + offset, "email", address, 0, None
    if rules.find_keywords:
        for offset, keyword in rules.find_keywords(data):
            if start <= offset < end:
                yield "", base + offset, "keyword", keyword, 0, None
    for offset, kind in find_signatures(data, rules.container_kinds, start, end):
        container = _open_container(
            kind, iter_chunks(data, offset), rules, "", base + offset, 0
        )
        if is_truncated and container.outcome == TRUNCATED:
            yield "", base + offset, kind, None, 0, None
        else:
            yield from walker.findings_from(container)


def finish(
    kind: str, offset: int, chunks: Iterable[bytes], rules: ScanRules
) -> Iterator[Finding]:
    """Resolve an incomplete finding by streaming the bytes from its offset, without loading them all at once."""
    try:
        if kind != "email":
            yield from ContainerWalker(rules).findings_from(
                _open_container(kind, chunks, rules, "", offset, 0)
            )
            return
        data = b""
        for chunk in chain(chunks, [b""]):
            data += chunk
            if chunk and len(data) < 2 * MIN_MARGIN_BYTES:
                continue
            for position, address in find_addresses_in_range(
                data, 0, 1, is_cut=bool(chunk)
            ):
                if address is None:
                    offset, data = offset + position, data[position:]
                    break
                yield "", offset + position, kind, address, 0, None
            else:
                return
    except BufferExhaustedError:
        yield "", offset, kind, None, 0, None


def _open_container(
    kind: str,
    chunks: Iterable[bytes],
    rules: ScanRules,
    prefix: str,
    offset: int,
    depth: int,
) -> Container:
    cursor = Cursor(chunks)
    header = cursor.peek(30) if rules.checks_sums else b""
    outcome, payload = unpack(kind, cursor, rules.max_payload_bytes)
    digest = hashlib.md5(payload, usedforsecurity=False).hexdigest()
    fails_checksum = bool(header and payload) and outcome == OK
    fails_checksum = fails_checksum and read_declared_checksum(
        header, cursor.peek(8)
    ) not in (None, zlib.crc32(payload))
    if outcome == OK and not payload:
        outcome = EMPTY
    elif outcome == OK and digest in rules.stop_hashes:
        outcome = KNOWN
    should_recurse = _should_recurse(outcome, payload, depth, rules)
    return Container(
        prefix,
        offset,
        kind,
        depth,
        outcome,
        digest,
        payload,
        fails_checksum,
        should_recurse,
    )


def _should_recurse(outcome: str, payload: bytes, depth: int, rules: ScanRules) -> bool:
    return bool(payload) and outcome != KNOWN and depth < rules.max_depth


def _iter_containers(
    data: bytes, rules: ScanRules, prefix: str, depth: int
) -> Iterator[Container]:
    for offset, kind in find_signatures(data, rules.container_kinds, 0, len(data)):
        yield _open_container(
            kind, iter_chunks(data, offset), rules, prefix, offset, depth
        )
