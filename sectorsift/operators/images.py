"""Scan disk images stored as byte ranges, reporting each finding in full and exactly once across range boundaries.

The interior of a range is scanned map-side. Only its two edges and its findings are shuffled by tile, where the
edges are merged with those of adjacent ranges and rows from superseded reads are dropped. Ranges of a few KiB are
shuffled whole. A stream that extends past the available bytes is retried: a join fetches only the bytes up to its
estimated end and streams them in order through one task. The read length grows geometrically on further retries,
so the cost scales with the length of the stream rather than the image. Findings never span a gap between ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    unix_micros,
)

from sectorsift.common.arrow import flat_map, map_partitions
from sectorsift.common.joins import Lookup, lookup_join
from sectorsift.common.scratch import spill_measured
from sectorsift.functions.addresses import MIN_MARGIN_BYTES
from sectorsift.functions.columns import FINDING_COLUMNS
from sectorsift.functions.descent import (
    DEFAULT_RULES,
    FINDING_FIELDS,
    Finding,
    BufferExhaustedError,
    ScanRules,
    ScanWindow,
    finish,
    scan_view,
)
from sectorsift.operators.scan import SCANNED, make_error_finding, make_scanned_marker
from sectorsift.operators.tiles import (
    TILE_KEY,
    Pieces,
    Reads,
    Tiling,
    split_into_tiles,
    map_sorted_groups,
    get_tile_pieces,
    merge_adjacent_pieces,
)

TILE_SCAN_SCHEMA = f"path string, tile bigint, {FINDING_FIELDS}"

# Artifact class of bookkeeping rows recording that a tile's findings may depend on bytes beyond
# its margin: the `payload_size` bytes starting at `byte_offset`.
FOLLOWED = "followed"

# Artifact class used by searches other than the main scan to record a stream of `payload_size` compressed bytes.
SPAN = "span"

# Artifact class of temporary rows marking the first blank or text sector after data that looks compressed.
_PLAIN = "plain"
_SECTOR_BYTES = 512
# Each retry is a pass over the reads, so the read length grows faster while it is under two tiles.
_SHORT_REACH_GROWTH, _REACH_GROWTH = 32, 5
_CELLS_PER_TILE = 16

Finisher = Callable[[str, int, Iterable[bytes]], Iterable[Finding]]


def scan_images(
    reads: DataFrame, rules: ScanRules = DEFAULT_RULES, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return the findings for each image, plus an `error` row for each range without a complete read."""
    return drop_bookkeeping_rows(scan_tiles(reads, rules, tiling))


def drop_bookkeeping_rows(scan_results: DataFrame) -> DataFrame:
    """Remove the bookkeeping rows from the output of `scan_tiles`."""
    return scan_results.filter(
        f"artifact_class NOT IN ('{SCANNED}', '{FOLLOWED}')"
    ).select(*FINDING_COLUMNS)


def scan_tiles(
    reads: Reads,
    rules: ScanRules = DEFAULT_RULES,
    tiling: Tiling = Tiling(),
    only: Lookup | None = None,
) -> DataFrame:
    """Return findings and bookkeeping rows keyed by their owning tile, for all tiles or those in `only`."""
    return search_tiles(
        reads,
        partial(scan_view, rules=rules),
        partial(finish, rules=rules),
        tiling,
        only,
    )


def search_tiles(
    reads: Reads,
    search_fn: Callable[[ScanWindow], Iterable[Finding]],
    finish_fn: Finisher,
    tiling: Tiling,
    only: Lookup | None = None,
) -> DataFrame:
    """Apply `search_fn` (e.g. `scan_view`) to each tile, then `finish_fn` (e.g. `finish`) to unfinished findings."""
    if (
        tiling.size < 1
        or min(tiling.before, tiling.after, tiling.edge or tiling.after)
        < MIN_MARGIN_BYTES
    ):
        raise ValueError(
            f"tiles need a positive size and margins of at least {MIN_MARGIN_BYTES} bytes"
        )
    pieces = (
        split_into_tiles(reads, tiling)
        if only is None
        else get_tile_pieces(reads, only, tiling)
    )
    pass_rows = _scan_edges(
        _scan_interiors(pieces, search_fn, tiling), search_fn, tiling
    )
    result = None
    two_tile_bytes = 2 * (tiling.size + tiling.after)
    for n_retries in count():
        pass_rows, metrics = spill_measured(
            pass_rows, n_unfinished=count_if(isnull("artifact"))
        )
        result = pass_rows if result is None else result.union(pass_rows)
        if not metrics["n_unfinished"]:
            return result.filter(
                f"artifact IS NOT NULL AND artifact_class != '{_PLAIN}'"
            )
        unfinished = (
            _extend_read_lengths(pass_rows, 2 * tiling.after, two_tile_bytes)
            if n_retries
            else _estimate_read_lengths(pass_rows, two_tile_bytes)
        )
        pass_rows = _retry_unfinished(unfinished, reads, finish_fn, tiling)


def with_decoded_until(scan_results: DataFrame, tiling: Tiling) -> DataFrame:
    """Add `decoded_until`, the maximum end offset of spans that extend into the row's tile from earlier tiles.

    This cannot be derived from the tile's own data.
    """
    span_ends = (
        scan_results.filter(
            f"artifact_class = '{SPAN}' AND (byte_offset + payload_size) div {tiling.size} > tile"
        )
        .selectExpr(
            "path", "tile + 1 AS first", "byte_offset + payload_size AS span_end"
        )
        .withColumn(
            "tile", expr(f"explode(sequence(first, span_end div {tiling.size}))")
        )
        .groupBy(*TILE_KEY)
        .agg(F.max("span_end").alias("decoded_until"))
    )
    return lookup_join(scan_results, span_ends, TILE_KEY, "left").fillna(
        0, "decoded_until"
    )


def _scan_interiors(
    pieces: DataFrame,
    search_fn: Callable[[ScanWindow], Iterable[Finding]],
    tiling: Tiling,
) -> DataFrame:
    """Replace each long piece with its two edges and the findings in its interior.

    Edges are sliced in Spark SQL, so Python workers receive only the long pieces and return none of their bytes.
    """
    edge = tiling.edge or 0
    scan_start = f"greatest({edge}, tile * {tiling.size} - start)"
    scan_end = f"least(length(content) - {edge}, (tile + 1) * {tiling.size} - start)"
    is_long = (
        f"content IS NOT NULL AND {scan_end} - {scan_start} > {8 * edge}"
        if edge
        else "false"
    )

    def scan_interior(
        base: int, content: bytes, start: int, end: int
    ) -> Iterator[Finding]:
        return _search(ScanWindow(base, content, start, end, True), search_fn)

    # Carry the sort keys needed to deduplicate each range to a single copy of its latest complete read.
    failed = isnull("content").alias("failed")
    age = (-unix_micros("read_at")).alias("age")
    keep_cols = [
        *TILE_KEY,
        "start",
        failed,
        age,
        monotonically_increasing_id().alias("copy"),
    ]
    leading_edge = (
        f"if({is_long}, substr(content, 1, int({scan_start}) + {edge}), content)"
    )
    edge_rows = pieces.select(*keep_cols, expr("false AS is_inside"), "content")
    edge_rows = edge_rows.withColumn(
        "is_back", expr(f"explode(if({is_long}, array(false, true), array(false)))")
    )
    edges = edge_rows.selectExpr(
        "* EXCEPT (content, is_back)",
        f"if(is_back, start + {scan_end} - {edge}, start) AS piece_start",
        f"if(is_back, substr(content, int({scan_end}) - {edge} + 1), {leading_edge}) AS piece",
        *(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in map(str.split, FINDING_FIELDS.split(","))
        ),
    )
    if not edge:
        return edges
    keep_cols = [*keep_cols, expr("true AS is_inside")]
    arg_cols = ["start", "content", expr(scan_start), expr(scan_end)]
    interior_findings = flat_map(
        pieces.filter(is_long), keep_cols, arg_cols, scan_interior, FINDING_FIELDS
    )
    return edges.unionByName(interior_findings, allowMissingColumns=True)


def _scan_edges(
    edges_and_findings: DataFrame,
    search_fn: Callable[[ScanWindow], Iterable[Finding]],
    tiling: Tiling,
) -> DataFrame:
    def deduplicate_reads(range_rows: Iterator[tuple]) -> Iterator[tuple]:
        _, best_read_rows = next(groupby(range_rows, itemgetter(3, 4)))
        for _, edge_or_interior_rows in groupby(best_read_rows, itemgetter(6)):
            yield from next(groupby(edge_or_interior_rows, itemgetter(5)))[1]

    def scan_tile(tile: int, rows: Iterator[tuple]) -> Iterator[Finding]:
        pieces = []
        interior_starts = set()
        interior_ends = set()
        for _, range_rows in groupby(rows, itemgetter(2)):
            for row in deduplicate_reads(range_rows):
                start, content, *finding = row[7:]
                if content is not None:
                    pieces.append((start, content))
                    continue
                yield tuple(finding) if start is None else make_error_finding(start)
                if finding[2] == SCANNED:
                    interior_starts.add(finding[1] + tiling.edge)
                    interior_ends.add(finding[1] + finding[5] - tiling.edge)
        for view in merge_adjacent_pieces(tile, sorted(pieces), tiling):
            if view.base in interior_ends:
                view = view._replace(start=tiling.edge)
            if view.base + len(view.data) in interior_starts:
                view = view._replace(end=len(view.data) - tiling.edge, is_cut=True)
            if view.start < view.end:
                yield from _search(view, search_fn)

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, tile_rows in groupby(rows, itemgetter(0, 1)):
            yield from (key + finding for finding in scan_tile(key[1], tile_rows))

    sort_cols = *TILE_KEY, "start", "failed", "age", "is_inside", "copy"
    sorted_rows = edges_and_findings.repartition(*TILE_KEY).sortWithinPartitions(
        *sort_cols
    )
    return map_partitions(sorted_rows, scan_partition, TILE_SCAN_SCHEMA)


def _search(
    view: ScanWindow, search_fn: Callable[[ScanWindow], Iterable[Finding]]
) -> Iterator[Finding]:
    yield make_scanned_marker(view.base + view.start, view.end - view.start)
    yield from search_fn(view)
    for offset in range(view.start, view.end, _SECTOR_BYTES):
        if view.data[offset : offset + _SECTOR_BYTES].isascii():
            yield "", view.base + offset, _PLAIN, "", 0, None
            break


def _estimate_read_lengths(scan_results: DataFrame, max_length: int) -> DataFrame:
    """Return unfinished findings with a read length (`reach`) bounded by the next stream, blank or text sector.

    This keeps adjacent streams from fetching the same bytes. An underestimate only costs another retry.
    """
    is_unfinished = "artifact IS NULL"
    is_complete_stream = (
        "depth = 0 AND artifact_class IN ('zip', 'gzip') AND payload_size IS NOT NULL"
    )
    boundaries = scan_results.filter(
        f"{is_unfinished} OR {is_complete_stream} OR artifact_class = '{_PLAIN}'"
    ).selectExpr(
        *TILE_KEY,
        "byte_offset",
        "artifact_class",
        f"{is_unfinished} AS is_open",
        "explode(array(0, 1)) AS back",
    )
    lookahead_window = Window.partitionBy(
        "path", expr(f"byte_offset div {max_length} - back")
    ).orderBy("byte_offset")
    distance = (
        lead("byte_offset").over(lookahead_window) - col("byte_offset") + _SECTOR_BYTES
    )
    return boundaries.withColumn("reach", least(distance, lit(max_length))).filter(
        "is_open AND back = 0"
    )


def _extend_read_lengths(
    retry_results: DataFrame, min_length: int, fast_growth_limit: int
) -> DataFrame:
    """Return findings still unfinished after a retry, with `reach` scaled up from the previous read length."""
    fast_growth = f"least(greatest({_SHORT_REACH_GROWTH} * payload_size, {min_length}), {fast_growth_limit})"
    read_length = expr(
        f"if(payload_size < {fast_growth_limit}, {fast_growth}, {_REACH_GROWTH} * payload_size)"
    )
    return retry_results.filter("artifact IS NULL").withColumn("reach", read_length)


def _retry_unfinished(
    unfinished: DataFrame, reads: Reads, finish_fn: Finisher, tiling: Tiling
) -> DataFrame:
    """Try to complete each unfinished finding by reading `reach` bytes from its offset.

    A finding that remains unfinished stores that read length in `payload_size`. The join compares every finding
    in a cell with every piece in that cell, so cells are much smaller than tiles.
    """
    cells = Tiling(max(tiling.size // _CELLS_PER_TILE, tiling.after), before=0, after=0)
    group_key = "path", "owner", "byte_offset", "artifact_class", "reach"
    requests = unfinished.withColumnRenamed("tile", "owner").select(
        *group_key, cells.tiles_seeing("byte_offset", "reach")
    )
    pieces = get_tile_pieces(reads, Lookup(requests), cells, "inner")
    start = "greatest(start, byte_offset)"
    end = "least(start + length(content), byte_offset + reach)"
    slice_exprs = (
        f"{start} AS start",
        f"substr(content, int({start} - start) + 1, int({end} - {start})) AS content",
    )
    pieces = pieces.filter(f"content IS NOT NULL AND {start} < {end}").selectExpr(
        *group_key, "read_at", *slice_exprs
    )

    def retry_finding(
        path: str, tile: int, offset: int, kind: str, length: int, sorted_pieces: Pieces
    ) -> Iterator[tuple]:
        yield path, tile, "", offset, FOLLOWED, "", 0, length
        for finding in finish_fn(
            kind, offset, _iter_contiguous_bytes(sorted_pieces, offset, offset + length)
        ):
            yield path, tile, *finding[:5], length if finding[3] is None else finding[5]

    return map_sorted_groups(pieces, group_key, retry_finding, TILE_SCAN_SCHEMA)


def _iter_contiguous_bytes(
    pieces: Pieces, position: int, end_offset: int
) -> Iterator[bytes]:
    for start, content in pieces:
        if start > position:
            return
        yield content[position - start :]
        position = start + len(content)
    if position >= end_offset:
        raise BufferExhaustedError
