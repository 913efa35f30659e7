"""Repartition disk image ranges into fixed-size tiles, so an image of any size is processed as many small tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnull, when

from sectorsift.common.arrow import map_partitions
from sectorsift.common.joins import Lookup
from sectorsift.functions.descent import ScanWindow
from sectorsift.operators.reads import is_complete, deduplicate_skewed_ranges

TILE_KEY = ("path", "tile")

Pieces = Iterable[tuple[int, bytes | None]]


@dataclass(frozen=True)
class Tiling:
    """Tile layout: tile n owns `size` bytes starting at `n * size`, with `before` and `after` bytes of overlap.

    A search needs `edge` bytes of context, so a range can be scanned without a shuffle except for that many bytes
    at each end. If `edge` is None, entire ranges are shuffled to their tiles.
    """

    size: int = 8 << 20
    before: int = 2048
    after: int = 64 << 10
    edge: int | None = 1280

    def tiles_seeing(self, start_sql: str, length_sql: str) -> Column:
        """Explode a byte range, given as SQL expressions, into one row per overlapping tile (margins included)."""
        first_tile = f"greatest({start_sql} - {self.after}, 0) div {self.size}"
        last_tile = f"({start_sql} + {length_sql} - 1 + {self.before}) div {self.size}"
        return expr(f"explode(sequence({first_tile}, {last_tile}))").alias("tile")


# A DataFrame of reads, or a function that returns at least the reads overlapping the given tiles.
Reads = DataFrame | Callable[[Lookup, Tiling], DataFrame]


def get_tile_pieces(
    reads: Reads, tiles: Lookup, tiling: Tiling, how: str = "left_semi"
) -> DataFrame:
    """Return the pieces of the requested tiles, joined with the rows of `tiles`."""
    pruned_reads = (
        reads(tiles, tiling) if callable(reads) else _prune_files(reads, tiles, tiling)
    )
    return tiles.join_to(split_into_tiles(pruned_reads, tiling), TILE_KEY, how)


def split_into_tiles(reads: DataFrame, tiling: Tiling) -> DataFrame:
    """Split each read into one piece per overlapping tile; `content` begins at `start` and is null for failed reads."""
    tiled_reads = (
        deduplicate_skewed_ranges(reads)
        .select(
            "path",
            "range_start",
            "range_length",
            "read_at",
            when(is_complete(), col("content")).alias("content"),
            tiling.tiles_seeing(
                "range_start", "if(length(content) = range_length, range_length, 1)"
            ),
        )
        .filter(f"content IS NOT NULL OR tile = range_start div {tiling.size}")
    )
    start = f"greatest(range_start, tile * {tiling.size} - {tiling.before})"
    end = f"least(range_start + range_length, tile * {tiling.size} + {tiling.size + tiling.after})"
    piece = f"substring(content, int({start} - range_start) + 1, int({end} - {start}))"
    return tiled_reads.selectExpr(
        *TILE_KEY, f"{start} AS start", "read_at", f"{piece} AS content"
    )


def map_sorted_groups(
    pieces: DataFrame,
    key_cols: tuple[str, ...],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func(*key, pieces)` per group with sorted (start, content) pairs, preferring the latest successful read."""
    n_keys = len(key_cols)

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group in groupby(rows, itemgetter(slice(n_keys))):
            deduplicated = (
                next(attempts)[n_keys:]
                for _, attempts in groupby(group, itemgetter(n_keys))
            )
            yield from func(*group_key, deduplicated)

    sorted_pieces = pieces.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "start", isnull("content"), desc("read_at")
    )
    return map_partitions(
        sorted_pieces.select(*key_cols, "start", "content"), process_partition, schema
    )


def merge_adjacent_pieces(
    tile: int, pieces: Pieces, tiling: Tiling
) -> Iterator[ScanWindow]:
    """Concatenate adjacent pieces, yielding one scan window per contiguous segment that overlaps the tile."""
    tile_start = tile * tiling.size
    tile_end = (tile + 1) * tiling.size
    segments, position = [], None
    for start, content in pieces:
        if content is not None:
            if start != position:
                segments.append((start, []))
            segments[-1][1].append(content)
            position = start + len(content)
    for base, contents in segments:
        data = b"".join(contents)
        start = max(tile_start - base, 0)
        end = min(tile_end - base, len(data))
        if start < end:
            yield ScanWindow(
                base,
                data,
                start,
                end,
                is_cut=base + len(data) == tile_end + tiling.after,
            )


def _prune_files(reads: DataFrame, tiles: Lookup, tiling: Tiling) -> DataFrame:
    """Use the key columns to skip files that contain none of the tiles, if `reads` is a direct file scan."""
    if len(reads.inputFiles()) < 2:
        return reads
    try:
        file_path = reads.metadataColumn("_metadata").file_path
    except AnalysisException:
        return reads
    tile_files = reads.select(
        "path",
        tiling.tiles_seeing("range_start", "range_length"),
        file_path.alias("file"),
    )
    # Safe to collect: the result is no larger than the file listing Spark already holds for the table.
    required_files = (
        tiles.join_to(tile_files, TILE_KEY, "left_semi")
        .select("file")
        .distinct()
        .collect()
    )
    return reads.filter(file_path.isin([row.file for row in required_files]))
