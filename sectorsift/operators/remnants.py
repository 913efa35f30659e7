"""Detect known files on disk images by sector hashing, even if deleted, fragmented or partially overwritten."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    length,
    struct,
    when,
)

from sectorsift.common.arrow import flat_map
from sectorsift.common.joins import Lookup, lookup_join
from sectorsift.functions.descent import Finding, ScanWindow
from sectorsift.operators.images import search_tiles
from sectorsift.operators.tiles import Tiling

SECTOR_BYTES = 512
_MAX_FILTER_WORDS = 1 << 22


def find_file_remnants(
    files: DataFrame, reads: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return one row per image `path` and `file_path` where the image contains a sector unique to that file.

    Identical files are deduplicated, keeping the minimum path. A sector is distinctive if it has at least two
    distinct byte values and occurs once across all files. `n_found` of the file's `n_distinctive` sectors are on
    the image, the first at `first_offset`. `longest_run` is the most that are contiguous in both file and image.
    """
    distinctive_sectors = Lookup(_find_distinctive_sectors(files))
    bitmap = _build_checksum_filter(distinctive_sectors)

    def hash_candidate_sectors(view: ScanWindow) -> Iterator[Finding]:
        for offset in range(
            view.start + -(view.base + view.start) % SECTOR_BYTES,
            view.end,
            SECTOR_BYTES,
        ):
            sector = view.data[offset : offset + SECTOR_BYTES]
            word_index, bit_index = divmod(zlib.crc32(sector), 64)
            if bitmap[word_index % len(bitmap)] >> bit_index & 1:
                yield "", view.base + offset, "sector", _md5_hex(sector), 0, None

    sectors = search_tiles(reads, hash_candidate_sectors, lambda *_: (), tiling).filter(
        "artifact_class = 'sector'"
    )
    matches = distinctive_sectors.join_to(
        sectors.selectExpr("path", "byte_offset", "artifact AS digest"), ["digest"]
    )
    # Sectors contiguous in both file and image share an offset delta (`diagonal`). File length bounds each partition.
    matches = matches.withColumn(
        "diagonal", expr(f"byte_offset div {SECTOR_BYTES} - sector_no")
    )
    window = Window.partitionBy("path", "file_path", "diagonal").orderBy("sector_no")
    run_start = when(
        ~lag("sector_no").over(window).eqNullSafe(col("sector_no") - 1),
        col("sector_no"),
    )
    matches = matches.withColumn("run_start", run_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )
    stats = matches.groupBy("path", "file_path").agg(
        count_distinct("sector_no").alias("n_found"),
        F.min("byte_offset").alias("first_offset"),
        expr("max(sector_no - run_start + 1) AS longest_run"),
    )
    totals = distinctive_sectors.table.groupBy("file_path").agg(
        count("*").alias("n_distinctive")
    )
    return lookup_join(stats, totals, ["file_path"]).select(
        "path", "file_path", "n_distinctive", *stats.columns[2:]
    )


def _find_distinctive_sectors(files: DataFrame) -> DataFrame:
    def hash_sectors(content: bytes) -> Iterator[tuple]:
        file_md5 = _md5_hex(content)
        for sector_no in range(len(content) // SECTOR_BYTES):
            sector = content[sector_no * SECTOR_BYTES : (sector_no + 1) * SECTOR_BYTES]
            if sector.strip(sector[:1]):
                yield file_md5, sector_no, _md5_hex(sector), zlib.crc32(sector)

    schema = "version string, sector_no bigint, digest string, checksum bigint"
    sectors = flat_map(
        files.filter(length("content") >= SECTOR_BYTES),
        ["path"],
        ["content"],
        hash_sectors,
        schema,
    )
    location = struct("version", "sector_no")
    return (
        sectors.groupBy("digest", "checksum")
        .agg(
            F.min("path").alias("file_path"),
            F.min(location).alias("place"),
            F.max(location).alias("last_place"),
        )
        .filter("place = last_place")
        .select("digest", "checksum", "file_path", "place.sector_no")
    )


def _build_checksum_filter(sectors: Lookup) -> np.ndarray:
    """Build a checksum bitmap of at most 32 MiB that filters out nearly all non-matching sectors before the join."""
    n_words = min(2 * sectors.n_rows + 1, _MAX_FILTER_WORDS)
    nonzero_words = sectors.table.groupBy(expr(f"checksum div 64 % {n_words} AS word"))
    nonzero_words = nonzero_words.agg(
        expr("bit_or(shiftleft(1L, int(checksum % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _md5_hex(data: bytes) -> str:
    return hashlib.md5(data, usedforsecurity=False).hexdigest()
