"""Streaming scans of incoming files and disk images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sectorsift.common.arrow import small_batches
from sectorsift.common.joins import Lookup, lookup_join
from sectorsift.common.scratch import scratch_scope
from sectorsift.functions.descent import DEFAULT_RULES, ScanRules
from sectorsift.operators.images import (
    FOLLOWED,
    TILE_SCAN_SCHEMA,
    drop_bookkeeping_rows,
    scan_tiles,
)
from sectorsift.operators.scan import FINDINGS_SCHEMA, scan_contents
from sectorsift.operators.tiles import TILE_KEY, Tiling
from sectorsift.sources.store import BucketedLog
from sectorsift.sources.tables import SCHEMAS
from sectorsift.streaming.sinks import start

N_BUCKETS = 4096
_TILES_PER_REGION = 32


def scan_arriving_files(
    files: DataFrame,
    folder: str,
    interval: str | None = None,
    rules: ScanRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Scan incoming files and append their findings. The file sink's commit log guarantees exactly-once output."""
    writer = (
        scan_contents(files, rules)
        .writeStream.format("parquet")
        .option("path", f"{folder}/table")
    )
    with small_batches(files.sparkSession):
        return start(writer, folder, interval)


def read_file_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the findings written so far by `scan_arriving_files`."""
    return spark.read.schema(FINDINGS_SCHEMA).parquet(f"{folder}/table")


class LiveImageScan:
    """An incremental scan of images whose ranges arrive in any order. Results match a full scan after every batch.

    Reads and findings are stored in buckets, each holding whole regions of adjacent tiles. A batch rescans only
    the tiles whose scan window overlaps one of its ranges, or that followed a long compressed stream into one,
    and reads only their buckets. A tile's latest scan supersedes its earlier ones, so partial addresses,
    `truncated` labels and error rows are dropped once later data invalidates them.
    `tiling` and `n_buckets` must not change for a given `folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ScanRules = DEFAULT_RULES,
        tiling: Tiling = Tiling(),
        n_buckets: int = N_BUCKETS,
    ):
        self.folder = folder
        self.rules = rules
        self.tiling = tiling
        self.n_buckets = n_buckets
        self.reads = BucketedLog(spark, f"{folder}/reads", SCHEMAS["image_ranges"])
        self.table = BucketedLog(
            spark, f"{folder}/table", f"{TILE_SCAN_SCHEMA}, scan_no bigint"
        )

    def start(self, reads_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of reads."""
        with small_batches(reads_df.sparkSession):
            return start(
                reads_df.writeStream.foreachBatch(lambda df, _: self.absorb(df)),
                self.folder,
                interval,
            )

    def absorb(self, batch_df: DataFrame) -> None:
        """Process one micro-batch. Replaying a batch stores duplicate reads but does not change the findings."""
        with scratch_scope(batch_df.sparkSession):
            self.reads.append(
                batch_df.withColumn(
                    "bucket", self._buckets("range_start", "range_length")
                )
            )
            stale_tiles = self._stale_tiles(batch_df)
            previous_scans_df = self.table.read(
                self._buckets_seen(stale_tiles, self.tiling)
            )
            scan_no = (previous_scans_df.select(F.max("scan_no")).first()[0] or 0) + 1
            scanned_df = scan_tiles(
                self._reads_seen, self.rules, self.tiling, only=stale_tiles
            )
            # Bucket dependency rows by the byte range they refer to, so later reads of that range can find them.
            is_dependency = f"artifact_class = '{FOLLOWED}'"
            extent = (
                f"if({is_dependency}, byte_offset, tile * {self.tiling.size})",
                f"if({is_dependency}, payload_size, 1)",
            )
            self.table.append(
                scanned_df.select(
                    "*", expr(f"{scan_no}L AS scan_no"), self._buckets(*extent)
                )
            )

    def findings(self) -> DataFrame:
        """Return the findings as of the latest batch."""
        scans_df = self.table.read().filter(f"artifact_class != '{FOLLOWED}'")
        latest_scans_df = scans_df.groupBy(*TILE_KEY).agg(
            F.max("scan_no").alias("scan_no")
        )
        return drop_bookkeeping_rows(
            lookup_join(scans_df, latest_scans_df, [*TILE_KEY, "scan_no"], "left_semi")
        )

    def _stale_tiles(self, batch_df: DataFrame) -> Lookup:
        affected = Lookup(
            batch_df.select(
                "path", self.tiling.tiles_seeing("range_start", "range_length")
            ).distinct()
        )
        dependencies_df = self.table.read(
            self._buckets_seen(affected, self.tiling)
        ).filter(f"artifact_class = '{FOLLOWED}'")
        referenced_tiles = self.tiling.tiles_seeing("byte_offset", "payload_size")
        edges_df = dependencies_df.select(
            "path", col("tile").alias("owner"), referenced_tiles
        )
        return Lookup(
            affected.table.union(
                affected.join_to(edges_df, TILE_KEY).select("path", "owner")
            ).distinct()
        )

    def _reads_seen(self, tiles: Lookup, tiling: Tiling) -> DataFrame:
        return self.reads.read(self._buckets_seen(tiles, tiling))

    def _buckets_seen(self, tiles: Lookup, tiling: Tiling) -> list[int]:
        """Collect the IDs of the buckets that cover the tiles' scan windows (at most `n_buckets` values)."""
        extent = f"greatest(tile * {tiling.size} - {tiling.before}, 0)", str(
            tiling.before + tiling.size + tiling.after
        )
        return [
            row.bucket
            for row in tiles.table.select(self._buckets(*extent)).distinct().collect()
        ]

    def _buckets(self, offset: str, length: str) -> Column:
        """Explode a byte range into one row per bucket it overlaps. `offset` and `length` are SQL expressions."""
        region_size = _TILES_PER_REGION * self.tiling.size
        regions = expr(
            f"sequence({offset} div {region_size}, ({offset} + {length} - 1) div {region_size})"
        )
        buckets = transform(
            regions, lambda region: pmod(xxhash64("path", region), self.n_buckets)
        )
        return explode(array_distinct(buckets)).alias("bucket")
