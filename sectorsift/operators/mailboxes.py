"""Per-image email address analysis: mailbox regions, truncated addresses and the likely owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    length,
    size,
    when,
)

from sectorsift.common.joins import lookup_join, skew_join
from sectorsift.common.scratch import checkpoint

# An address found on more than this fraction of images is treated as a vendor address, not a personal one.
COMMON_ADDRESS_FRACTION = 0.25

_REGION_BLOCK_BYTES = 2 << 20


def find_address_regions(
    emails: DataFrame,
    max_gap: int = 4096,
    min_hits: int = 5,
    block_bytes: int = _REGION_BLOCK_BYTES,
) -> DataFrame:
    """Find runs of top-level addresses at most `max_gap` bytes apart, typical of mailboxes and address books.

    Each image is partitioned into blocks for sorting, so no single task handles a huge image or region. Most runs
    are far from a block boundary and are final. The rest, at most two per block, are then merged across blocks.
    """
    block_window = Window.partitionBy("path", "block").orderBy("byte_offset")
    is_near_boundary = f"first_offset % {block_bytes:d} < {max_gap:d} OR (last_offset + {max_gap:d}) div {block_bytes:d} > block"
    runs = checkpoint(
        emails.filter("recursion_prefix = ''")
        .withColumn("block", expr(f"byte_offset div {block_bytes:d}"))
        .withColumn(
            "first_offset",
            _start_of_run("byte_offset", "byte_offset", max_gap, block_window),
        )
        .groupBy("path", "block", "first_offset")
        .agg(
            F.max("byte_offset").alias("last_offset"),
            count("*").alias("n_hits"),
            collect_set("address").alias("addresses"),
        )
        .withColumn("n_addresses", size("addresses").cast("bigint"))
        .withColumn("addresses", when(expr(is_near_boundary), col("addresses")))
    )
    boundary_runs = runs.filter("addresses IS NOT NULL")
    image_window = Window.partitionBy("path").orderBy("first_offset")
    region = _start_of_run("first_offset", "last_offset", max_gap, image_window).alias(
        "region"
    )
    merged = (
        boundary_runs.join(
            boundary_runs.select("path", "first_offset", region),
            ["path", "first_offset"],
        )
        .selectExpr(
            "path",
            "region AS first_offset",
            "last_offset",
            "n_hits",
            "posexplode(addresses) AS (n, address)",
        )
        .groupBy("path", "first_offset")
        .agg(
            F.max("last_offset").alias("last_offset"),
            expr("sum(if(n = 0, n_hits, 0)) AS n_hits"),
            count_distinct("address").alias("n_addresses"),
        )
    )
    return (
        runs.filter("addresses IS NULL")
        .select(*merged.columns)
        .union(merged)
        .filter(col("n_hits") >= min_hits)
    )


def find_fragment_pairs(image_addresses: DataFrame) -> DataFrame:
    """Among an image's distinct addresses, pair each `fragment` with each longer `address` it is a prefix or suffix of.

    An address truncated at the end keeps its local part, and one truncated at the start keeps its domain. That part
    is the blocking key: each address is truncated only to the few lengths that occur in its group, then looked up.
    """
    keyed_addresses = image_addresses.selectExpr(
        "path",
        "address",
        "stack(2, true, substring_index(address, '@', 1), false, substring_index(address, '@', -1))"
        " AS (keeps_start, kept_part)",
    )
    blocking_key = ["kept_part", "keeps_start", "path"]
    lengths = (
        keyed_addresses.groupBy(*blocking_key)
        .agg(collect_set(length("address")).alias("lengths"))
        .filter("size(lengths) > 1")
    )
    candidates = (
        skew_join(keyed_addresses, lengths, blocking_key)
        .withColumn("n", explode("lengths"))
        .filter("n < length(address)")
        .selectExpr(
            "path",
            "if(keeps_start, left(address, n), right(address, n)) AS fragment",
            "address",
        )
    )
    return skew_join(
        candidates,
        image_addresses.withColumnRenamed("address", "fragment"),
        ["path", "fragment"],
        "left_semi",
    )


def find_address_fragments(image_addresses: DataFrame) -> DataFrame:
    """Return addresses that are fragments of longer ones on the same image, each with its longest match."""
    return (
        find_fragment_pairs(checkpoint(image_addresses))
        .groupBy("path", "fragment")
        .agg(
            expr("min(struct(-length(address), address)).address AS full_address"),
            count("*").alias("n_candidates"),
        )
    )


def compute_address_prevalence(image_addresses: DataFrame) -> DataFrame:
    """Compute `n_images` and `is_common` for each address. Expects one row per image and address."""
    total_images = image_addresses.agg(count_distinct("path")).scalar()
    prevalence = image_addresses.groupBy("address").agg(count("*").alias("n_images"))
    return prevalence.withColumn(
        "is_common", col("n_images") > total_images * COMMON_ADDRESS_FRACTION
    )


def infer_image_owners(emails: DataFrame) -> DataFrame:
    """Return each image's likely owner, its most frequent non-common address, with its share of non-common hits."""
    address_counts = checkpoint(
        emails.groupBy("path", "address").agg(count("*").alias("n"))
    )
    common_addresses = (
        compute_address_prevalence(address_counts).filter("is_common").select("address")
    )
    return (
        lookup_join(address_counts, common_addresses, ["address"], "left_anti")
        .groupBy("path")
        .agg(
            expr("min(struct(-n, address)).address AS owner_address"),
            expr("max(n) AS n_occurrences"),
            expr("max(n) / sum(n) AS owner_share"),
        )
    )


def _start_of_run(
    start_col: str, end_col: str, max_gap: int, window: WindowSpec
) -> Column:
    is_same_run = col(start_col) - lag(end_col).over(window) <= max_gap
    return F.max(when(is_same_run, None).otherwise(col(start_col))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
