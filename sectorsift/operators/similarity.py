"""Find near-duplicate images, such as backups or copies, without an all-pairs comparison.

This is a set-similarity join with prefix filtering (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008): with addresses ordered by ascending frequency, two similar images must share
one of their first few addresses, so only those generate candidates. An address found on hundreds of images would
generate nearly all their pairs, so images that may share no rarer address are paired by MinHash LSH instead. Every
candidate is verified exactly; only the LSH step can miss a pair, with a false negative rate of at most 1 in 500.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

from sectorsift.common.joins import Lookup, fan_out_join, lookup_join, skew_join
from sectorsift.common.scratch import checkpoint
from sectorsift.operators.mailboxes import compute_address_prevalence

# Must be a power of two so that widespread addresses sort into the last frequency bands.
WIDESPREAD_IMAGES = 256
_BANDS_PER_DOUBLING = 16
_MISS_RATE = 0.002
_MIN_COLLISION_RATE = 1 / 32


def find_similar_images(
    image_addresses: DataFrame, threshold: float = 0.5, min_addresses: int = 5
) -> DataFrame:
    """Return image pairs with a Jaccard `similarity` of at least `threshold`, excluding common addresses."""
    image_addresses = checkpoint(image_addresses)
    # Bands order addresses by frequency, and the number of bands per image stays small regardless of address count.
    band = f"floor(log2(n_images)) * {_BANDS_PER_DOUBLING} + pmod(hash(address), {_BANDS_PER_DOUBLING})"
    prevalence = (
        compute_address_prevalence(image_addresses)
        .filter("NOT is_common")
        .selectExpr("address", "n_images", f"{band} AS band")
    )
    tokens = checkpoint(lookup_join(image_addresses, prevalence, ["address"]))
    images = checkpoint(
        _summarize_images(tokens, threshold).filter(col("size") >= min_addresses)
    )

    # Images with identical address sets are compared once, using the smallest path as their representative.
    duplicate_groups = images.groupBy("digest", "size", "probe_band", "index_band")
    representatives = Lookup(
        duplicate_groups.agg(F.min("path").alias("path"), count("*").alias("n_copies"))
    )
    shared_tokens = checkpoint(
        representatives.join_to(tokens.filter("n_images > 1"), ["path"]).drop("digest")
    )
    matches = _find_verified_pairs(shared_tokens, threshold).unionByName(
        representatives.table.filter("n_copies > 1").selectExpr(
            "path AS small",
            "path AS large",
            "n_copies",
            "size AS n_shared",
            "1D AS similarity",
        )
    )

    copies = representatives.join_to(
        images.selectExpr("digest", "size", "path AS copy"), ["digest", "size"]
    )
    small_expanded = lookup_join(
        copies.selectExpr("path AS small", "copy AS one"), matches, ["small"]
    )
    large_copies = copies.selectExpr("path AS large", "n_copies", "copy AS other")
    return (
        fan_out_join(large_copies, small_expanded, "large", "n_copies")
        .filter("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS path_a",
            "greatest(one, other) AS path_b",
            "n_shared",
            "similarity",
        )
    )


def _summarize_images(tokens: DataFrame, threshold: float) -> DataFrame:
    """Compute each image's address count, 128-bit address digest, and last band of its probe and index prefixes."""
    bands = tokens.groupBy("path", "band").agg(
        count("*").alias("n"),
        expr("bit_xor(xxhash64(0, address)) AS high"),
        expr("bit_xor(xxhash64(1, address)) AS low"),
    )
    suffix_size = F.sum("n").over(Window.partitionBy("path").orderBy(desc("band")))
    bands = bands.withColumn(
        "rest", (suffix_size + 0.5) / F.sum("n").over(Window.partitionBy("path"))
    )
    # Enough addresses must follow the first shared one to reach the threshold; the smaller image has a stricter bound.
    return bands.groupBy("path").agg(
        F.sum("n").alias("size"),
        expr("concat_ws(':', bit_xor(high), bit_xor(low)) AS digest"),
        F.max(when(col("rest") >= threshold, col("band"))).alias("probe_band"),
        F.max(when(col("rest") >= 2 * threshold / (1 + threshold), col("band"))).alias(
            "index_band"
        ),
    )


def _candidates(tokens: DataFrame, threshold: float) -> DataFrame:
    """Generate (`small`, `large`) image pairs that share a rare prefix address or a MinHash LSH bucket."""
    image_cols = ("path", "size", "n_copies")
    is_rare = col("n_images") < WIDESPREAD_IMAGES
    prefixes = tokens.filter("band <= probe_band")
    keys = prefixes.filter(is_rare).withColumn("indexed", expr("band <= index_band"))
    keys = keys.select(
        *image_cols, xxhash64("address").alias("key"), "n_images", "indexed"
    )
    if not (
        lsh_images := Lookup(prefixes.filter(~is_rare).select("path").distinct())
    ).is_empty:
        signatures = checkpoint(
            _compute_band_keys(
                lsh_images.join_to(tokens.filter(~is_rare), ["path"]),
                image_cols,
                threshold,
            )
        )
        buckets = (
            signatures.groupBy("key")
            .agg(count("*").alias("n_images"))
            .filter("n_images > 1")
        )
        keys = keys.unionByName(
            skew_join(signatures, buckets, ["key"]).withColumn("indexed", lit(True))
        )
    probes = keys.selectExpr(
        "key", "n_images", "path AS large", "size AS large_size", "n_copies"
    )
    index = keys.filter("indexed").selectExpr(
        "key", "n_images", "path AS small", "size AS small_size"
    )
    return (
        fan_out_join(probes, index, "key", "n_images")
        .filter(
            f"(small_size, small) < (large_size, large) AND small_size / large_size >= {threshold}D"
        )
        .drop("key", "n_images")
        .distinct()
    )


def _compute_band_keys(
    tokens: DataFrame, image_cols: tuple[str, ...], threshold: float
) -> DataFrame:
    """Compute one LSH bucket `key` per image and MinHash band."""
    n_rows = max(
        n for n in range(1, 17) if n == 1 or threshold**n >= _MIN_COLLISION_RATE
    )
    n_bands = math.ceil(-math.log(_MISS_RATE) / threshold**n_rows)
    min_hashes = [
        F.min(xxhash64("address", "trial", lit(row))) for row in range(n_rows)
    ]
    band_tokens = tokens.withColumn("trial", explode(sequence(lit(1), lit(n_bands))))
    return (
        band_tokens.groupBy(*image_cols, "trial")
        .agg(xxhash64(*min_hashes).alias("key"))
        .drop("trial")
    )


def _find_verified_pairs(tokens: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least `threshold`."""
    candidates = _candidates(tokens, threshold)
    candidate_tokens = lookup_join(
        tokens.selectExpr("path AS small", "address"), candidates, ["small"]
    )
    return (
        skew_join(
            candidate_tokens,
            tokens.selectExpr("path AS large", "address"),
            ["large", "address"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .withColumn(
            "similarity", expr("n_shared / (small_size + large_size - n_shared)")
        )
        .filter(col("similarity") >= threshold)
        .drop("small_size", "large_size")
    )
