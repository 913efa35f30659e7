"""Approximate archive statistics with bounded-size sketches, where exact aggregation would shuffle every value."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from sectorsift.functions import columns as C
from sectorsift.operators.archive import with_case

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 2000

_MERGE_FAN_IN = 64


def build_case_sketches(archive: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each case's image count and HyperLogLog sketches of its addresses and payloads.

    Images without a case are grouped under a null `case_id`.
    """
    per_image = archive.groupBy("path").agg(
        hll_sketch_agg(C.address(), HLL_PRECISION).alias("addresses"),
        hll_sketch_agg(C.payload_md5(), HLL_PRECISION).alias("payloads"),
    )
    return _merged(
        with_case(per_image, catalogue, "left").withColumn("n_images", lit(1)),
        "case_id",
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per case and overall (null `case_id`) from one or more `build_case_sketches` results."""
    per_case = _merged(sketches.filter("case_id IS NOT NULL"), "case_id")
    return per_case.unionByName(_merged(sketches), allowMissingColumns=True).selectExpr(
        "case_id",
        "coalesce(n_images, 0) AS n_images",
        "coalesce(hll_sketch_estimate(addresses), 0) AS approx_addresses",
        "coalesce(hll_sketch_estimate(payloads), 0) AS approx_payloads",
    )


def find_frequent_addresses(emails: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all addresses with at least `min_share` of the findings, and none below half that share.

    Each task builds a frequent-items sketch with an error below a quarter of `min_share`. Only the
    sketches are shuffled, and they are merged in two stages.
    """
    n_tracked = ceil(16 / min_share)
    top_k = ceil(2 / min_share)
    partial_sketches = emails.groupBy(spark_partition_id() % _MERGE_FAN_IN).agg(
        expr(f"approx_top_k_accumulate(address, {n_tracked}) AS sketch"),
        count("*").alias("n"),
    )
    return (
        # Group by a constant so that no row is produced when there are no sketches to combine.
        partial_sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
            F.sum("n").alias("n_total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (address, approx_count)",
            "n_total",
        )
        .filter(col("approx_count") >= 0.75 * min_share * col("n_total"))
    )


def estimate_payload_size_quantiles(
    findings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate payload size percentiles by container class and depth."""
    sizes = percentile_approx(
        "payload_size",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        findings.filter(C.is_container() & isnotnull("payload_size"))
        .groupBy("artifact_class", C.prefix_depth().alias("depth"))
        .agg(
            count("*").alias("n_payloads"),
            map_from_arrays(lit(list(percentiles)), sizes).alias("sizes"),
        )
        .selectExpr("*", "explode(sizes) AS (pct, approx_size)")
        .select("artifact_class", "depth", "pct", "n_payloads", "approx_size")
    )


def _merged(sketches: DataFrame, *group_cols: str) -> DataFrame:
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_images").alias("n_images"),
        hll_union_agg("addresses").alias("addresses"),
        hll_union_agg("payloads").alias("payloads"),
    )
