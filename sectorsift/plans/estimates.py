"""Approximate query plans based on sketches, sampling and trained models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from sectorsift.common.scratch import new_scratch_path
from sectorsift.functions.columns import payload_md5
from sectorsift.jobs import estimates
from sectorsift.operators import archive, classifiers, clustering, prefilter, sketches
from sectorsift.sources.store import publish
from sectorsift.sources.tables import read_table

REVIEW_TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)
READ_TRAINING_CUTOFF = datetime(2025, 1, 13, tzinfo=timezone.utc)


def _read_archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "archived_findings")


def approx_distinct_artifacts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write per-case sketches and use them to estimate distinct address and payload counts."""
    case_sketches = sketches.build_case_sketches(
        _read_archive(spark, tables), read_table(spark, tables, "disk_images")
    )
    return sketches.estimate_distinct_counts(
        publish(case_sketches, output or new_scratch_path(spark, "sketches"))
    )


def frequent_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Find high-frequency addresses as candidates for an address stop list."""
    return sketches.find_frequent_addresses(
        archive.latest_emails(_read_archive(spark, tables))
    )


def payload_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate payload size quantiles by container class and depth, for setting memory and size limits."""
    return sketches.estimate_payload_size_quantiles(
        archive.latest_findings(_read_archive(spark, tables), "payload_size")
    )


def known_hash_prefilter(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the hash list as a compact prefilter, then probe it with every archived payload hash."""
    hash_filter = prefilter.build_prefilter(read_table(spark, tables, "known_hashes"))
    hashes = (
        _read_archive(spark, tables)
        .select(payload_md5().alias("md5"))
        .dropna()
        .distinct()
    )
    return prefilter.probe_prefilter(
        hashes, publish(hash_filter, output or new_scratch_path(spark, "prefilter"))
    )


def sample_triage(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate the finding counts of a full scan from a 10% random sample of the ranges."""
    return estimates.sample_triage(
        read_table(spark, tables, "image_ranges"),
        output or new_scratch_path(spark, "sample"),
    )


def classify_address_hits(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a genuine-address classifier on analyst-labelled hits found before the cutoff, and score the rest."""
    reviews = read_table(spark, tables, "hit_reviews")
    is_training_row = isnotnull("is_genuine") & (
        col("found_at") < REVIEW_TRAINING_CUTOFF
    )
    output = output or new_scratch_path(spark, "model")
    estimates.train_hit_classifier(reviews.filter(is_training_row), output)
    return estimates.score_hits(reviews.filter(~is_training_row), output).select(
        "review_id", "score", "predicted_genuine"
    )


def predict_range_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Train on ranges read before the cutoff and predict the yield of later ones, to prioritize scanning."""
    return classifiers.predict_range_yield(
        read_table(spark, tables, "image_ranges"), READ_TRAINING_CUTOFF
    )


def cluster_images(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the archived images into four usage profiles and give each image an outlier score."""
    return clustering.cluster_images(
        archive.latest_findings(_read_archive(spark, tables), "payload_size")
    )
