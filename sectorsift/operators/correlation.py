"""Correlate images and cases by their shared addresses and payloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
    when,
)

from sectorsift.common.components import connected_components
from sectorsift.common.joins import Lookup, lookup_join, skew_join
from sectorsift.common.scratch import checkpoint
from sectorsift.functions import columns as C
from sectorsift.operators.archive import image_addresses, email_occurrences, with_case

MAX_IMAGES_OF_RARE_ADDRESS = 10


def extract_artifact_values(findings: DataFrame, *columns: str) -> DataFrame:
    """Return the `path`, `artifact_kind` and normalized `artifact` of each address and each hashed payload."""
    kind = when(C.is_email(), "address").otherwise("payload").alias("artifact_kind")
    value = coalesce(C.address(), C.payload_md5()).alias("artifact")
    return findings.select("path", kind, value, *columns).dropna(subset="artifact")


def find_prior_sightings(findings: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each new image's previously seen addresses and payloads, with prior image count and first-seen time."""
    new = extract_artifact_values(findings)
    new = new.groupBy(*new.columns).agg(count("*").alias("n_occurrences"))
    prior = (
        extract_artifact_values(archive, "scanned_at")
        .groupBy("artifact_kind", "artifact")
        .agg(
            count_distinct("path").alias("n_old_images"),
            F.min("scanned_at").alias("first_seen_at"),
        )
    )
    return skew_join(new, prior, ["artifact", "artifact_kind"]).select(
        *new.columns, "n_old_images", "first_seen_at"
    )


def find_cross_case_artifacts(archive: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the addresses and payloads that occur in two or more cases, and where each was first seen."""
    per_image = (
        with_case(extract_artifact_values(archive, "scanned_at"), catalogue)
        .groupBy("artifact_kind", "artifact", "case_id", "path")
        .agg(F.min("scanned_at").alias("scanned_at"))
    )
    return (
        per_image.groupBy("artifact_kind", "artifact")
        .agg(
            count_distinct("case_id").alias("n_cases"),
            count("*").alias("n_images"),
            F.min("scanned_at").alias("first_seen_at"),
            expr("min(struct(scanned_at, case_id)).case_id AS first_case_id"),
        )
        .filter("n_cases >= 2")
    )


def find_linked_images(
    addresses: DataFrame,
    max_images: int = MAX_IMAGES_OF_RARE_ADDRESS,
    min_shared: int = 2,
) -> DataFrame:
    """Return image pairs that share rare addresses; `link_score` weights each address by inverse image frequency."""
    addresses = checkpoint(addresses)
    frequent = (
        addresses.groupBy("address")
        .count()
        .filter(col("count") > max_images)
        .select("address")
    )
    # Filter out frequent addresses first, so no collected list is longer than `max_images`.
    paths_by_address = (
        lookup_join(addresses, frequent, ["address"], "left_anti")
        .groupBy("address")
        .agg(sort_array(collect_list("path")).alias("paths"))
    )
    pairs = paths_by_address.selectExpr(
        "paths", "posexplode(paths) AS (n, path_a)"
    ).selectExpr(
        "path_a",
        "explode(slice(paths, n + 2, size(paths))) AS path_b",
        "size(paths) AS n_images",
    )
    # Decimal sums are exact, so the score does not depend on row order.
    score = "double(sum(cast(1 / n_images AS decimal(18, 17))))"
    return (
        pairs.groupBy("path_a", "path_b")
        .agg(count("*").alias("n_shared"), expr(score).alias("link_score"))
        .filter(col("n_shared") >= min_shared)
    )


def group_linked_images(archive: DataFrame) -> DataFrame:
    """Assign each archived image to its connected component of `find_linked_images`, labelled by minimum path."""
    members = connected_components(
        find_linked_images(image_addresses(archive)).select("path_a", "path_b")
    )
    groups = members.groupBy("root").agg(
        F.min("node").alias("group_path"), count("*").alias("group_size")
    )
    linked = lookup_join(members, groups, ["root"]).withColumnRenamed("node", "path")
    return (
        archive.select("path")
        .distinct()
        .join(linked, "path", "left")
        .selectExpr(
            "path",
            "coalesce(group_path, path) AS group_path",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def rank_images_for_review(
    archive: DataFrame, catalogue: DataFrame, n_picks: int = 5
) -> DataFrame:
    """Select each case's top images by greedy maximum coverage: each pick adds the most uncovered addresses."""
    uncovered = checkpoint(with_case(email_occurrences(archive), catalogue).distinct())
    picks = []
    for pick_no in range(1, n_picks + 1):
        gains = uncovered.groupBy("case_id", "path").count().groupBy("case_id")
        best = Lookup(
            gains.agg(
                expr("min(struct(-count, path)).path AS path"),
                F.max("count").alias("n_new"),
            )
        )
        picks.append(
            best.table.select("case_id", lit(pick_no).alias("pick_no"), "path", "n_new")
        )
        if best.is_empty or pick_no == n_picks:
            break
        newly_covered = Lookup(
            best.join_to(uncovered, ["path"], "left_semi").select("address", "case_id")
        )
        uncovered = checkpoint(
            newly_covered.join_to(uncovered, ["address", "case_id"], "left_anti")
        )
    cumulative_coverage = F.sum("n_new").over(
        Window.partitionBy("case_id").orderBy("pick_no")
    )
    return reduce(DataFrame.union, picks).withColumn("n_covered", cumulative_coverage)
