"""Query the archived findings of earlier scans, which may contain several runs per image and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    lower,
    row_number,
)

from sectorsift.common.joins import lookup_join, skew_join
from sectorsift.common.scratch import checkpoint
from sectorsift.functions import columns as C


def latest_runs(archive: DataFrame) -> DataFrame:
    """Return the rows of each image's latest run, without deduplicating them."""
    runs = archive.groupBy("path").agg(
        expr("max(struct(scanned_at, run_id)).run_id AS run_id")
    )
    return lookup_join(archive, runs, ["path", "run_id"], "left_semi")


def latest_findings(archive: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct findings of each image's latest run: the key plus `columns`, or all columns by default."""
    return (
        latest_runs(archive)
        .select(*((*C.FINDING_KEY, *columns) if columns else archive.columns))
        .distinct()
    )


def latest_emails(archive: DataFrame) -> DataFrame:
    """Return the `path`, lower-cased `address` and location of each distinct email finding in the latest runs."""
    return email_occurrences(
        latest_runs(archive), "recursion_prefix", "byte_offset"
    ).distinct()


def email_occurrences(findings: DataFrame, *columns: str) -> DataFrame:
    """Return the `path`, lower-cased `address` and any extra `columns` of each email finding."""
    emails = findings.filter(C.is_email() & isnotnull("artifact"))
    return emails.select("path", lower("artifact").alias("address"), *columns)


def image_addresses(archive: DataFrame) -> DataFrame:
    """Return the distinct lower-cased addresses of each image, across all runs and nesting depths."""
    return email_occurrences(archive).distinct()


def with_case(df: DataFrame, catalogue: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `case_id` of each row's image; a `left` join keeps the rows of images without a case."""
    return lookup_join(
        df,
        catalogue.filter("case_id IS NOT NULL").select("path", "case_id"),
        ["path"],
        how,
    )


def compare_scans(archive: DataFrame) -> DataFrame:
    """Return the findings added, removed or changed between the last two runs of each rescanned image."""
    runs = archive.groupBy("path", "run_id").agg(
        F.max("scanned_at").alias("scanned_at")
    )
    recency_rank = row_number().over(
        Window.partitionBy("path").orderBy(desc("scanned_at"), desc("run_id"))
    )
    last_two_runs = (
        runs.withColumn("age", recency_rank)
        .filter("age <= 2")
        .withColumn("n_runs", count("*").over(Window.partitionBy("path")))
        .filter("n_runs = 2")
        .selectExpr("path", "run_id", "age = 1 AS is_new")
    )
    comparison = (
        lookup_join(archive, last_two_runs, ["path", "run_id"])
        .groupBy(*C.FINDING_KEY)
        .agg(
            expr("bool_or(NOT is_new) AS in_old"),
            expr("bool_or(is_new) AS in_new"),
            expr("max(artifact) FILTER (WHERE NOT is_new) AS old_artifact"),
            expr("max(artifact) FILTER (WHERE is_new) AS new_artifact"),
        )
    )
    return comparison.filter(
        "NOT (in_old AND in_new AND old_artifact <=> new_artifact)"
    ).selectExpr(
        *C.FINDING_KEY,
        "CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_kind",
        "old_artifact",
        "new_artifact",
    )


def provenance(findings: DataFrame) -> DataFrame:
    """Return one row per nested finding and enclosing container, with the container's artifact. Layer 1 is outermost."""
    is_container_or_nested = C.is_container() | expr("recursion_prefix != ''")
    findings = checkpoint(
        findings.filter(is_container_or_nested).select(*C.FINDING_KEY, "artifact")
    )
    layers = (
        findings.filter("recursion_prefix != ''")
        .withColumn("layer", C.explode_layers())
        .selectExpr(
            *C.FINDING_KEY,
            "layer",
            "substring_index(recursion_prefix, '-', 2 * layer - 2) AS container_prefix",
            "bigint(split_part(recursion_prefix, '-', 2 * layer - 1)) AS container_offset",
            "lower(split_part(recursion_prefix, '-', 2 * layer)) AS container_class",
        )
    )
    container_key = ["path", "container_prefix", "container_offset", "container_class"]
    containers = findings.filter(C.is_container()).toDF(
        *container_key, "container_artifact"
    )
    return skew_join(
        layers, containers.withColumn("found", lit(True)), container_key, "left"
    ).selectExpr(
        *C.FINDING_KEY,
        "layer",
        "container_offset",
        "container_class",
        "found IS NOT NULL AS container_found",
        "container_artifact",
    )


def case_totals(findings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up totals by case and class, by case, and overall; `total_level` identifies the aggregation level."""
    per_image = findings.groupBy("path", "artifact_class").agg(
        count("*").alias("n_findings"),
        expr("count_if(recursion_prefix != '') AS n_nested"),
        expr("coalesce(sum(payload_size), 0) AS payload_bytes"),
    )
    totals = (
        with_case(per_image, catalogue, "left")
        .rollup("case_id", "artifact_class")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'class' WHEN 1 THEN 'case' ELSE 'all' END AS total_level"
            ),
            F.sum("n_findings").alias("n_findings"),
            F.sum("n_nested").alias("n_nested"),
            count_distinct("path").alias("n_images"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )
    return totals.selectExpr("total_level", "* EXCEPT (total_level)")
