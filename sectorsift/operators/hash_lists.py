"""Apply and extend payload hash lists that are too large to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    isnotnull,
    lower,
    sort_array,
    trim,
    when,
)

from sectorsift.common.joins import lookup_join, skew_join
from sectorsift.functions import columns as C
from sectorsift.operators.archive import with_case

MIN_CASES_FOR_STOP_LIST = 3


def normalize_hashes(known_hashes: DataFrame) -> DataFrame:
    """Lowercase each `md5` and trim surrounding spaces."""
    return known_hashes.withColumn("md5", lower(trim("md5")))


def build_stop_list(known_hashes: DataFrame) -> DataFrame:
    """Return the distinct hashes with the verdict `ignore`."""
    return (
        normalize_hashes(known_hashes)
        .filter("verdict = 'ignore'")
        .select("md5")
        .distinct()
    )


def drop_known_payloads(findings: DataFrame, hashes: DataFrame) -> DataFrame:
    """Drop containers whose payload is in `hashes`, and everything nested in them, from one scan's findings."""
    filtered = _filter_container_findings(
        findings, hashes, ["path"], when(isnotnull("payload_size"), col("artifact"))
    )
    return findings.filter(~_is_container_or_nested()).unionByName(filtered)


def refilter_findings(archive: DataFrame, hashes: DataFrame) -> DataFrame:
    """Deduplicate archived findings and, per run, drop containers whose artifact is in `hashes` and their contents."""
    filtered = _filter_container_findings(
        archive, hashes, ["path", "run_id"], col("artifact")
    )
    return archive.filter(~_is_container_or_nested()).distinct().unionByName(filtered)


def find_alert_payloads(findings: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Return containers at any depth whose payload has the verdict `alert`, with the matching hash set names."""
    alerts = (
        normalize_hashes(known_hashes)
        .filter("verdict = 'alert'")
        .groupBy("md5")
        .agg(array_join(sort_array(collect_set("set_name")), ",").alias("set_names"))
    )
    payloads = findings.filter(
        C.is_container() & isnotnull("payload_size")
    ).withColumnRenamed("artifact", "md5")
    return skew_join(payloads, alerts, ["md5"]).select(
        *C.FINDING_KEY, "md5", "payload_size", "set_names"
    )


def find_widespread_payloads(
    archive: DataFrame,
    catalogue: DataFrame,
    known_hashes: DataFrame,
    min_cases: int = MIN_CASES_FOR_STOP_LIST,
) -> DataFrame:
    """Classify payloads seen in at least `min_cases` cases as `alert`, already `listed`, or to be `added`."""
    image_payloads = (
        archive.select("path", C.payload_md5().alias("md5"))
        .filter("md5 IS NOT NULL")
        .distinct()
    )
    widespread = (
        with_case(image_payloads, catalogue, "left")
        .groupBy("md5")
        .agg(count("*").alias("n_images"), count_distinct("case_id").alias("n_cases"))
        .filter(col("n_cases") >= min_cases)
    )
    verdicts = (
        normalize_hashes(known_hashes)
        .groupBy("md5")
        .agg(
            expr("bool_or(verdict = 'alert') AS is_alert"),
            expr("bool_or(verdict = 'ignore') AS is_listed"),
        )
    )
    return widespread.join(verdicts, "md5", "left").selectExpr(
        "md5",
        "n_images",
        "n_cases",
        "CASE WHEN is_alert THEN 'alert' WHEN is_listed THEN 'listed' ELSE 'added' END AS outcome",
    )


def _is_container_or_nested() -> Column:
    return C.is_container() | (col("recursion_prefix") != "")


def _filter_container_findings(
    findings: DataFrame, hashes: DataFrame, scan_key: list[str], payload_hash: Column
) -> DataFrame:
    """Return distinct containers and nested findings, excluding each scan's listed containers and their contents."""
    containers = findings.filter(C.is_container()).withColumns(
        {"scope": C.inner_prefix(), "md5": payload_hash}
    )
    listed = skew_join(containers, hashes, ["md5"], "left_semi").selectExpr(
        *scan_key, "scope", "true AS is_listed"
    )
    full_prefix = when(C.is_container(), C.inner_prefix()).otherwise(
        col("recursion_prefix")
    )
    scoped = (
        findings.filter(_is_container_or_nested())
        .withColumn("chain", full_prefix)
        .withColumn("layer", C.explode_layers("chain"))
        .withColumn("scope", C.prefix_to_layer("chain"))
    )
    return (
        lookup_join(scoped, listed.distinct(), ["scope", *scan_key], "left")
        .groupBy(*findings.columns)
        .agg(count("is_listed").alias("n_listed"))
        .filter("n_listed = 0")
        .drop("n_listed")
    )
