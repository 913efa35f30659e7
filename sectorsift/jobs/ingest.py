"""Validate incoming data, writing valid rows to a clean table and invalid rows to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, md5, when

from sectorsift.common.joins import Lookup, lookup_join
from sectorsift.common.scratch import checkpoint
from sectorsift.operators.reads import RANGE_KEY, is_complete, get_latest_reads
from sectorsift.operators.reports import parse_report_lines, count_reported_findings
from sectorsift.sources.store import StoredTable, publish
from sectorsift.sources.tables import SCHEMAS

ATTEMPT_KEY = (*RANGE_KEY, "read_at")


def ingest_ranges(reads: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each range's latest complete read into `output_dir/clean`; failed reads go to `output_dir/quarantine`.

    Writes are idempotent, so batches can overlap or be replayed. Returns one row per read attempt with
    its `outcome` (`kept`, `superseded`, `no_content` or `wrong_length`), its number of copies and,
    if kept, the MD5 of the stored bytes.
    """
    spark = reads.sparkSession
    clean = StoredTable(
        spark, f"{output_dir}/clean", SCHEMAS["image_ranges"], RANGE_KEY
    )
    quarantine = StoredTable(
        spark,
        f"{output_dir}/quarantine",
        f"{SCHEMAS['image_ranges']}, reason string",
        ATTEMPT_KEY,
    )

    reason = when(isnull("content"), "no_content").when(~is_complete(), "wrong_length")
    validated = reads.withColumns(
        {"reason": reason, "content": when(~is_complete(), col("content"))}
    )
    attempts = checkpoint(
        validated.groupBy(*validated.columns).agg(count("*").alias("n_copies"))
    )
    quarantine.append_missing(attempts.filter("reason IS NOT NULL"))

    # Most ranges are read only once, so their content skips deduplication and is written without a shuffle.
    read_counts = (
        attempts.filter("reason IS NULL")
        .groupBy(*RANGE_KEY)
        .agg(F.sum("n_copies").alias("n"))
    )
    duplicate_keys = Lookup(read_counts.filter("n > 1").drop("n"))
    complete_reads = reads.filter(is_complete())
    latest = duplicate_keys.join_to(complete_reads, RANGE_KEY, "left_anti")
    if not duplicate_keys.is_empty:
        latest = latest.unionByName(
            get_latest_reads(
                duplicate_keys.join_to(complete_reads, RANGE_KEY, "left_semi")
            )
        )
    if clean.exists():
        batch_keys = Lookup(read_counts.drop("n"))
        existing = batch_keys.join_to(
            clean.read().selectExpr(*RANGE_KEY, "read_at AS held_at"),
            RANGE_KEY,
            "left_semi",
        )
        clean.merge(
            lookup_join(latest, existing, RANGE_KEY, "left").filter(
                "held_at IS NULL OR read_at > held_at"
            )
        )
    else:
        clean.replace(latest)

    stored = clean.read().select(*ATTEMPT_KEY, md5("content").alias("content_md5"))
    outcome = (
        "coalesce(reason, if(content_md5 IS NULL, 'superseded', 'kept')) AS outcome"
    )
    return attempts.join(stored, list(ATTEMPT_KEY), "left").selectExpr(
        *ATTEMPT_KEY, outcome, "n_copies", "content_md5"
    )


def load_reports(run_logs: DataFrame, output_dir: str) -> DataFrame:
    """Parse report lines from past runs into `output_dir/findings`; malformed lines go to `output_dir/quarantine`."""
    parsed = checkpoint(parse_report_lines(run_logs))
    publish(
        parsed.filter("reason IS NOT NULL").drop("fields"), f"{output_dir}/quarantine"
    )
    findings = count_reported_findings(parsed)
    return publish(findings, f"{output_dir}/findings")
