"""Query plans over newly acquired disk images, which arrive as byte ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorsift.common.scratch import new_scratch_path
from sectorsift.functions.descent import CONTAINERS_ONLY
from sectorsift.jobs import ingest
from sectorsift.jobs.resumable import ResumableScan
from sectorsift.operators import (
    correlation,
    extract,
    fragments,
    hash_lists,
    images,
    mail,
    payloads,
    reads,
    remnants,
    reports,
    salvage,
    scan,
    triage,
    watchlists,
)
from sectorsift.sources.store import publish
from sectorsift.sources.tables import read_table

_IS_COMPLETE_SQL = "coalesce(octet_length(content) = range_length, false)"


def _read_image_ranges(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "image_ranges")


def _scan_image_ranges(spark: SparkSession, tables: str) -> DataFrame:
    return images.scan_images(_read_image_ranges(spark, tables))


def ingest_ranges(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate to one valid read per range, quarantine invalid reads and report the outcome of each attempt."""
    return ingest.ingest_ranges(
        _read_image_ranges(spark, tables), output or new_scratch_path(spark, "ranges")
    )


INGEST_RANGES_SQL = f"""
WITH attempts AS (SELECT *, count(*) AS n_copies FROM image_ranges GROUP BY ALL),
     judged AS (SELECT *, max(read_at) FILTER ({_IS_COMPLETE_SQL}) OVER (PARTITION BY path, range_start) AS best
                FROM attempts)
SELECT path, range_start, read_at,
       CASE WHEN content IS NULL THEN 'no_content' WHEN NOT {_IS_COMPLETE_SQL} THEN 'wrong_length'
            WHEN read_at < best THEN 'superseded' ELSE 'kept' END AS outcome,
       n_copies, if(outcome = 'kept', md5(content), NULL) AS content_md5
FROM judged
"""


def scan_errors(spark: SparkSession, tables: str) -> DataFrame:
    """List unreadable ranges with the cause of failure so that they can be retried."""
    return reads.find_unreadable_ranges(_read_image_ranges(spark, tables))


SCAN_ERRORS_SQL = f"""
SELECT path, range_start, max(range_length) AS range_length, count(DISTINCT read_at) AS n_attempts,
       max(read_at) AS last_read_at,
       arg_max(coalesce(error, if(content IS NULL, 'no content', 'wrong length')), read_at) AS cause
FROM image_ranges GROUP BY path, range_start
HAVING NOT bool_or(coalesce(octet_length(content) = image_ranges.range_length, false))
"""


def conflicting_reads(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges whose content differs between reads, which makes their findings less reliable."""
    return reads.find_conflicting_reads(_read_image_ranges(spark, tables))


CONFLICTING_READS_SQL = f"""
SELECT path, range_start, count(DISTINCT content) AS n_versions, md5(arg_min(content, read_at)) AS first_md5,
       md5(arg_max(content, read_at)) AS scanned_md5
FROM image_ranges WHERE {_IS_COMPLETE_SQL} GROUP BY ALL HAVING n_versions > 1
"""


def image_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the byte ranges of each image that no complete read covers."""
    return reads.find_image_gaps(
        _read_image_ranges(spark, tables), read_table(spark, tables, "disk_images")
    )


IMAGE_GAPS_SQL = f"""
WITH ranges AS (SELECT path, range_start AS start, range_start + range_length AS stop,
                       bool_or({_IS_COMPLETE_SQL}) AS covered FROM image_ranges GROUP BY ALL),
     ends AS (SELECT path, greatest(max(stop), coalesce(max(length), 0)) AS stop
              FROM ranges LEFT JOIN disk_images USING (path) GROUP BY path),
     posts AS (SELECT path, start, stop FROM ranges WHERE covered UNION ALL SELECT path, stop, stop FROM ends),
     gaps AS (SELECT path, lag(stop, 1, 0) OVER (PARTITION BY path ORDER BY start) AS gap_start, start AS gap_end
              FROM posts)
SELECT g.path, gap_start, gap_end - gap_start AS gap_length, coalesce(sum(stop - start), 0)::BIGINT AS failed_bytes
FROM gaps g LEFT JOIN ranges r ON r.path = g.path AND start >= gap_start AND start < gap_end
WHERE gap_end > gap_start GROUP BY ALL
"""


def range_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Classify ranges by entropy to identify blank and compressed or encrypted areas that explain a lack of findings."""
    return reads.classify_range_entropy(_read_image_ranges(spark, tables))


def find_containers(spark: SparkSession, tables: str) -> DataFrame:
    """Find all zip and gzip signatures in the images without decompressing anything."""
    return extract.find_containers(_read_image_ranges(spark, tables))


def scan_images(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Scan the images across range boundaries and write the findings, plus a row for each unreadable range."""
    return publish(
        _scan_image_ranges(spark, tables), output or new_scratch_path(spark, "findings")
    )


def scan_recursive(spark: SparkSession, tables: str) -> DataFrame:
    """Scan each range independently, recursing into containers up to eight layers deep."""
    return scan.scan_ranges_alone(_read_image_ranges(spark, tables))


def absolute_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Return each finding with its location and the absolute image offset to seek to."""
    return triage.with_file_offsets(_scan_image_ranges(spark, tables))


def range_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write one text record per range, listing its findings with each container directly before its contents."""
    records = reports.build_range_reports(
        scan.account_for_ranges(_read_image_ranges(spark, tables))
    )
    return publish(records, output or new_scratch_path(spark, "records"))


def resume_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Scan the ranges in two runs, with the second resuming from the progress saved by the first."""
    output = output or new_scratch_path(spark, "scan")
    ResumableScan(spark, output).run(
        _read_image_ranges(spark, tables), n_slices=2, stop_after=1
    )
    resumed_scan = ResumableScan(spark, output)
    resumed_scan.run(_read_image_ranges(spark, tables), n_slices=1)
    return resumed_scan.progress()


def boundary_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Report findings that are missed, spurious or incorrect when each range is scanned independently."""
    return triage.find_boundary_losses(
        _scan_image_ranges(spark, tables), scan_recursive(spark, tables)
    )


def image_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Build a triage summary with one row per image."""
    return triage.summarize_images(images.scan_tiles(_read_image_ranges(spark, tables)))


def email_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences and distinct images for each address."""
    return triage.build_email_histogram(_scan_image_ranges(spark, tables))


def top_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten email domains per case by distinct address count."""
    return triage.get_top_domains(
        _scan_image_ranges(spark, tables), read_table(spark, tables, "disk_images")
    )


def hidden_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Find the addresses on each image that occur only inside compressed data."""
    return triage.find_hidden_addresses(_scan_image_ranges(spark, tables))


def fingerprint_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Return the MD5 and prevalence of each decompressed payload."""
    return payloads.fingerprint_payloads(
        images.scan_images(_read_image_ranges(spark, tables), CONTAINERS_ONLY)
    )


def label_failed_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize containers that failed to decompress, with the cause and any findings recovered from them."""
    return payloads.summarize_failed_containers(_scan_image_ranges(spark, tables))


def drop_known_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out payloads on the large stop list, along with all findings nested inside them."""
    hashes = hash_lists.build_stop_list(read_table(spark, tables, "known_hashes"))
    return hash_lists.drop_known_payloads(_scan_image_ranges(spark, tables), hashes)


def alert_payload_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Find payloads whose hash is on the alert list, regardless of nesting depth."""
    containers = images.scan_images(_read_image_ranges(spark, tables), CONTAINERS_ONLY)
    return hash_lists.find_alert_payloads(
        containers, read_table(spark, tables, "known_hashes")
    )


def watchlist_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Find every occurrence of a watchlist address or domain."""
    hits = watchlists.match_watchlist(
        _scan_image_ranges(spark, tables), read_table(spark, tables, "watch_terms")
    )
    return hits.selectExpr(
        "term_id", "path", "recursion_prefix", "byte_offset", "artifact AS address"
    )


def scan_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Find every occurrence of a watchlist keyword, searching the same compressed layers as the address scan."""
    return watchlists.scan_keywords(
        _read_image_ranges(spark, tables), read_table(spark, tables, "watch_terms")
    )


def prior_sightings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the addresses and payloads on each image that also appear in earlier scans."""
    return correlation.find_prior_sightings(
        _scan_image_ranges(spark, tables),
        read_table(spark, tables, "archived_findings"),
    )


def salvage_damaged_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Recover addresses from compressed data that follows a corrupt section or a missing header."""
    return salvage.salvage_damaged_streams(_read_all_ranges(spark, tables))


def join_fragmented_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Search for the remaining fragments of each truncated stream and scan the streams that can be reassembled."""
    return fragments.join_fragmented_streams(_read_all_ranges(spark, tables))


def find_file_remnants(spark: SparkSession, tables: str) -> DataFrame:
    """Find images that once contained an evidence file by matching its remaining sectors."""
    return remnants.find_file_remnants(
        read_table(spark, tables, "evidence_files"), _read_all_ranges(spark, tables)
    )


def mail_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate mail traffic by sender and recipient from the headers in the images and their containers."""
    return mail.aggregate_mail_traffic(_read_image_ranges(spark, tables))


def _read_all_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Read the union of `image_ranges` and `worn_ranges`; no path appears in both tables."""
    return read_table(spark, tables, "image_ranges", "worn_ranges")
