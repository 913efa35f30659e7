"""Query plans over the archived findings of earlier scans."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from sectorsift.common.scratch import new_scratch_path
from sectorsift.jobs import maintenance
from sectorsift.operators import archive, correlation, identities, mailboxes, watchlists
from sectorsift.sources.tables import read_table

LATEST_FINDINGS_SQL = """
SELECT DISTINCT * FROM archived_findings
QUALIFY run_id = first(run_id) OVER (PARTITION BY path ORDER BY scanned_at DESC, run_id DESC)
"""
LATEST_EMAILS_SQL = f"""
SELECT path, recursion_prefix, byte_offset, lower(artifact) AS address FROM ({LATEST_FINDINGS_SQL})
WHERE artifact_class = 'email' AND artifact IS NOT NULL
"""
IMAGE_ADDRESSES_SQL = """
SELECT DISTINCT path, lower(artifact) AS address FROM archived_findings
WHERE artifact_class = 'email' AND artifact IS NOT NULL
"""
CLEAN_TERMS_SQL = f"""
SELECT term_id, term_kind, translate(trim(term, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS term
FROM watch_terms WHERE trim(term, ' ') != ''
"""
_IS_PAYLOAD_SQL = (
    "artifact_class IN ('zip', 'gzip') AND regexp_full_match(artifact, '[0-9a-f]{32}')"
)


def _read_archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "archived_findings")


def _read_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "disk_images")


def compact_archive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the latest scan of each image, dropping duplicate rows caused by task retries."""
    return maintenance.compact_archive(
        _read_archive(spark, tables), output or new_scratch_path(spark, "archive")
    )


def refilter_archive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply the current stop list to the archived findings without rereading the source bytes."""
    known_hashes = read_table(spark, tables, "known_hashes")
    return maintenance.refilter_archive(
        _read_archive(spark, tables),
        known_hashes,
        output or new_scratch_path(spark, "archive"),
    )


REFILTER_ARCHIVE_SQL = """
WITH placed AS (SELECT DISTINCT *, concat_ws('-', nullif(recursion_prefix, ''), byte_offset, upper(artifact_class), '')
                AS place FROM archived_findings),
     known AS (FROM placed WHERE artifact_class IN ('zip', 'gzip')
               AND artifact IN (SELECT lower(trim(md5, ' ')) FROM known_hashes WHERE verdict = 'ignore'))
SELECT f.* EXCLUDE (place) FROM placed f
ANTI JOIN known k ON f.path = k.path AND f.run_id = k.run_id AND starts_with(f.place, k.place)
"""


def build_stop_list(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the hash list, extended with payloads that occur in three or more cases."""
    known_hashes = read_table(spark, tables, "known_hashes")
    output = output or new_scratch_path(spark, "hashes")
    return maintenance.extend_stop_list(
        _read_archive(spark, tables),
        _read_catalogue(spark, tables),
        known_hashes,
        output,
    )


WIDESPREAD_PAYLOADS_SQL = f"""
WITH spread AS (SELECT artifact AS md5, count(DISTINCT path) AS n_images, count(DISTINCT case_id) AS n_cases
                FROM archived_findings LEFT JOIN disk_images USING (path) WHERE {_IS_PAYLOAD_SQL} GROUP BY ALL),
     listed AS (SELECT lower(trim(md5, ' ')) AS hash, verdict FROM known_hashes)
SELECT *, CASE WHEN md5 IN (SELECT hash FROM listed WHERE verdict = 'alert') THEN 'alert'
               WHEN md5 IN (SELECT hash FROM listed WHERE verdict = 'ignore') THEN 'listed' ELSE 'added' END AS outcome
FROM spread WHERE n_cases >= 3
"""


def compare_scans(spark: SparkSession, tables: str) -> DataFrame:
    """Diff the two most recent scans of each rescanned image."""
    return archive.compare_scans(_read_archive(spark, tables))


COMPARE_SCANS_SQL = """
WITH runs AS (SELECT path, run_id,
                     row_number() OVER (PARTITION BY path ORDER BY max(scanned_at) DESC, run_id DESC) AS age
              FROM archived_findings GROUP BY path, run_id),
     aged AS (SELECT DISTINCT * FROM archived_findings JOIN runs USING (path, run_id)
              WHERE path IN (SELECT path FROM runs WHERE age = 2))
SELECT path, recursion_prefix, byte_offset, artifact_class,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.artifact AS old_artifact, n.artifact AS new_artifact
FROM (FROM aged WHERE age = 2) o
FULL JOIN (FROM aged WHERE age = 1) n USING (path, recursion_prefix, byte_offset, artifact_class)
WHERE change_kind != 'changed' OR o.artifact IS DISTINCT FROM n.artifact
"""


def provenance_path(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each nested finding through its chain of parent containers."""
    return archive.provenance(
        archive.latest_findings(_read_archive(spark, tables), "artifact")
    )


PROVENANCE_PATH_SQL = f"""
WITH kept AS ({LATEST_FINDINGS_SQL}),
     layers AS (SELECT *, unnest(generate_series(1, len(parts) // 2))::INT AS layer
                FROM (SELECT *, string_split(recursion_prefix, '-') AS parts FROM kept))
SELECT f.path, f.recursion_prefix, f.byte_offset, f.artifact_class, layer,
       parts[2 * layer - 1]::BIGINT AS container_offset, lower(parts[2 * layer]) AS container_class,
       c.path IS NOT NULL AS container_found, c.artifact AS container_artifact
FROM layers f LEFT JOIN kept c
  ON c.path = f.path AND c.recursion_prefix = coalesce(array_to_string(parts[:2 * layer - 2], '-'), '')
 AND c.byte_offset = parts[2 * layer - 1]::BIGINT AND c.artifact_class = lower(parts[2 * layer])
"""


def case_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the archived findings by case and artifact class, with subtotals and a grand total."""
    findings = archive.latest_findings(_read_archive(spark, tables), "payload_size")
    return archive.case_totals(findings, _read_catalogue(spark, tables))


CASE_TOTALS_SQL = f"""
SELECT ['class', 'case', '', 'all'][grouping(case_id, artifact_class) + 1] AS total_level, case_id, artifact_class,
       count(*) AS n_findings, count(*) FILTER (recursion_prefix != '') AS n_nested, count(DISTINCT path) AS n_images,
       coalesce(sum(payload_size), 0)::BIGINT AS payload_bytes
FROM ({LATEST_FINDINGS_SQL}) LEFT JOIN disk_images USING (path)
GROUP BY ROLLUP (case_id, artifact_class) HAVING count(*) > 0
"""


def address_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find the address-dense regions of each image, which suggest mailboxes or address books."""
    return mailboxes.find_address_regions(
        archive.latest_emails(_read_archive(spark, tables))
    )


ADDRESS_REGIONS_SQL = f"""
WITH steps AS (SELECT *, byte_offset - lag(byte_offset) OVER (PARTITION BY path ORDER BY byte_offset) AS step
               FROM ({LATEST_EMAILS_SQL}) WHERE recursion_prefix = ''),
     numbered AS (SELECT *, count(*) FILTER (step > 4096) OVER (PARTITION BY path ORDER BY byte_offset) AS region
                  FROM steps)
SELECT path, min(byte_offset) AS first_offset, max(byte_offset) AS last_offset, count(*) AS n_hits,
       count(DISTINCT address) AS n_addresses
FROM numbered GROUP BY path, region HAVING n_hits >= 5
"""


def address_fragments(spark: SparkSession, tables: str) -> DataFrame:
    """Find archived addresses that are a prefix or suffix of a longer address on the same image."""
    return mailboxes.find_address_fragments(
        archive.image_addresses(_read_archive(spark, tables))
    )


ADDRESS_FRAGMENTS_SQL = f"""
WITH held AS ({IMAGE_ADDRESSES_SQL})
SELECT path, a.address AS fragment, first(b.address ORDER BY length(b.address) DESC, b.address) AS full_address,
       count(*) AS n_candidates
FROM held a JOIN held b USING (path)
WHERE a.address != b.address AND (starts_with(b.address, a.address) OR ends_with(b.address, a.address)) GROUP BY ALL
"""


def image_owners(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the likely owner of each archived image."""
    return mailboxes.infer_image_owners(
        archive.latest_emails(_read_archive(spark, tables))
    )


IMAGE_OWNERS_SQL = f"""
WITH counts AS (SELECT path, address, count(*) AS n FROM ({LATEST_EMAILS_SQL}) GROUP BY ALL)
SELECT path, first(address ORDER BY n DESC, address) AS owner_address, max(n) AS n_occurrences,
       max(n) / sum(n) AS owner_share
FROM (FROM counts QUALIFY 4 * count(*) OVER (PARTITION BY address) <= (SELECT count(DISTINCT path) FROM counts))
GROUP BY path
"""


def cross_case_artifacts(spark: SparkSession, tables: str) -> DataFrame:
    """Find addresses and payloads that occur in more than one case."""
    return correlation.find_cross_case_artifacts(
        _read_archive(spark, tables), _read_catalogue(spark, tables)
    )


CROSS_CASE_ARTIFACTS_SQL = f"""
SELECT if(artifact_class = 'email', 'address', 'payload') AS artifact_kind, lower(artifact) AS artifact,
       count(DISTINCT case_id) AS n_cases, count(DISTINCT path) AS n_images, min(scanned_at) AS first_seen_at,
       first(case_id ORDER BY scanned_at, case_id) AS first_case_id
FROM archived_findings f JOIN disk_images USING (path)
WHERE case_id IS NOT NULL AND f.artifact IS NOT NULL AND (artifact_class = 'email' OR {_IS_PAYLOAD_SQL})
GROUP BY 1, 2 HAVING n_cases >= 2
"""


def lookalike_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Find archived email domains that nearly match a watchlist domain, due to spoofing or corruption."""
    return watchlists.find_lookalike_domains(
        _read_archive(spark, tables), read_table(spark, tables, "watch_terms")
    )


LOOKALIKE_DOMAINS_SQL = f"""
WITH domains AS (SELECT string_split(address, '@')[-1] AS domain, count(DISTINCT address) AS n_addresses,
                        count(DISTINCT path) AS n_images FROM ({IMAGE_ADDRESSES_SQL}) GROUP BY ALL)
SELECT term_id, domain, levenshtein(term, domain)::INT AS edit_distance, n_addresses, n_images
FROM domains JOIN ({CLEAN_TERMS_SQL}) ON term_kind = 'domain' AND levenshtein(term, domain) IN (1, 2)
"""


def resolve_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Group archived and partner lab addresses by person, across spellings, tags, providers and truncated forms."""
    return identities.resolve_identities(
        _read_archive(spark, tables), read_table(spark, tables, "partner_hits")
    )


def review_order(spark: SparkSession, tables: str) -> DataFrame:
    """Select the five images per case to review first in order to cover the most distinct addresses."""
    return correlation.rank_images_for_review(
        _read_archive(spark, tables), _read_catalogue(spark, tables)
    )
