"""Query plans over whole evidence files and plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorsift.common.scratch import new_scratch_path
from sectorsift.functions.addresses import ADDRESS
from sectorsift.jobs import folder_scan, rescan
from sectorsift.jobs.payload_store import PayloadStore
from sectorsift.operators import deep, excerpts, extract, payloads, scan
from sectorsift.sources.tables import read_repartitioned, read_table

SCANNER_SETTINGS = (("email",), ("email", "gzip"), ("email", "zip"), ("gzip", "zip"))


def _read_evidence_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "evidence_files")


def _extract_addresses_sql(key: str, source_sql: str) -> str:
    return f"""
    WITH parts AS (SELECT *, regexp_extract_all(text, '{ADDRESS}') AS hits,
                          regexp_split_to_array(text, '{ADDRESS}') AS gaps FROM ({source_sql})),
         hits AS (SELECT {key}, generate_subscripts(hits, 1) AS n, unnest(hits) AS address, unnest(gaps) AS gap
                  FROM parts)
    SELECT {key}, (sum(strlen(gap) + strlen(address)) OVER (PARTITION BY {key} ORDER BY n) - strlen(address))::BIGINT
           AS byte_offset, address
    FROM hits WHERE address IS NOT NULL
    """


def scan_evidence(spark: SparkSession, tables: str) -> DataFrame:
    """Scan the evidence files table for addresses and containers, up to eight layers deep."""
    return scan.scan_contents(_read_evidence_files(spark, tables))


def extract_emails(spark: SparkSession, tables: str) -> DataFrame:
    """Extract email addresses and their byte offsets from the raw bytes of the evidence files."""
    return extract.extract_emails(
        _read_evidence_files(spark, tables), ["path"], "content"
    )


EXTRACT_EMAILS_SQL = _extract_addresses_sql(
    "path",
    r"SELECT path, regexp_replace(content::VARCHAR, '\\x..', ' ', 'g') AS text FROM evidence_files",
)


def extract_emails_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract email addresses and their UTF-8 byte offsets from documents and web pages."""
    documents = read_table(spark, tables, "documents").select(
        lit("documents"), "doc_id", "text"
    )
    pages = read_table(spark, tables, "pages").select(lit("pages"), "page_id", "html")
    texts = documents.union(pages).toDF("source_table", "row_id", "text")
    return extract.extract_emails(texts, ["source_table", "row_id"], "text")


EXTRACT_EMAILS_TEXT_SQL = _extract_addresses_sql(
    "source_table, row_id",
    "SELECT 'documents' AS source_table, doc_id AS row_id, text FROM documents "
    "UNION ALL SELECT 'pages', page_id, html FROM pages",
)


def extract_emails_utf16(spark: SparkSession, tables: str) -> DataFrame:
    """Extract UTF-16 encoded email addresses, which the single-byte scanner misses."""
    return excerpts.extract_emails_utf16(_read_evidence_files(spark, tables))


def email_context(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each address with 16 bytes of context on either side for analyst review."""
    return excerpts.extract_email_context(_read_evidence_files(spark, tables))


def fetch_located_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the byte ranges requested by analysts, decompressing any enclosing containers."""
    return excerpts.fetch_located_bytes(
        read_table(spark, tables, "byte_requests"), _read_evidence_files(spark, tables)
    )


def carve_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Try to decompress the stream at each signature and report the outcome, payload size and MD5."""
    return payloads.carve_payloads(
        _read_evidence_files(spark, tables), with_bytes=False
    )


def drop_empty_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Keep only the carved containers that have a non-empty payload or failed to decompress."""
    return payloads.drop_empty_payloads(carve_payloads(spark, tables))


def select_scanners(spark: SparkSession, tables: str) -> DataFrame:
    """Compare findings across four scanner configurations; the scan does not recurse into disabled container classes."""
    return scan.compare_scanners(_read_evidence_files(spark, tables), SCANNER_SETTINGS)


def scan_all_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Return findings nested beyond the standard depth limit, up to 32 layers deep."""
    return deep.scan_deep_layers(_read_evidence_files(spark, tables))


def container_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the outcomes of all containers the scan encounters, including those it drops silently."""
    return payloads.count_container_outcomes(_read_evidence_files(spark, tables))


def expansion_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the total expansion of each top-level container to detect decompression bombs."""
    return payloads.compute_expansion_totals(scan_evidence(spark, tables))


def checksum_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Find containers that fail checksum validation; their payload MD5 may not match the original file's."""
    return payloads.find_checksum_failures(_read_evidence_files(spark, tables))


def disguised_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Find files that are or contain compressed data but whose names do not indicate it."""
    return payloads.find_disguised_archives(_read_evidence_files(spark, tables))


def write_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Scan the evidence files and write a text report with one line per finding."""
    return folder_scan.write_report(
        scan_evidence(spark, tables), output or new_scratch_path(spark, "report")
    )


def export_payloads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Carve all payloads into a content-addressed store, deduplicated by hash."""
    return PayloadStore(spark, output or new_scratch_path(spark, "payloads")).export(
        _read_evidence_files(spark, tables)
    )


def rescan_changed_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Create the findings table from a full scan if it does not exist, then merge in later file changes."""
    table = rescan.findings_table(spark, output or new_scratch_path(spark, "findings"))
    if not table.exists():
        table.replace(scan_evidence(spark, tables))
    rescan.merge_file_changes(table, read_table(spark, tables, "file_changes"))
    return table.read()
