"""Test plans against their reference SQL where available, and test all plans on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from sectorsift.cli import get_plan_registry
from sectorsift.plans import archive, evidence, images, listings, logs, networks
from tests.helpers import assert_matches_sql, rows_of
from tests.odd_tables import write_tables

PLANS_WITH_SQL = {
    listings.file_ranges: listings.FILE_RANGES_SQL,
    listings.total_bytes: listings.TOTAL_BYTES_SQL,
    listings.limit_files: listings.LIMIT_FILES_SQL,
    listings.limit_bytes: listings.LIMIT_BYTES_SQL,
    listings.plan_scan_runs: listings.PLAN_SCAN_RUNS_SQL,
    listings.listing_changes: listings.LISTING_CHANGES_SQL,
    listings.scan_backlog: listings.SCAN_BACKLOG_SQL,
    evidence.extract_emails: evidence.EXTRACT_EMAILS_SQL,
    evidence.extract_emails_text: evidence.EXTRACT_EMAILS_TEXT_SQL,
    images.ingest_ranges: images.INGEST_RANGES_SQL,
    images.scan_errors: images.SCAN_ERRORS_SQL,
    images.conflicting_reads: images.CONFLICTING_READS_SQL,
    images.image_gaps: images.IMAGE_GAPS_SQL,
    logs.load_reports: logs.LOAD_REPORTS_SQL,
    logs.audit_runs: logs.AUDIT_RUNS_SQL,
    archive.compact_archive: archive.LATEST_FINDINGS_SQL,
    archive.refilter_archive: archive.REFILTER_ARCHIVE_SQL,
    archive.build_stop_list: archive.WIDESPREAD_PAYLOADS_SQL,
    archive.compare_scans: archive.COMPARE_SCANS_SQL,
    archive.provenance_path: archive.PROVENANCE_PATH_SQL,
    archive.case_totals: archive.CASE_TOTALS_SQL,
    archive.address_regions: archive.ADDRESS_REGIONS_SQL,
    archive.address_fragments: archive.ADDRESS_FRAGMENTS_SQL,
    archive.image_owners: archive.IMAGE_OWNERS_SQL,
    archive.cross_case_artifacts: archive.CROSS_CASE_ARTIFACTS_SQL,
    archive.lookalike_domains: archive.LOOKALIKE_DOMAINS_SQL,
    networks.linked_images: networks.LINKED_IMAGES_SQL,
    networks.similar_images: networks.SIMILAR_IMAGES_SQL,
    networks.address_neighbours: networks.ADDRESS_NEIGHBOURS_SQL,
}
EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "total_bytes": [("/", 0, 0)],
    "approx_distinct_artifacts": [(None, 0, 0, 0)],
    "sample_triage": [(kind, 0, 0, 0, 0) for kind in ("email", "gzip", "zip")],
}


def run_plans_concurrently(plans, spark, tables) -> dict:
    """Run the plans in a thread pool, since small Spark jobs are latency-bound, and return a future per plan."""
    with ThreadPoolExecutor(6) as pool:
        return {
            plan: pool.submit(lambda plan=plan: plan(spark, tables).toArrow())
            for plan in plans
        }


def check_against_sql(spark, tables, subtests) -> None:
    for plan, future in run_plans_concurrently(PLANS_WITH_SQL, spark, tables).items():
        with subtests.test(plan.__name__):
            assert_matches_sql(future.result(), PLANS_WITH_SQL[plan], tables)


def test_plans_match_reference_sql(spark, tables, subtests):
    check_against_sql(spark, tables, subtests)


def test_plans_match_reference_sql_without_broadcasts(
    spark, handmade_tables, as_if_large, subtests
):
    check_against_sql(spark, handmade_tables, subtests)


def test_plans_handle_empty_tables(spark, tmp_path, subtests):
    for plan, future in run_plans_concurrently(
        get_plan_registry().values(), spark, write_tables(tmp_path, {})
    ).items():
        with subtests.test(plan.__name__):
            assert sorted(
                rows_of(future.result())
            ) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(plan.__name__, [])
