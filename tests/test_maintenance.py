"""Tests for the stored output and idempotency of the maintenance jobs."""

from __future__ import annotations

from collections import Counter

from sectorsift.jobs import maintenance
from sectorsift.plans import archive, logs
from sectorsift.sources.store import StoredTable
from sectorsift.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows, rows_of, table_rows


def test_compact_archive_in_place_is_idempotent(spark, handmade_tables, tmp_path):
    compacted_df = archive.compact_archive(spark, handmade_tables, str(tmp_path))
    assert_same_rows(
        maintenance.compact_archive(compacted_df, str(tmp_path)), compacted_df
    )


def test_refilter_archive_is_idempotent(spark, handmade_tables, tmp_path):
    filtered_df = archive.refilter_archive(spark, handmade_tables, str(tmp_path))
    known_hashes_df = read_table(spark, handmade_tables, "known_hashes")
    assert_same_rows(
        maintenance.refilter_archive(filtered_df, known_hashes_df, str(tmp_path)),
        filtered_df,
    )


def test_widespread_payloads_are_added_to_stop_list_once(
    spark, handmade_tables, tmp_path
):
    new_entries = [(letter * 32, "ignore", "widespread") for letter in "cd"]
    for _ in range(2):
        archive.build_stop_list(spark, handmade_tables, str(tmp_path))
        stored_df = StoredTable(spark, str(tmp_path), SCHEMAS["known_hashes"]).read()
        assert_same_rows(
            stored_df, table_rows(handmade_tables, "known_hashes") + new_entries
        )


def test_malformed_report_lines_are_quarantined_with_reason(
    spark, handmade_tables, tmp_path
):
    logs.load_reports(spark, handmade_tables, str(tmp_path))
    schema = "run_id bigint, log_name string, line_no bigint, reason string"
    quarantined_rows = rows_of(
        StoredTable(spark, f"{tmp_path}/quarantine", schema).read().filter("run_id = 1")
    )
    assert (1, "worker-1", 10, "bad_address") in quarantined_rows
    assert Counter(row.reason for row in quarantined_rows) == {
        "wrong_field_count": 3,
        "empty_field": 1,
        "bad_place": 1,
        "unknown_class": 1,
        "bad_address": 1,
        "bad_payload_label": 1,
    }
