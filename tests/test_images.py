"""Tests that compare the disk image plans with the brute-force reference scanner."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sectorsift.jobs import ingest
from sectorsift.jobs.resumable import ResumableScan
from sectorsift.operators import watchlists
from sectorsift.operators.images import (
    FOLLOWED,
    drop_bookkeeping_rows,
    scan_images,
    scan_tiles,
)
from sectorsift.operators.reads import RANGE_KEY, find_image_gaps
from sectorsift.operators.tiles import Tiling
from sectorsift.plans import images
from sectorsift.sources.store import StoredTable
from sectorsift.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.brute_force import image_findings, range_findings
from tests.builders import (
    GZIP_HEADER,
    MESSAGE,
    at,
    split_into_reads,
    deflate,
    make_gzip,
    make_mailbox,
    make_zip,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    group_rows,
    rows_of,
    table_rows,
)

SMALL_TILES = Tiling(size=700, before=1100, after=1100)


def get_image_reads(tables):
    return table_rows(tables, "image_ranges")


def get_email_findings(tables):
    return [
        row._replace(artifact=row.artifact.lower())
        for row in image_findings(tables)
        if row.kind == "email"
    ]


def group_hash_entries(tables, verdict):
    entries = [
        entry
        for entry in table_rows(tables, "known_hashes")
        if entry.md5 and entry.verdict == verdict
    ]
    return group_rows(entries, lambda entry: entry.md5.strip(" ").lower())


def find_keyword_hits(tables):
    return [
        (term_id, path, buffer.prefix, buffer.base + match.start(), buffer.depth)
        for path, start, data in brute_force.merge_contiguous_ranges(
            get_image_reads(tables)
        )
        for buffer in brute_force.extract_buffers(data, start)
        for term_id, term in brute_force.terms(tables, "keyword")
        for match in re.finditer(
            b"(?=%s)" % re.escape(term.encode()), buffer.data, re.IGNORECASE
        )
    ]


def test_scan_images(spark, tables):
    assert_same_rows(images.scan_images(spark, tables), image_findings(tables))


def test_small_tiles_produce_same_findings(spark, tables, as_if_large):
    assert_same_rows(
        scan_images(read_table(spark, tables, "image_ranges"), tiling=SMALL_TILES),
        image_findings(tables),
    )


def test_findings_spanning_many_tiles_are_not_truncated(spark):
    # Synthetic streams, headers and concatenated addresses that span hundreds of tiles.
    image_contents = {
        "stream": make_zip(make_gzip(make_mailbox(2000)) + bytes(9000)),
        "name": make_gzip(MESSAGE, flags=8, fields=b"\xff" * 60_000 + b"\0"),
        "empty blocks": GZIP_HEADER + b"\0\0\0\xff\xff" * 12_000 + deflate(MESSAGE),
        "glued": b"a" + b"@b.cc" * 12_000 + b" z@example.org",
        "endless name": make_gzip(b"", flags=8)[:10] + b"\xff" * 50_000,
    }
    rng = random.Random(5)
    reads = [
        read
        for image in image_contents.items()
        for read in split_into_reads(*image, [1, 5000, 333], 2**32 - 7)
    ]
    reads += [
        read
        for read in split_into_reads("gap", make_gzip(make_mailbox(2000)), [3600])
        if read[1] != 36_000
    ]
    rng.shuffle(reads)
    scanned_df = scan_tiles(
        make_df(spark, "image_ranges", reads + reads[::3]), tiling=SMALL_TILES
    )
    assert_same_rows(drop_bookkeeping_rows(scanned_df), brute_force.scan_reads(reads))
    lookahead_sizes = {
        row.payload_size
        for row in rows_of(scanned_df)
        if row.artifact_class == FOLLOWED
    }
    # Smaller lookahead sizes are estimates from the first follow-up pass.
    assert {size for size in lookahead_sizes if size >= 3600} == {3600, 18_000, 90_000}


def test_rejects_margins_too_small_for_exact_results(spark):
    with pytest.raises(ValueError):
        scan_images(make_df(spark, "image_ranges", []), tiling=Tiling(after=100))


def test_scan_recursive(spark, tables):
    expected = [
        (*row, start)
        for (_, start), findings in range_findings(tables).items()
        for row in findings
    ]
    assert_same_rows(images.scan_recursive(spark, tables), expected)


def test_absolute_offsets(spark, handmade_tables):
    rows_with_location = [
        (*row, brute_force.format_location(row.prefix, row.offset))
        for row in image_findings(handmade_tables)
    ]
    expected = [(*row, int(row[-1].split("-")[0])) for row in rows_with_location]
    assert_same_rows(images.absolute_offsets(spark, handmade_tables), expected)


def test_range_report(spark, tables):
    def finding_sort_key(row):
        return [
            int(offset)
            for offset in brute_force.format_location(row.prefix, row.offset).split(
                "-"
            )[::2]
        ]

    errors_by_range = {
        (row.path, row.offset): [row]
        for row in brute_force.find_unreadable_ranges(get_image_reads(tables))
    }
    findings_by_range = range_findings(tables) | errors_by_range
    expected = [
        (
            *key,
            "".join(
                brute_force.format_report_line(row) + "\n"
                for row in sorted(findings, key=finding_sort_key)
            ),
        )
        for key, findings in findings_by_range.items()
    ]
    assert_same_rows(images.range_report(spark, tables), expected)


def test_find_containers(spark, tables):
    range_keys_by_path = group_rows(range_findings(tables), lambda key: key[0])
    expected = [
        (
            path,
            base + offset,
            kind,
            max(
                start for _, start in range_keys_by_path[path] if start <= base + offset
            ),
        )
        for path, base, data in brute_force.merge_contiguous_ranges(
            get_image_reads(tables)
        )
        for offset, kind in brute_force.find_signatures(data)
    ]
    containers_df = images.find_containers(spark, tables)
    assert_same_rows(containers_df, expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(containers_df))


def test_range_entropy(spark, tables):
    expected = []
    for key, data in brute_force.get_range_contents(get_image_reads(tables)).items():
        if data:
            entropy = sum(
                n / len(data) * math.log2(len(data) / n) for n in Counter(data).values()
            )
            area_kind = "dense" if entropy > 7.5 else "mixed" if entropy else "blank"
            expected.append((*key, len(set(data)), entropy, area_kind))
    assert_same_rows(images.range_entropy(spark, tables), expected)


def test_gaps_are_not_split_at_block_boundaries(spark, handmade_tables):
    reads_df, catalog_df = (
        read_table(spark, handmade_tables, name)
        for name in ("image_ranges", "disk_images")
    )
    assert_matches_sql(
        find_image_gaps(reads_df, catalog_df, block_bytes=7),
        images.IMAGE_GAPS_SQL,
        handmade_tables,
    )


def test_boundary_losses(spark, tables):
    image_artifacts = {
        row[:4]: row.artifact for row in image_findings(tables) if row.kind != "error"
    }
    range_artifacts = {
        row[:4]: row.artifact
        for findings in range_findings(tables).values()
        for row in findings
    }
    effects = {
        (True, False): "lost",
        (False, True): "invented",
        (True, True): "altered",
    }
    expected = [
        (
            *key,
            effects[key in image_artifacts, key in range_artifacts],
            image_artifacts.get(key),
            range_artifacts.get(key),
        )
        for key in image_artifacts | range_artifacts
        if image_artifacts.get(key) != range_artifacts.get(key)
    ]
    assert_same_rows(images.boundary_losses(spark, tables), expected)


def test_image_summary(spark, tables):
    bytes_by_path = Counter()
    for (path, _), data in brute_force.get_range_contents(
        get_image_reads(tables)
    ).items():
        bytes_by_path[path] += len(data or b"")
    findings = group_rows(image_findings(tables), lambda row: (row.path, row.kind))
    expected = []
    for path, size in bytes_by_path.items():
        emails, containers = (
            findings[path, "email"],
            findings[path, "zip"] + findings[path, "gzip"],
        )
        counts = (
            len(emails),
            len({row.artifact.lower() for row in emails}),
            len(containers),
        )
        max_depth = max((row.depth for row in emails + containers), default=None)
        n_failed = sum(not row.size for row in containers)
        expected.append(
            (path, size, len(findings[path, "error"]), *counts, n_failed, max_depth)
        )
    assert_same_rows(images.image_summary(spark, tables), expected)


def test_email_histogram(spark, tables):
    expected = [
        (
            address,
            address.split("@")[1],
            len(rows),
            sum(row.depth > 0 for row in rows),
            len({row.path for row in rows}),
        )
        for address, rows in group_rows(
            get_email_findings(tables), lambda row: row.artifact
        ).items()
    ]
    assert_same_rows(images.email_histogram(spark, tables), expected)


def test_top_domains(spark, tables):
    case_id_by_path = {
        image.path: image.case_id for image in table_rows(tables, "disk_images")
    }
    expected = []
    for case_id, emails in group_rows(
        get_email_findings(tables), lambda row: case_id_by_path.get(row.path)
    ).items():
        domains = group_rows(
            (row.artifact for row in emails), lambda address: address.split("@")[1]
        )
        top_domains = sorted(
            domains,
            key=lambda domain: (
                -len(set(domains[domain])),
                -len(domains[domain]),
                domain,
            ),
        )[:10]
        expected += [
            (case_id, name, n + 1, len(set(domains[name])), len(domains[name]))
            for n, name in enumerate(top_domains)
        ]
    assert_same_rows(images.top_domains(spark, tables), expected)


def test_hidden_addresses(spark, tables):
    expected = [
        (
            *key,
            len(rows),
            min(row.depth for row in rows),
            min(int(row.prefix.split("-")[0]) for row in rows),
        )
        for key, rows in group_rows(
            get_email_findings(tables), lambda row: (row.path, row.artifact)
        ).items()
        if all(row.depth for row in rows)
    ]
    assert_same_rows(images.hidden_addresses(spark, tables), expected)


def test_fingerprint_payloads(spark, tables):
    expected = []
    for md5, rows in group_rows(
        (row for row in image_findings(tables) if row.size), lambda row: row.artifact
    ).items():
        kind_counts = Counter(row.kind for row in rows)
        occurrence_stats = len({row.path for row in rows}), min(
            row.depth for row in rows
        )
        expected.append(
            (
                md5,
                rows[0].size,
                kind_counts["zip"],
                kind_counts["gzip"],
                *occurrence_stats,
            )
        )
    assert_same_rows(images.fingerprint_payloads(spark, tables), expected)


def test_label_failed_payloads(spark, tables):
    expected = []
    for failed_container in (
        row for row in image_findings(tables) if "zip" in row.kind and not row.size
    ):
        kind_counts = Counter(
            row.kind
            for row in image_findings(tables)
            if brute_force.is_inside(row, failed_container)
        )
        expected.append(
            (
                *failed_container[:5],
                kind_counts["email"],
                kind_counts["zip"] + kind_counts["gzip"],
            )
        )
    assert_same_rows(images.label_failed_payloads(spark, tables), expected)


def test_drop_known_payloads(spark, tables):
    ignored_hashes = group_hash_entries(tables, "ignore")
    known_payloads = [
        row
        for row in image_findings(tables)
        if row.size and row.artifact in ignored_hashes
    ]
    expected = [
        row
        for row in image_findings(tables)
        if not any(
            row == payload or brute_force.is_inside(row, payload)
            for payload in known_payloads
        )
    ]
    assert known_payloads
    assert_same_rows(images.drop_known_payloads(spark, tables), expected)


def test_alert_payload_hits(spark, tables):
    alerts_by_hash = group_hash_entries(tables, "alert")
    expected = [
        (
            *row[:5],
            row.size,
            ",".join(
                sorted(
                    {entry.set_name for entry in alerts_by_hash[row.artifact]} - {None}
                )
            ),
        )
        for row in image_findings(tables)
        if row.size and row.artifact in alerts_by_hash
    ]
    assert_same_rows(images.alert_payload_hits(spark, tables), expected)


def test_watchlist_hits(spark, tables):
    hits = brute_force.match_watchlist(tables, image_findings(tables))
    assert_same_rows(
        images.watchlist_hits(spark, tables),
        [(term_id, *row[:3], row.artifact) for term_id, row in hits],
    )


def test_scan_keywords(spark, tables):
    assert_same_rows(images.scan_keywords(spark, tables), find_keyword_hits(tables))


def test_large_keyword_list_is_matched_by_prefix(spark, handmade_tables):
    reads_df, terms_df = (
        read_table(spark, handmade_tables, name)
        for name in ("image_ranges", "watch_terms")
    )
    hits_df = watchlists.scan_keywords(
        reads_df, terms_df, SMALL_TILES, automaton_bytes=20
    )
    assert_same_rows(hits_df, find_keyword_hits(handmade_tables))


def test_prior_sightings(spark, tables):
    def get_artifact_key(kind, artifact):
        if kind == "email" and artifact:
            return "address", artifact.lower()
        return (
            ("payload", artifact)
            if "zip" in kind and re.fullmatch("[0-9a-f]{32}", artifact or "")
            else None
        )

    archived_by_key = group_rows(
        table_rows(tables, "archived_findings"),
        lambda row: get_artifact_key(row.artifact_class, row.artifact),
    )
    expected = [
        (
            path,
            *key,
            len(rows),
            len({row.path for row in archived_by_key[key]}),
            min(row.scanned_at for row in archived_by_key[key]),
        )
        for (path, key), rows in group_rows(
            image_findings(tables), lambda row: (row.path, get_artifact_key(*row[3:5]))
        ).items()
        if key and key in archived_by_key
    ]
    assert_same_rows(images.prior_sightings(spark, tables), expected)


def test_resumed_scan_matches_uninterrupted_scan(spark, tables):
    expected = []
    for key, data in brute_force.get_range_contents(get_image_reads(tables)).items():
        kind_counts = Counter(row.kind for row in range_findings(tables).get(key, []))
        counts = kind_counts["email"], kind_counts["zip"] + kind_counts["gzip"]
        expected.append((*key, "done" if data else "failed", len(data or b""), *counts))
    assert_same_rows(images.resume_scan(spark, tables), expected)


def test_resuming_after_interrupted_write_creates_no_duplicates(
    spark, handmade_tables, tmp_path
):
    reads_df = read_table(spark, handmade_tables, "image_ranges")
    job = ResumableScan(spark, str(tmp_path))
    assert job.run(reads_df, n_slices=4, stop_after=3) == 3
    (tmp_path / "000002-append" / "_SUCCESS").unlink()
    assert 0 < job.progress().count() < len(range_findings(handmade_tables))
    assert job.run(reads_df, n_slices=2) == 2
    assert job.run(reads_df) == 0
    expected = [
        (*row, start)
        for (_, start), findings in range_findings(handmade_tables).items()
        for row in findings
    ]
    assert_same_rows(job.findings(), expected)


def test_failed_range_is_retried_when_valid_read_arrives(spark, tmp_path):
    job = ResumableScan(spark, str(tmp_path))
    failed_reads = [("a", 0, 10, None, "timeout", at(1))]
    for reads, n_slices, expected_progress in [
        (failed_reads, 1, ("failed", 0, 0, 0)),
        (
            [*failed_reads, ("a", 0, 10, b"ann@ex.org", None, at(2))],
            1,
            ("done", 10, 1, 0),
        ),
        (
            [*failed_reads, ("a", 0, 10, b"ann@ex.org", None, at(2))],
            0,
            ("done", 10, 1, 0),
        ),
    ]:
        assert job.run(make_df(spark, "image_ranges", reads)) == n_slices
        assert_same_rows(job.progress(), [("a", 0, *expected_progress)])


def test_single_read_ranges_are_ingested_without_shuffle(spark, tmp_path, monkeypatch):
    executed_plans = []
    original_replace = StoredTable.replace
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda *args: executed_plans.append(get_executed_plan(args[1]))
        or original_replace(*args),
    )
    ingest.ingest_ranges(
        make_df(spark, "image_ranges", split_into_reads("a", make_mailbox(9), [99])),
        str(tmp_path),
    )
    assert executed_plans and "hashpartitioning" not in executed_plans[0]


def test_ingest_is_incremental_and_idempotent(spark, tmp_path):
    first_batch = [
        ("a", 0, 2, b"v1", None, at(1)),
        ("a", 2, 2, b"v2", None, at(2)),
        ("a", 4, 2, b"x", "short", at(1)),
    ]
    second_batch = [
        ("a", 0, 2, b"v3", None, at(3)),
        ("a", 2, 2, b"v0", None, at(0)),
        ("a", 0, 2, None, None, at(4)),
    ]
    for batch in (first_batch, first_batch, first_batch + second_batch, second_batch):
        ingest.ingest_ranges(make_df(spark, "image_ranges", batch), str(tmp_path))
    clean_table = StoredTable(
        spark, f"{tmp_path}/clean", SCHEMAS["image_ranges"], RANGE_KEY
    )
    quarantine_table = StoredTable(
        spark, f"{tmp_path}/quarantine", f"{SCHEMAS['image_ranges']}, reason string"
    )
    assert_same_rows(clean_table.read(), [second_batch[0], first_batch[1]])
    assert_same_rows(
        quarantine_table.read(),
        [(*first_batch[2], "wrong_length"), (*second_batch[2], "no_content")],
    )
