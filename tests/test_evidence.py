"""Tests that validate the whole-file plans against the brute-force reference scanner."""

from __future__ import annotations

import random
import re
import zlib

import pytest

from sectorsift.functions.descent import ScanRules
from sectorsift.jobs import rescan
from sectorsift.jobs.payload_store import PayloadStore
from sectorsift.operators import deep, excerpts, extract, payloads, scan
from sectorsift.plans import evidence
from sectorsift.sources.store import StoredTable, publish_text
from sectorsift.sources.tables import read_table
from tests import brute_force
from tests.brute_force import read_file_contents, file_findings
from tests.builders import MESSAGE, make_gzip, make_mailbox, md5, make_zip
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    group_rows,
    rows_of,
    table_rows,
)


def get_expected_buffers(tables):
    return [
        (path, buffer)
        for path, data in read_file_contents(tables).items()
        for buffer in brute_force.extract_buffers(data)
    ]


def get_expected_carved_files(tables):
    for path, data in read_file_contents(tables).items():
        for offset, kind in brute_force.find_signatures(data):
            status, payload = brute_force.unpack(data, offset, kind)
            fingerprint = (
                (len(payload), md5(payload)) if status == "ok" else (None, None)
            )
            yield path, offset, kind, status, *fingerprint, payload


def get_expected_byte_responses(tables):
    files = read_file_contents(tables)

    def resolve_request(path, location, n_bytes):
        if (
            n_bytes is None
            or n_bytes < 0
            or not re.fullmatch("([0-9]{1,18}-G?ZIP-)*[0-9]{1,18}", location or "")
        ):
            return "bad_request", None
        if path not in files:
            return "no_file", None
        data = files[path]
        parts = location.lower().split("-")
        for container in zip(map(int, parts[::2]), parts[1::2]):
            if container not in brute_force.find_signatures(data):
                return "no_container", None
            data = brute_force.unpack(data, *container)[1]
        return "ok", data[int(parts[-1]) :][:n_bytes].hex()

    return [
        (request_id, *resolve_request(*request))
        for request_id, *request in table_rows(tables, "byte_requests")
    ]


def test_scan(spark, tables):
    assert_same_rows(evidence.scan_evidence(spark, tables), file_findings(tables))


def test_string_content_is_scanned_as_utf8_bytes(spark):
    text_df = spark.createDataFrame(
        [("a", "é ann@example.com"), ("b", None)], "path string, content string"
    )
    assert rows_of(scan.scan_contents(text_df)) == [
        ("a", "", 3, "email", "ann@example.com", 0, None)
    ]


def test_scan_all_layers(spark, tables):
    files = read_file_contents(tables)
    findings = [
        row
        for path, data in files.items()
        for row in brute_force.scan(path, data, max_depth=32)
    ]
    assert_same_rows(
        evidence.scan_all_layers(spark, tables),
        [row for row in findings if row.depth > 8],
    )


def test_deep_scan_reports_duplicate_payloads_at_every_location(spark, as_if_large):
    data = b"deep@example.org " + make_gzip(MESSAGE)[:31]
    for _ in range(7):
        data = (make_gzip(data + b" " * 999) + b" here@example.org ") * 2
    files_df = make_df(
        spark, "evidence_files", [("a", None, data), ("b", None, b"x" + data)]
    )
    expected = brute_force.scan("a", data, max_depth=7) + brute_force.scan(
        "b", b"x" + data, max_depth=7
    )
    findings_df = deep.scan_deep_layers(
        files_df, max_depth=7, rules=ScanRules(max_depth=2)
    )
    assert_same_rows(findings_df, [row for row in expected if row.depth > 2])


def test_select_scanners(spark, tables):
    expected = [
        (",".join(scanners), *finding)
        for scanners in evidence.SCANNER_SETTINGS
        for path, data in read_file_contents(tables).items()
        for finding in brute_force.scan(path, data, scanners=scanners)
    ]
    assert_same_rows(evidence.select_scanners(spark, tables), expected)


def test_rejects_unknown_scanner(spark):
    with pytest.raises(ValueError, match="rar"):
        scan.compare_scanners(make_df(spark, "evidence_files", []), [["email", "rar"]])


def test_carve_payloads(spark, tables):
    expected = [row[:-1] for row in get_expected_carved_files(tables)]
    assert_same_rows(evidence.carve_payloads(spark, tables), expected)
    assert_same_rows(
        evidence.drop_empty_payloads(spark, tables),
        [row for row in expected if row[3:5] != ("ok", 0)],
    )


def test_carving_returns_complete_and_partial_payloads(spark, handmade_tables):
    files_df = read_table(spark, handmade_tables, "evidence_files")
    assert_same_rows(
        payloads.carve_payloads(files_df), get_expected_carved_files(handmade_tables)
    )


def test_native_extraction_matches_reference_regex_on_fuzzed_input(spark):
    rng = random.Random(3)
    tokens = [
        b"@",
        b".",
        b"a",
        b"bc",
        b"1",
        b"_",
        b"\n",
        b"\xff",
        b"\x85",
        b"@b.cc",
        b"@b.cc",
        b"x" * 63,
        b"y." * 126,
    ]
    files = [
        (str(n), None, b"".join(rng.choices(tokens, k=rng.randrange(60))))
        for n in range(3000)
    ]
    emails_df = extract.extract_emails(
        make_df(spark, "evidence_files", files), ["path"], "content"
    )
    assert_same_rows(
        emails_df,
        [
            (path, *hit)
            for path, _, data in files
            for hit in brute_force.addresses(data)
        ],
    )


def test_native_extraction_plan_has_no_window_or_sort(spark, handmade_tables):
    assert not re.search(
        "Window|Sort",
        get_executed_plan(evidence.extract_emails(spark, handmade_tables)),
    )


def test_email_context(spark, tables):
    expected = [
        (
            path,
            buffer.prefix,
            start,
            address,
            buffer.data[:start][-16:].hex(),
            buffer.data[end : end + 16].hex(),
        )
        for path, buffer in get_expected_buffers(tables)
        for start, address in brute_force.addresses(buffer.data)
        for end in [start + len(address)]
    ]
    assert_same_rows(evidence.email_context(spark, tables), expected)


def test_extract_emails_utf16(spark, tables):
    utf16_pattern = rb"(?:[A-Za-z0-9._%+-]\0){1,64}@\0(?:[A-Za-z0-9.-]\0){1,253}\.\0(?:[A-Za-z]\0){2,24}"
    expected = [
        (path, buffer.prefix, match.start(), match[0].decode("utf-16-le"))
        for path, buffer in get_expected_buffers(tables)
        for match in re.finditer(utf16_pattern, buffer.data)
    ]
    assert_same_rows(evidence.extract_emails_utf16(spark, tables), expected)


def test_fetch_located_bytes(spark, tables):
    assert_same_rows(
        evidence.fetch_located_bytes(spark, tables), get_expected_byte_responses(tables)
    )


def test_requests_for_one_file_can_be_split_into_batches(
    spark, handmade_tables, as_if_large
):
    requests_df, files_df = (
        read_table(spark, handmade_tables, name)
        for name in ("byte_requests", "evidence_files")
    )
    assert_same_rows(
        excerpts.fetch_located_bytes(requests_df, files_df, bundle_size=2),
        get_expected_byte_responses(handmade_tables),
    )


def test_container_outcomes(spark, tables):
    outcomes = [
        (buffer.depth, kind, *brute_force.outcome(buffer.data, offset, kind), path)
        for path, buffer in get_expected_buffers(tables)
        for offset, kind in brute_force.find_signatures(buffer.data)
    ]
    expected = [
        (
            *key,
            len(rows),
            len({row[5] for row in rows}),
            rows[0][3] and sum(len(row[4]) for row in rows),
        )
        for key, rows in group_rows(outcomes, lambda row: row[:3]).items()
    ]
    assert_same_rows(evidence.container_outcomes(spark, tables), expected)


def test_outcome_counts_include_stop_listed_containers(spark):
    files_df = make_df(spark, "evidence_files", [("a", None, make_gzip(MESSAGE) * 2)])
    outcomes_df = payloads.count_container_outcomes(
        files_df, ScanRules(stop_hashes=frozenset({md5(MESSAGE)}))
    )
    assert rows_of(outcomes_df) == [(0, "gzip", "known", 2, 1, 2 * len(MESSAGE))]


def test_expansion_totals(spark, tables):
    expected = []
    for findings in group_rows(file_findings(tables), lambda row: row.path).values():
        for root in (row for row in findings if row.depth == 0 and row.kind != "email"):
            tree = [root] + [
                row for row in findings if brute_force.is_inside(row, root)
            ]
            containers = [row for row in tree if row.kind != "email"]
            totals = (
                len(containers),
                len(tree) - len(containers),
                max(row.depth for row in tree),
            )
            limit_flags = any(row.artifact == "too_large" for row in tree), any(
                row.depth == 8 for row in containers
            )
            expected.append(
                (
                    root.path,
                    root.offset,
                    root.kind,
                    *totals,
                    sum(row.size or 0 for row in tree),
                    *limit_flags,
                )
            )
    assert_same_rows(evidence.expansion_totals(spark, tables), expected)


def test_checksum_failures(spark):
    # Synthetic corruption: a stored block with one modified byte still decodes, but to a different payload.
    corrupted_gzip = make_gzip(MESSAGE, level=0).replace(b"bob", b"rob")
    entry = make_zip(MESSAGE, flags=8)
    streamed_entry = entry[:14] + bytes(12) + entry[26:]
    contents = {
        "sound": make_gzip(MESSAGE)
        + make_zip(MESSAGE)
        + make_gzip(b"")
        + make_zip(MESSAGE, flags=1)
        + make_gzip(MESSAGE)[:-8],
        "descriptors": streamed_entry
        + entry[14:26]
        + streamed_entry
        + b"PK\x07\x08"
        + entry[14:26],
        "nested": b"x" + make_zip(bytes(500) + corrupted_gzip),
        "entry": streamed_entry + bytes(16),
        "lost": None,
    }
    files_df = make_df(
        spark, "evidence_files", [(path, None, data) for path, data in contents.items()]
    )
    assert_same_rows(
        payloads.find_checksum_failures(files_df),
        [("nested", "1-ZIP", 500, "gzip"), ("entry", "", 0, "zip")],
    )


def test_disguised_archives(spark, tables):
    format_by_extension = {
        "gz": "gzip",
        "tgz": "gzip",
        "zip": "zip",
        "jar": "zip",
        "docx": "zip",
    }
    containers_by_path = group_rows(
        get_expected_carved_files(tables), lambda row: row[0]
    )
    expected = []
    for path, data in read_file_contents(tables).items():
        extension_format = format_by_extension.get(
            path.lower().rpartition(".")[2], "other"
        )
        signature_format = dict(brute_force.find_signatures(data)).get(0, "other")
        n_payloads = sum(bool(row[4]) for row in containers_by_path[path])
        if data and (
            extension_format != signature_format
            or (extension_format == "other" and n_payloads)
        ):
            flag = "embedded" if extension_format == signature_format else "misnamed"
            expected.append(
                (path, extension_format, signature_format, n_payloads, flag)
            )
    assert_same_rows(evidence.disguised_archives(spark, tables), expected)


def test_write_report_overwrites_previous_report(spark, tables, tmp_path):
    for _ in range(2):
        lines_df = evidence.write_report(spark, tables, str(tmp_path))
        assert_same_rows(
            lines_df,
            [
                (brute_force.format_report_line(finding),)
                for finding in file_findings(tables)
            ],
        )
        assert sum(
            part.read_bytes().count(b"\n") for part in tmp_path.rglob("*.txt")
        ) == len(file_findings(tables))


def test_shorter_report_removes_stale_lines_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine\n")
    for n_lines in (6, 2):
        publish_text(
            spark.range(n_lines, numPartitions=n_lines).selectExpr("string(id)"),
            str(tmp_path),
        )
    assert (
        "".join(file.read_text() for file in sorted(tmp_path.rglob("*.txt")))
        == "mine\n0\n1\n"
    )


def test_report_overwrite_uses_one_task_per_part_file(spark, tmp_path):
    sc, task_counts = spark.sparkContext, []
    tracker = sc.statusTracker()
    for start_id in (100, 0):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"report from {start_id}")
        lines_df = publish_text(
            spark.range(start_id, start_id + 3, numPartitions=3).selectExpr(
                "string(id)"
            ),
            str(tmp_path),
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        task_counts.append(
            sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        )
    assert_same_rows(lines_df, [("0",), ("1",), ("2",)])
    assert task_counts == [3, 6]


def test_reads_checksum_from_format_specific_location(spark):
    # The invalid checksums are synthetic.
    valid_crc = zlib.crc32(MESSAGE).to_bytes(4, "little")
    invalid_crc = b"\1\2\3\4"
    entry = make_zip(MESSAGE)
    descriptor_entry = make_zip(MESSAGE, flags=8)
    failing = {
        "zip at the end": entry.replace(valid_crc, invalid_crc),
        "zip before its checksum": entry.replace(valid_crc, invalid_crc)
        + valid_crc * 2,
        "descriptor": descriptor_entry + b"PK\x07\x08" + invalid_crc,
        "gzip": make_gzip(MESSAGE)[:-8] + invalid_crc + valid_crc,
    }
    passing = {
        "zip": entry,
        "bare descriptor": descriptor_entry.replace(valid_crc, bytes(4)) + valid_crc,
    }
    passing["cut"] = make_gzip(MESSAGE)[:-6]
    files_df = make_df(
        spark,
        "evidence_files",
        [(path, None, data) for path, data in (failing | passing).items()],
    )
    assert sorted(
        row.path for row in rows_of(payloads.find_checksum_failures(files_df))
    ) == sorted(failing)


def test_payload_export_is_deduplicated_and_idempotent(spark, tables, tmp_path):
    containers = [row for row in file_findings(tables) if row.size]
    expected_manifest = [
        (row.path, brute_force.format_location(row.prefix, row.offset), row.artifact)
        for row in containers
    ]
    sizes = {row.artifact: row.size for row in file_findings(tables)}
    locations_by_hash = group_rows(expected_manifest, lambda row: row[2])
    expected = [
        (digest, sizes[digest], len(rows), *min(rows)[:2])
        for digest, rows in locations_by_hash.items()
    ]
    for _ in range(2):
        assert_same_rows(
            evidence.export_payloads(spark, tables, str(tmp_path)), expected
        )
    stored_parts = rows_of(PayloadStore(spark, str(tmp_path)).parts.read())
    assert sum(len(row.part) for row in stored_parts) == sum(row[1] for row in expected)
    for digest, parts in group_rows(sorted(stored_parts), lambda row: row.md5).items():
        assert md5(b"".join(row.part for row in parts)) == digest
    assert_same_rows(
        StoredTable(
            spark, f"{tmp_path}/manifest", "path string, place string, md5 string"
        ).read(),
        expected_manifest,
    )


def test_large_payload_is_deduplicated_across_formats_and_round_trips(spark, tmp_path):
    payload = make_mailbox(2000)
    store = PayloadStore(spark, str(tmp_path))
    files_df = make_df(
        spark,
        "evidence_files",
        [("b", None, make_gzip(payload, level=1)), ("a", None, make_zip(payload))],
    )
    assert rows_of(store.export(files_df)) == [
        (md5(payload), len(payload), 2, "a", "0")
    ]
    assert store.fetch(md5(payload)) == payload and store.fetch(md5(MESSAGE)) == b""


def test_incremental_merge_matches_full_rescan(spark, tables, tmp_path):
    files = read_file_contents(tables)
    for change in sorted(
        table_rows(tables, "file_changes"),
        key=lambda change: (change.changed_at, change.change_id),
    ):
        files[change.path] = change.content if change.change_kind == "put" else None
    expected = [
        finding
        for path, data in files.items()
        for finding in brute_force.scan(path, data or b"")
    ]
    assert_same_rows(
        evidence.rescan_changed_files(spark, tables, str(tmp_path)), expected
    )

    # Remove the _SUCCESS marker to simulate a merge interrupted just before it commits.
    (tmp_path / "000002-merge" / "_SUCCESS").unlink()
    assert_same_rows(
        rescan.findings_table(spark, str(tmp_path)).read(), file_findings(tables)
    )
    for _ in range(2):
        assert_same_rows(
            evidence.rescan_changed_files(spark, tables, str(tmp_path)), expected
        )
