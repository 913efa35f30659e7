"""Tests for listing, reading and scanning real files through the library API and the CLI."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import spark_partition_id

from sectorsift import cli
from sectorsift.functions.descent import ScanRules
from sectorsift.jobs.folder_scan import scan_folder, summarise_inputs
from sectorsift.operators import scheduling
from sectorsift.operators.scan import FINDINGS_SCHEMA, scan_file_ranges
from sectorsift.sources.folders import list_files, read_ranges, get_s3_options
from sectorsift.sources.store import StoredTable
from tests import brute_force
from tests.builders import MESSAGE, make_gzip, make_mailbox
from tests.helpers import assert_same_rows, rows_of
from tests.odd_tables import FILE_CONTENTS

FILES = {path: data for path, data in FILE_CONTENTS.items() if data is not None} | {
    "long/stream:1?#": bytes(90) + make_gzip(make_mailbox(500)),
    "long/glued": b"a" + b"@b.cc" * 3000,
    "back\\slash/file": b"ann@example.com",
}
RANGES_SCHEMA = (
    "path string, range_start bigint, range_length bigint, file_length bigint"
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("evidence") / "case [1] 50%20é#?"
    for path, data in FILES.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(data)
    (root / "no files here").mkdir()
    (root / "no files here" / "circle").symlink_to(root)
    (root / "no files here" / "dangling").symlink_to(root / "missing")
    return str(root)


@pytest.mark.parametrize(
    "scheme, entries_per_task", [("", 1000), ("file:", 1), ("file://", 3)]
)
def test_list_files_returns_all_files_with_exact_names(
    spark, folder, scheme, entries_per_task
):
    files_df = list_files(spark, scheme + folder, entries_per_task)
    assert_same_rows(files_df, [(path, len(data)) for path, data in FILES.items()])


def test_read_ranges_includes_margins(spark, folder):
    expected = [
        (
            path,
            start,
            len(data[start : start + 100]),
            max(0, start - 7),
            data[max(0, start - 7) : start + 107],
            None,
        )
        for path, data in FILES.items()
        for start in range(0, len(data), 100)
    ]
    assert_same_rows(
        read_ranges(
            scheduling.split_into_ranges(list_files(spark, folder), 100),
            folder,
            margin=7,
        ),
        expected,
    )


@pytest.mark.parametrize("range_bytes", [61, 4096, 1 << 25])
def test_findings_do_not_depend_on_range_size(spark, folder, tmp_path, range_bytes):
    scan = scan_folder(spark, folder, str(tmp_path), range_bytes=range_bytes)
    expected = [
        row for path, data in FILES.items() for row in brute_force.scan(path, data)
    ]
    for name, cause in (
        ("circle", "link to a folder"),
        ("dangling", "no such file or folder"),
    ):
        expected.append(
            (f"no files here/{name}", "", 0, "error", f"unlisted: {cause}", 0, None)
        )
    assert_same_rows(scan.findings, expected)
    assert (scan.n_files, scan.total_bytes) == (
        len(FILES),
        sum(map(len, FILES.values())),
    )
    assert scan.schedule.count() == len(FILES)


@pytest.mark.parametrize(
    "caps, names",
    [
        ({"max_files": 2}, "ab"),
        ({"max_files": 0}, ""),
        ({"max_bytes": 9}, "a"),
        ({"max_files": 3, "max_bytes": 10}, "ab"),
    ],
)
def test_limits_select_files_in_path_order(spark, tmp_path, caps, names):
    (tmp_path / "in").mkdir()
    for name in "cba":
        (tmp_path / "in" / name).write_bytes(b"ann@ex.org")
    scan = scan_folder(spark, f"{tmp_path}/in", f"{tmp_path}/in-results", **caps)
    assert_same_rows(
        scan.schedule, [(f"adding 10 bytes at path {name}",) for name in names]
    )
    assert sorted(row.path for row in rows_of(scan.findings)) == list(names)
    assert scan.total_bytes == 10 * len(names)


def test_large_file_limit_is_applied_without_global_sort(spark, as_if_large):
    files_df = spark.range(150_000).selectExpr(
        "format_string('%06d', id) AS path", "id AS length"
    )
    counts_df = scheduling.limit_files(files_df, 120_000).selectExpr(
        "count(*)", "count_if(file_no = length + 1)"
    )
    assert tuple(counts_df.first()) == (120_000, 120_000)


def test_unreadable_range_produces_error_row(spark, folder):
    ranges = [
        ("vanished", 64, 64, 128),
        ("empty", 0, 5, 5),
        ("back\\slash/file", 0, 15, 15),
    ]
    ranges = spark.createDataFrame(ranges, RANGES_SCHEMA)
    findings_df = scan_file_ranges(ranges, folder).select(
        "path", "byte_offset", "artifact_class"
    )
    assert_same_rows(
        findings_df,
        [
            ("vanished", 64, "error"),
            ("empty", 0, "error"),
            ("back\\slash/file", 0, "email"),
        ],
    )
    assert (
        read_ranges(ranges, folder)
        .filter("content IS NULL AND error IS NOT NULL")
        .count()
        == 2
    )


def test_scan_accepts_single_file_input(spark, folder, tmp_path):
    scan = scan_folder(spark, f"{folder}/long/glued", str(tmp_path), range_bytes=4096)
    assert_same_rows(scan.findings, brute_force.scan("glued", FILES["long/glued"]))


def test_scan_tolerates_non_utf8_names_and_unlistable_folders(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    monkeypatch.chdir(tmp_path / "in")
    os.mkdir(b"d\xff")
    for name in (b"d\xff/caf\xe9.txt", "caf\ufffde9.txt".encode()):
        with open(name, "wb") as file:
            file.write(b"ann@ex.org")
    # Exceed the maximum path length so that listing fails even when running as root.
    for _ in range(20):
        os.mkdir("deep" * 60)
        os.chdir("deep" * 60)
    findings = rows_of(scan_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out").findings)
    expected = [
        ("d\ufffdff/caf\ufffde9.txt", "email"),
        ("caf\ufffdef\ufffdbf\ufffdbde9.txt", "email"),
    ]
    expected.append(("deep" * 5, "error"))
    assert_same_rows(
        [(row.path[:20], row.artifact_class) for row in findings], expected
    )


def test_scan_exception_produces_error_row(spark, folder):
    def raise_memory_error(_):
        raise MemoryError

    ranges_df = spark.createDataFrame([("back\\slash/file", 0, 15, 15)], RANGES_SCHEMA)
    findings_df = scan_file_ranges(
        ranges_df, folder, ScanRules(find_keywords=raise_memory_error)
    )
    assert_same_rows(
        findings_df.select("artifact"),
        [("ann@example.com",), ("scan failed: MemoryError()",)],
    )


def test_flat_folder_listing_is_distributed_across_partitions(spark, tmp_path):
    for index in range(300):
        (tmp_path / str(index)).touch()
    partition_sizes = [
        n
        for _, n in rows_of(
            list_files(spark, str(tmp_path), 20).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 200


def test_overlapping_and_missing_inputs(spark, tmp_path):
    for path, data in {
        "a/b/c": b"ann@ex.org",
        "a/[d]": make_gzip(MESSAGE),
        "ab": b"",
        "other": b"eve@ex.org",
    }.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(data)
    missing_paths = ["a/d", "a/", "", "../in/other", "ab/c"]
    inputs_df = spark.createDataFrame(
        zip(["a", "a", "a/b", "a/[d]", "ab", None, *missing_paths]), "path string"
    )
    scan = scan_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out", inputs=inputs_df)
    compressed_size = len(make_gzip(MESSAGE))
    expected = [
        ("a", "folder", 2, compressed_size + 10, 2, 1),
        ("a/b", "folder", 1, 10, 1, 0),
        ("ab", "file", 1, 0, 0, 0),
    ]
    expected += [
        ("a/[d]", "file", 1, compressed_size, 1, 1),
        *((path, "missing", 0, 0, 0, 0) for path in missing_paths),
    ]
    assert_same_rows(summarise_inputs(scan, inputs_df), expected)
    assert sorted(row.path for row in rows_of(scan.findings)) == sorted(
        [*missing_paths, "a/b/c", "a/[d]", "a/[d]"]
    )


def test_inputs_resolve_using_hadoop_configuration(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "mail").write_bytes(b"ann@ex.org")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.lab.link./cases", f"file://{tmp_path}")
    assert (
        scan_folder(
            spark, "viewfs://lab/cases/in", "viewfs://lab/cases/out"
        ).findings.count()
        == 1
    )
    # The endpoint and access key are dummy values.
    hadoop_conf.set("fs.s3a.bucket.cases.endpoint", "store.lab.test")
    hadoop_conf.set("fs.s3a.bucket.cases.access.key", "key")
    assert (
        get_s3_options(spark, "cases").items()
        >= {"endpoint_override": "store.lab.test", "access_key": "key"}.items()
    )


def test_offsets_beyond_two_gibibytes(spark, tmp_path):
    with open(tmp_path / "sparse", "wb") as file:
        file.seek(2**31 - 5)
        file.write(b"far@example.com")
    ranges_df = scheduling.split_into_ranges(
        list_files(spark, str(tmp_path)), 32 << 20
    ).repartition(8)
    findings_df = scan_file_ranges(ranges_df, str(tmp_path))
    assert_same_rows(
        findings_df, [("sparse", "", 2**31 - 5, "email", "far@example.com", 0, None)]
    )


def test_scan_command_writes_findings_and_prints_total_bytes(
    spark, folder, tmp_path, capsys
):
    cli.main(["scan", folder, str(tmp_path), "--scanners", "email", "--report"])
    assert capsys.readouterr().out.endswith(
        f"total bytes processed: {sum(map(len, FILES.values()))}\nDone.\n"
    )
    n_symlinks = 2
    n_findings = (
        sum(len(brute_force.addresses(data)) for data in FILES.values()) + n_symlinks
    )
    assert (
        StoredTable(spark, f"{tmp_path}/findings", FINDINGS_SCHEMA).read().count()
        == n_findings
    )
    assert (
        sum(
            part_file.read_bytes().count(b"\n")
            for part_file in tmp_path.glob("report/**/*.txt")
        )
        == n_findings
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["scan", "{folder}"],
        ["scan", "{folder}/missing", "{output}"],
        ["scan", "{folder}", "{folder}/results"],
        ["scan", "{folder}", "{output}", "--scanners", "email,rar"],
        ["scan", "{folder}", "{output}", "--max-files", "-1"],
        ["scan", "{folder}", "{output}", "--range-bytes", "0"],
        ["run", "no_such_plan", "{folder}", "{output}"],
        ["stream", "alerts", "{output}", "{output}"],
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(
    spark, folder, tmp_path, arguments
):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [argument.format(folder=folder, output=tmp_path) for argument in arguments]
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("plan", ["audit_runs", "load_reports"])
def test_run_command_writes_plan_result(spark, handmade_tables, tmp_path, plan):
    cli.main(["run", plan, handmade_tables, str(tmp_path)])
    stored_df = spark.read.parquet(f"{tmp_path}/result/000001-full")
    assert_same_rows(stored_df, cli.get_plan_registry()[plan](spark, handmade_tables))


def test_plans_command_describes_every_plan(capsys):
    cli.main(["plans"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_plan_registry())
    assert all(line.endswith(".") for line in lines)
