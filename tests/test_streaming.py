"""Test the streaming jobs across multiple micro-batches, including restart and batch replay."""

from __future__ import annotations

import shutil
from datetime import timezone
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from sectorsift import cli
from sectorsift.common.scratch import get_scratch_dir
from sectorsift.operators.tiles import Tiling
from sectorsift.sources.tables import read_table, stream_table
from sectorsift.streaming import monitors, scans
from tests import brute_force
from tests.builders import MESSAGE, at, split_into_reads, make_gzip, make_mailbox
from tests.helpers import assert_same_rows, make_df, group_rows, rows_of, table_rows
from tests.odd_tables import write_tables


@pytest.fixture
def feed(spark, tables, tmp_path):
    """Stream a table in three micro-batches, simulating a crash before the second is committed to force a replay."""

    def run_stream(table_name, start_query) -> str:
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        table = pq.read_table(f"{tables}/{table_name}.parquet")
        for batch_ids in ([0, 1], [2]):
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(list(range(batch_id, len(table), 3))),
                    input_dir / f"{batch_id}.parquet",
                )
            for commit_file in job_dir.glob("checkpoint/commits/*1*"):
                commit_file.unlink()
            start_query(
                stream_table(spark, str(input_dir), table_name, files_per_batch=1),
                str(job_dir),
            ).awaitTermination()
        return str(job_dir)

    return run_stream


def test_streamed_files_are_scanned_exactly_once(spark, tables, feed):
    job_dir = feed("evidence_files", scans.scan_arriving_files)
    assert_same_rows(
        scans.read_file_findings(spark, job_dir), brute_force.file_findings(tables)
    )


def test_incremental_range_scan_matches_full_scan(spark, tables, feed):
    job_dir = feed(
        "image_ranges",
        lambda reads_df, job_dir: scans.LiveImageScan(spark, job_dir).start(reads_df),
    )
    assert_same_rows(
        scans.LiveImageScan(spark, job_dir).findings(),
        brute_force.image_findings(tables),
    )


def test_late_range_completes_gzip_stream_and_rescans_only_affected_tiles(
    spark, tmp_path
):
    job = scans.LiveImageScan(
        spark, str(tmp_path), tiling=Tiling(size=2000, before=1100, after=1100)
    )
    reads = split_into_reads(
        "long", make_gzip(make_mailbox(1000)), [1000]
    ) + split_into_reads("other", make_mailbox(50), [1000])
    late_read = reads.pop(30)
    # The failed read and the re-read with overwritten content are synthetic.
    batches = [
        [*reads, (*late_read[:3], None, "timeout", at(9))],
        [late_read],
        [(*late_read[:3], b"\xff" * 1000, None, at(5))],
    ]
    for batch_id, batch in enumerate(batches):
        job.absorb(make_df(spark, "image_ranges", batch))
        assert_same_rows(
            job.findings(), brute_force.scan_reads(sum(batches[: batch_id + 1], []))
        )
    rescanned_df = (
        job.table.read().filter("scan_no = 2").select("path", "tile").distinct()
    )
    assert sorted(rows_of(rescanned_df)) == [("long", tile) for tile in (0, 14, 15, 16)]


def test_batch_reads_only_affected_buckets_and_cleans_up_scratch_files(spark, tmp_path):
    job = scans.LiveImageScan(spark, str(tmp_path))
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    batches = [
        split_into_reads(f"image {n}", make_mailbox(20, n), [500]) for n in range(6)
    ]
    original_contents = {}
    initial_scratch_paths = set(scratch_dir.iterdir())
    for batch in batches:
        job.absorb(make_df(spark, "image_ranges", batch))
        for file in set(tmp_path.rglob("*.parquet")) - original_contents.keys():
            original_contents[file] = file.read_bytes()
            file.write_bytes(b"spoiled for the test: opening this file fails")
    assert set(scratch_dir.iterdir()) <= initial_scratch_paths
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_same_rows(job.findings(), brute_force.scan_reads(sum(batches, [])))


def test_read_progress_aggregates_by_hour(spark, tables, feed):
    def get_read_hour(read):
        return read.read_at.astimezone(timezone.utc).replace(
            minute=0, second=0, microsecond=0
        )

    expected = []
    for window_start, reads in group_rows(
        set(table_rows(tables, "image_ranges")), get_read_hour
    ).items():
        complete_sizes = [
            read.range_length
            for read in reads
            if len(read.content or b"") == read.range_length
        ]
        expected.append(
            (
                window_start,
                len(reads),
                len(reads) - len(complete_sizes),
                sum(complete_sizes),
                len({read.path for read in reads}),
            )
        )
    job_dir = feed("image_ranges", monitors.follow_read_progress)
    assert_same_rows(monitors.get_progress_table(spark, job_dir).read(), expected)


def test_watchlist_alerts_match_reference(spark, tables, feed):
    terms_df = read_table(spark, tables, "watch_terms")
    job_dir = feed(
        "image_ranges",
        lambda reads_df, job_dir: monitors.raise_watchlist_alerts(
            reads_df, terms_df, job_dir
        ),
    )
    assert_same_rows(
        monitors.get_alerts_table(spark, job_dir).read(),
        brute_force.compute_alerts(tables),
    )


def create_stream_with_batch_size_check(spark, base_dir, table_name, rows):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise ValueError(f"a worker was handed {batch.nbytes} bytes at once")
            yield batch

    (base_dir / "inbox").mkdir()
    shutil.copy(
        f"{write_tables(base_dir, {table_name: rows})}/{table_name}.parquet",
        base_dir / "inbox",
    )
    stream_df = stream_table(spark, f"{base_dir}/inbox", table_name)
    return stream_df.mapInArrow(check_batch_sizes, stream_df.schema)


def test_watchlist_alerts_limit_arrow_batch_size_for_large_input(spark, tmp_path):
    reads = split_into_reads(
        "image", MESSAGE.ljust(1 << 16) * 200, [1 << 16] * 50 + [2 << 20]
    )
    stream_df = create_stream_with_batch_size_check(
        spark, tmp_path, "image_ranges", reads
    )
    terms_df = make_df(spark, "watch_terms", [(1, "domain", "example.org")])
    original_conf = spark.conf.getAll
    monitors.raise_watchlist_alerts(
        stream_df, terms_df, f"{tmp_path}/job"
    ).awaitTermination()
    assert_same_rows(
        monitors.get_alerts_table(spark, f"{tmp_path}/job").read(),
        [(1, "image", at(0), 200)],
    )
    assert spark.conf.getAll == original_conf


def test_streaming_file_scan_limits_arrow_batch_size(spark, tmp_path):
    files = [(f"file {n}", at(0), MESSAGE.ljust(1 << 16)) for n in range(200)]
    stream_df = create_stream_with_batch_size_check(
        spark, tmp_path, "evidence_files", files
    )
    scans.scan_arriving_files(stream_df, f"{tmp_path}/job").awaitTermination()
    findings_df = scans.read_file_findings(spark, f"{tmp_path}/job").select(
        "path", "artifact"
    )
    assert_same_rows(findings_df, [(path, "bob@example.org") for path, _, _ in files])


def test_streaming_range_scan_limits_arrow_batch_size(spark, tmp_path):
    reads = split_into_reads("image", MESSAGE.ljust(1 << 16) * 100, [1 << 16])
    job = scans.LiveImageScan(spark, f"{tmp_path}/job")
    job.start(
        create_stream_with_batch_size_check(spark, tmp_path, "image_ranges", reads)
    ).awaitTermination()
    assert_same_rows(
        job.findings().select("byte_offset"), [((n << 16) + 4,) for n in range(100)]
    )


def test_address_index_tracks_first_seen_last_seen_and_image_count(spark, tables, feed):
    emails = [
        row
        for row in table_rows(tables, "archived_findings")
        if row.artifact_class == "email" and row.artifact
    ]
    expected = []
    for address, rows in group_rows(emails, lambda row: row.artifact.lower()).items():
        occurrences = sorted((row.scanned_at, row.path) for row in rows)
        expected.append(
            (
                address,
                occurrences[0][0],
                occurrences[-1][0],
                occurrences[0][1],
                len({row.path for row in rows}),
            )
        )
    job_dir = feed("archived_findings", monitors.index_addresses)
    assert_same_rows(monitors.get_address_index_table(spark, job_dir).read(), expected)


@pytest.mark.parametrize("job", cli.STREAM_INPUTS)
def test_stream_command_processes_input_directory(
    spark, handmade_tables, tmp_path, job
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(
        f"{handmade_tables}/{cli.STREAM_INPUTS[job]}.parquet", tmp_path / "inbox"
    )
    terms_path = f"{handmade_tables}/watch_terms.parquet"
    cli.main(
        [
            "stream",
            job,
            f"{tmp_path}/inbox",
            f"{tmp_path}/job",
            "--watch-terms",
            terms_path,
        ]
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("job/table/**/*.parquet")
        )
        > 0
    )
