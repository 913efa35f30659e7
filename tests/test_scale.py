"""Test scalability and fault tolerance: shuffle volume, broadcast limits, file pruning and task retries."""

from __future__ import annotations

import random
import re
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import BinaryType, LongType, StructType

from sectorsift.common import joins
from sectorsift.common.arrow import map_partitions
from sectorsift.common.ordered import with_preceding_sum
from sectorsift.common.scratch import get_scratch_dir
from sectorsift.functions import descent
from sectorsift.functions.addresses import find_addresses
from sectorsift.functions.descent import DEFAULT_RULES, scan_bytes
from sectorsift.operators.images import (
    FOLLOWED,
    drop_bookkeeping_rows,
    scan_images,
    scan_tiles,
)
from sectorsift.operators.reads import deduplicate_skewed_ranges
from sectorsift.operators.scan import scan_ranges_alone
from sectorsift.operators.tiles import (
    TILE_KEY,
    Tiling,
    split_into_tiles,
    get_tile_pieces,
)
from sectorsift.plans import images
from sectorsift.sources.tables import read_table
from tests import brute_force
from tests.builders import (
    MESSAGE,
    at,
    split_into_reads,
    make_gzip,
    make_mailbox,
    make_nested_container,
    make_zip,
)
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows_of,
    get_shuffle_write_bytes,
)
from tests.odd_tables import write_tables


def create_blank_reads_df(spark, n_rows: int, range_index_expr: str = "id"):
    return spark.range(n_rows).selectExpr(
        "'image' AS path",
        f"1000 * ({range_index_expr}) AS range_start",
        "1000L AS range_length",
        "binary(repeat(' ', 1000)) AS content",
        "string(NULL) AS error",
        "timestamp_seconds(0) AS read_at",
    )


def test_lookup_join_broadcasts_only_within_size_limit(spark, monkeypatch):
    df = spark.range(1000)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.lookup_join(df, lookup_df, ["id"])
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    assert "Broadcast" not in get_executed_plan(
        joins.lookup_join(df, lookup_df, ["id"])
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    joined_df = joins.skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key", "value").max("count")
    )


@pytest.mark.parametrize(
    "how, n_rows",
    [("inner", 6000), ("left", 9000), ("left_semi", 6000), ("left_anti", 3000)],
)
def test_skew_join_salts_hot_key_when_aqe_is_disabled(
    spark, as_if_large, configure, how, n_rows
):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32})
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = joins.skew_join(
        skewed_df, spark.range(0, 9000, 2).toDF("key"), ["key"], how
    )
    partition_sizes = [
        size for _, size in rows_of(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 1000


@pytest.mark.parametrize(
    "plan",
    [
        images.scan_recursive,
        images.range_entropy,
        images.find_containers,
        images.scan_errors,
    ],
)
def test_per_range_plans_do_not_shuffle_content(spark, handmade_tables, capsys, plan):
    plan(spark, handmade_tables).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "content" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("n_streams, most", [(0, 0.1), (12, 1.2)])
def test_image_scan_shuffle_size_scales_with_cross_range_streams(
    spark, tmp_path, n_streams, most
):
    rng = random.Random(n_streams)
    image = b"".join(
        make_gzip(rng.randbytes(1_000_000), level=1) for _ in range(n_streams)
    ) or rng.randbytes(12 << 20)
    reads = split_into_reads("image", image, [128 << 10])
    reads_df = read_table(
        spark, write_tables(tmp_path, {"image_ranges": reads}), "image_ranges"
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert_same_rows(
        scan_images(reads_df),
        [("image", *finding) for finding in scan_bytes(image, DEFAULT_RULES)],
    )
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < most * len(image)


def test_stream_exceeding_estimated_end_does_not_fetch_entire_image(spark):
    rng = random.Random(3)
    streams = (
        make_gzip(rng.randbytes(9000) + b"text" * 3000 + rng.randbytes(9000), level=0)
        for _ in range(40)
    )
    image = b"".join(streams) + rng.randbytes(4 << 20)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    scanned_df = scan_tiles(
        make_df(spark, "image_ranges", split_into_reads("image", image, [16 << 10]))
    )
    assert_same_rows(
        drop_bookkeeping_rows(scanned_df),
        [("image", *finding) for finding in scan_bytes(image, DEFAULT_RULES)],
    )
    fetch_sizes = [
        row.payload_size
        for row in rows_of(scanned_df.filter(f"artifact_class = '{FOLLOWED}'"))
    ]
    assert len(fetch_sizes) > 60 and sorted(fetch_sizes)[-2] < 1 << 20
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 5 * len(image)


def capture_batch_function(partition_func, data_type):
    """Return the batch iterator function that `map_partitions` passes to `mapInArrow`."""
    stub_df = SimpleNamespace(mapInArrow=lambda func, _: func)
    return map_partitions(stub_df, partition_func, StructType().add("value", data_type))


def test_map_partitions_consumes_all_input_before_yielding_output():
    values = [random.Random(seed).randbytes(500) for seed in range(30_000)]
    input_batches = iter(pa.table({"value": values}).to_batches(1000))
    output_batches = capture_batch_function(lambda rows: rows, BinaryType())(
        input_batches
    )
    first_batch = next(output_batches)
    assert next(input_batches, None) is None
    assert (
        pa.Table.from_batches([first_batch, *output_batches])["value"].to_pylist()
        == values
    )


def test_map_partitions_does_not_materialize_entire_batch_as_python_objects():
    batch = pa.record_batch({"value": [bytes(10_000 + n) for n in range(3000)]})
    compute_lengths = capture_batch_function(
        lambda rows: ((len(value),) for (value,) in rows), LongType()
    )
    tracemalloc.start()
    try:
        (lengths,), (_, peak_bytes) = (
            list(compute_lengths(iter([batch]))),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert lengths["value"].to_pylist() == list(range(10_000, 13_000))
    assert peak_bytes < batch.nbytes / 5


@pytest.mark.parametrize("sizes", [[13_001], [700, 40_000, 1, 15_000]])
def test_map_side_range_scan_preserves_findings(spark, sizes):
    noise = random.Random(5).randbytes(50_000)
    image = (
        make_mailbox(900)
        + b"a"
        + b"@b.cc" * 9000
        + make_gzip(MESSAGE) * 600
        + noise
        + make_gzip(make_mailbox(2000), level=0)
    )
    reads = split_into_reads(
        "image",
        image + make_zip(make_mailbox(3000, 1)) + make_mailbox(500),
        sizes,
        start=77,
    )
    # Add synthetic duplicate, superseded and failed reads.
    reads += reads[::3] + [
        (*read[:3], read[3][::-1], None, at(-1)) for read in reads[::2]
    ]
    reads += [(*read[:3], None, "timeout", at(9)) for read in reads[:20:5]]
    findings_df = scan_images(
        make_df(spark, "image_ranges", reads), tiling=Tiling(100_000, 2000, 30_000)
    )
    assert_same_rows(findings_df, brute_force.scan_reads(reads))


@pytest.mark.parametrize("n_kinds", [1, 2])
def test_decompression_bomb_is_unpacked_once_per_distinct_payload(monkeypatch, n_kinds):
    layer = [make_gzip(MESSAGE + bytes([variant])) for variant in range(n_kinds)]
    for _ in range(4):
        layer = [
            make_gzip(b"".join(layer * (10 // n_kinds)) + bytes(300 + variant))
            for variant in range(n_kinds)
        ]
    unpack_calls, original_unpack = [], descent.unpack
    monkeypatch.setattr(
        descent,
        "unpack",
        lambda *args: unpack_calls.append(1) or original_unpack(*args),
    )
    assert (
        sum(
            finding[2] == "email" and finding[4] == 5
            for finding in scan_bytes(layer[0], DEFAULT_RULES)
        )
        == 10**4
    )
    assert (
        sum(container.depth == 4 for container in descent.walk(layer[0], DEFAULT_RULES))
        == 10**4
    )
    assert (
        len(list(descent.search_layers(layer[0], DEFAULT_RULES, find_addresses)))
        == 10**4
    )
    assert len(unpack_calls) <= 3 * (1 + 40 * n_kinds)


def test_full_cache_does_not_affect_findings(monkeypatch):
    gzip_bomb = make_gzip(
        (
            make_gzip((make_gzip(MESSAGE) + make_nested_container(MESSAGE * 2, 2)) * 3)
            + make_nested_container(MESSAGE, 9)
        )
        * 3
    )
    monkeypatch.setattr(descent, "_REMEMBERED_FINDINGS", 3)
    for max_cache_bytes in (0, 2000, 5000, 10**6):
        monkeypatch.setattr(descent, "_REMEMBERED_BYTES", max_cache_bytes)
        assert_same_rows(
            [("", *finding) for finding in scan_bytes(gzip_bomb, DEFAULT_RULES)],
            brute_force.scan("", gzip_bomb),
        )


def test_tile_size_is_bounded_regardless_of_image_size_or_duplicate_ranges(spark):
    reads_df = create_blank_reads_df(spark, 30_000, "if(id % 3 = 0, 7, id)")
    assert deduplicate_skewed_ranges(reads_df).count() == 20_000
    tile_sizes_df = (
        split_into_tiles(reads_df, Tiling(100_000, 2000, 2000))
        .groupBy(*TILE_KEY)
        .count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] <= 104


def test_get_tile_pieces_prunes_unrelated_files(spark, tmp_path):
    create_blank_reads_df(spark, 4000).write.option("maxRecordsPerFile", 50).parquet(
        f"{tmp_path}/reads"
    )
    tile_lookup = joins.Lookup(
        spark.createDataFrame([("image", 3)], "path string, tile bigint")
    )
    pieces_df = get_tile_pieces(
        spark.read.parquet(f"{tmp_path}/reads"), tile_lookup, Tiling(100_000, 0, 0)
    )
    for file in tmp_path.glob("reads/*.parquet"):
        if not any(
            300_000 <= start < 400_000
            for start in pq.read_table(file)["range_start"].to_pylist()
        ):
            file.write_bytes(b"spoiled for the test: reading this file fails")
    assert sorted(row.start for row in rows_of(pieces_df)) == list(
        range(300_000, 400_000, 1000)
    )


@pytest.mark.parametrize(
    "derive, n_pieces",
    [
        (lambda reads_df, extra_df: reads_df.union(extra_df), 101),
        (lambda reads_df, extra_df: reads_df.distinct(), 100),
        (
            lambda reads_df, extra_df: reads_df.withColumn(
                "range_start", col("range_start") + 350_000
            ),
            50,
        ),
    ],
    ids=["union", "aggregate", "projection"],
)
def test_get_tile_pieces_supports_derived_dataframes(spark, tmp_path, derive, n_pieces):
    create_blank_reads_df(spark, 4000).write.option("maxRecordsPerFile", 50).parquet(
        f"{tmp_path}/reads"
    )
    reads_df = derive(
        spark.read.parquet(f"{tmp_path}/reads"), create_blank_reads_df(spark, 1, "300")
    )
    tile_lookup = joins.Lookup(
        spark.createDataFrame([("image", 3)], "path string, tile bigint")
    )
    assert (
        get_tile_pieces(reads_df, tile_lookup, Tiling(100_000, 0, 0)).count()
        == n_pieces
    )


def test_running_sum_accumulates_across_partitions(spark, as_if_large):
    summed_df = with_preceding_sum(
        spark.range(5000).repartition(7), "id", col("id"), "before"
    )
    assert_same_rows(summed_df, [(n, n * (n - 1) // 2) for n in range(5000)])


def test_task_retries_do_not_affect_findings(spark, handmade_tables):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made up for the test")

    reads_df = read_table(spark, handmade_tables, "image_ranges").repartition(3)
    reads_df = reads_df.mapInArrow(fail_first_attempt, reads_df.schema)
    assert_same_rows(scan_images(reads_df), brute_force.image_findings(handmade_tables))
    expected_range_findings = [
        row
        for rows in brute_force.range_findings(handmade_tables).values()
        for row in rows
    ]
    assert_same_rows(
        scan_ranges_alone(reads_df).drop("range_start"), expected_range_findings
    )


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
