"""Apply a Python generator to each partition's rows, using Arrow batches for input and output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, islice
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 8192
_BATCH_BYTES = 16 << 20
_SPOOL_MAX_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20
_DEDUP_CACHE_SIZE = 100_000
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def spark_to_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's row tuples in order, without holding all input or output in memory."""
    arrow_schema = spark_to_arrow_schema(schema)
    binary_indices = [
        index
        for index, field in enumerate(arrow_schema)
        if pa.types.is_binary(field.type)
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = iter(func(chain.from_iterable(map(_iter_tuples, batches))))
        while batch := _next_batch(output_rows, binary_indices):
            yield to_batch(batch, arrow_schema)

    return df.mapInArrow(
        lambda batches: _buffer_batches(process_batches(batches), arrow_schema), schema
    )


def flat_map(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    arg_cols: Sequence[Column | str],
    func: Callable[..., Iterable[tuple]],
    fields_ddl: str,
    n_identifying: int = 0,
) -> DataFrame:
    """Emit one row per tuple yielded by `func(*arg_cols)`, with `passthrough_cols` followed by `fields_ddl`.

    The first `n_identifying` columns form a deduplication key. Each task skips rows whose key it has seen
    recently, which saves work but does not replace deduplicating the result.
    """
    n_passthrough = len(passthrough_cols)
    selected_df = df.select(*passthrough_cols, *arg_cols)
    passthrough_fields = selected_df.schema.toNullable().fields[:n_passthrough]

    def expand(input_rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in (
            _drop_recent_duplicates(input_rows, n_identifying)
            if n_identifying
            else input_rows
        ):
            passthrough_values = row[:n_passthrough]
            for generated_values in func(*row[n_passthrough:]):
                yield passthrough_values + generated_values

    renamed_df = selected_df.toDF(
        *(f"_{index}" for index in range(n_passthrough + len(arg_cols)))
    )
    return map_partitions(
        renamed_df,
        expand,
        StructType(passthrough_fields + StructType.fromDDL(fields_ddl).fields),
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow input batches to about 1 MiB, unless the session already sets a limit.

    By default, a batch of file or range contents can reach 64 MiB, and a worker holds two at once. A streaming
    query started in this context keeps the limit for its lifetime.
    """
    if is_unset := spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _SLICE_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MAX_BATCH_BYTES_CONF)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, spilling to a temporary file beyond a few megabytes.

    A worker cannot read from its socket while writing to it. If it writes while Spark is still sending, the
    buffers fill in both directions and the connection can stall for minutes.
    """
    with SpooledTemporaryFile(_SPOOL_MAX_BYTES) as spool_file:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(spool_file, schema, options=options) as writer:
            for batch in batches:
                writer.write_batch(batch)
        spool_file.seek(0)
        yield from pa.ipc.open_stream(
            spool_file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _drop_recent_duplicates(
    rows: Iterator[tuple], n_identifying: int
) -> Iterator[tuple]:
    seen = set()
    for row in rows:
        if row[:n_identifying] not in seen:
            if len(seen) >= _DEDUP_CACHE_SIZE:
                seen.clear()
            seen.add(row[:n_identifying])
            yield row


def _iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield a batch's rows as tuples, converting only a small slice to Python objects at a time."""
    rows_per_slice = max(len(batch) * _SLICE_BYTES // max(batch.nbytes, 1), 1)
    for offset in range(0, len(batch), rows_per_slice):
        yield from zip(
            *map(_column_to_list, batch.slice(offset, rows_per_slice).columns)
        )


def _column_to_list(column: pa.Array) -> list:
    # Converting via NumPy is four times faster, but would turn nulls into NaN and lists into arrays.
    if (
        column.null_count
        or pa.types.is_nested(column.type)
        or pa.types.is_temporal(column.type)
    ):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _next_batch(rows: Iterator[tuple], binary_indices: list[int]) -> list[tuple]:
    if not binary_indices:
        return list(islice(rows, _BATCH_ROWS))
    batch, n_bytes = [], 0
    for row in islice(rows, _BATCH_ROWS):
        batch.append(row)
        n_bytes += sum(len(row[index] or b"") for index in binary_indices)
        if n_bytes >= _BATCH_BYTES:
            break
    return batch
