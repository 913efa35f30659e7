"""Intermediate results in the shared folder `spark.checkpoint.dir`, where they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sectorsift.common import hadoop

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This session's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="sectorsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory, without creating it."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so it can be reused without recomputation."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint() if _scoped_folders.get() is None else spill(rows)


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint`, but also return aggregate metrics collected in the same pass."""
    observed_df, observation = _observe(rows, aggregates)
    return checkpoint(observed_df), observation.get


def spill(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that lasts until the application ends.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size statistics. This
    suits large results and iterative jobs, where size estimates would otherwise grow without bound.
    """
    spark = rows.sparkSession
    spill_dir = new_scratch_path(spark, "spill")
    rows.write.parquet(spill_dir)
    _register_cleanup(spark, spill_dir)
    return spark.read.schema(rows.schema).parquet(spill_dir)


def spill_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like `spill`, but bucket by `key` so later queries can group or join on it without another shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until it is loaded.
    """
    spark = rows.sparkSession
    spill_dir = new_scratch_path(spark, "spill")
    table_name = f"spill_{uuid.uuid4().hex}"
    rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).saveAsTable(
        table_name, "parquet", path=spill_dir
    )
    _register_cleanup(spark, spill_dir)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def spill_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `spill`, but also return aggregate metrics collected in the same pass."""
    observed_df, observation = _observe(rows, aggregates)
    return spill(observed_df), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this scope's intermediate results on exit, so they don't accumulate in long-running jobs.

    Yields a `spill` function for results that must outlive the scope.
    """
    scoped_dirs, outer_context = [], copy_context()
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield partial(outer_context.run, spill)
    finally:
        _scoped_folders.reset(token)
        for spill_dir in scoped_dirs:
            fs, path = hadoop.resolve(spark, spill_dir)
            fs.delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def _register_cleanup(spark: SparkSession, spill_dir: str) -> None:
    if (scoped_dirs := _scoped_folders.get()) is None:
        fs, path = hadoop.resolve(spark, spill_dir)
        fs.deleteOnExit(path)
    else:
        scoped_dirs.append(spill_dir)


def _observe(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )
