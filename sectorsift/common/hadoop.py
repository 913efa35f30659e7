"""Hadoop file operations missing from PySpark. Paths resolve the same way as in Spark's readers and writers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, path = resolve(spark, location)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, using the cluster's default scheme, host and working directory."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def get_conf(spark: SparkSession, key: str) -> str | None:
    """Return a value from the cluster's Hadoop configuration."""
    return spark._jsc.hadoopConfiguration().get(key)


def rename_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file unless `target` already exists, and return whether it was renamed."""
    (fs, source_path), (_, target_path) = resolve(spark, source), resolve(spark, target)
    return not fs.exists(target_path) and fs.rename(source_path, target_path)


def overwrite_file(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite `target` with the contents of `source`, streaming the bytes through the calling process."""
    (fs, source_path), (_, target_path) = resolve(spark, source), resolve(spark, target)
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    copy_bytes(
        fs.open(source_path),
        fs.create(target_path, True),
        spark._jsc.hadoopConfiguration(),
    )
