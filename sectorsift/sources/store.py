"""Result tables with atomic writes, so an interrupted or retried job never exposes partial output.

Each write is a regular Spark write to a new version directory, such as `000003-merge`, and is committed
once Spark creates its `_SUCCESS` marker. Nothing is overwritten or deleted, so concurrent readers are unaffected
and earlier versions are retained; `StoredTable.obsolete_folders` lists the directories that can be removed.
A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sectorsift.common import hadoop
from sectorsift.common.joins import lookup_join
from sectorsift.sources.folders import Folder

MAX_MERGES = 32

_COPY_BYTES = 8 << 20
_WRITE_NAME = re.compile(r"(\d+)-(?:full|append|merge)")
_REPORT_NAME = re.compile(r"report-\d{6,}\.txt")
# A merged row with `_clears_key` supersedes earlier versions of its key; `_is_marker` flags a delete-only tombstone.
_METADATA_FIELDS = "_write_no bigint, _clears_key boolean, _is_marker boolean"


class StoredTable:
    """A versioned table stored under `folder`. Merges replace all rows that match on the `key` columns."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the directories of the current snapshot: the latest full write and all later committed writes."""
        snapshot_folders = []
        for _, name in sorted(self._writes(), reverse=True):
            if hadoop.exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                snapshot_folders.insert(0, f"{self.folder}/{name}")
                if name.endswith("full"):
                    break
        return snapshot_folders

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded or uncommitted writes."""
        return sorted(
            {f"{self.folder}/{name}" for _, name in self._writes()}
            - set(self.current_folders())
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write."""
        folders = self.current_folders()
        merge_folders = [folder for folder in folders if folder.endswith("merge")]
        if not merge_folders:
            return self._load(folders, self.schema)
        if not self.key:
            raise ValueError(f"{self.folder} holds merges, so reading it takes its key")
        schema = StructType(
            self.schema.fields + StructType.fromDDL(_METADATA_FIELDS).fields
        )
        deletes_df = self._load(merge_folders, schema).filter("_clears_key")
        latest_deletes_df = deletes_df.groupBy(*self.key).agg(
            F.max("_write_no").alias("_cleared_by")
        )
        df = lookup_join(
            self._load(folders, schema).filter("_is_marker IS NULL"),
            latest_deletes_df,
            self.key,
            "left",
        )
        return df.filter("_cleared_by IS NULL OR _write_no >= _cleared_by").select(
            *self.schema.names
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of the table with `df`."""
        self._write(df.select(*self.schema.names), "full")

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return only the new rows, read back from storage."""
        return self._load(
            [self._write(df.select(*self.schema.names), "append")], self.schema
        )

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet."""
        self.append(
            df.join(self.read().select(*self.key), self.key, "left_anti")
            if self.exists()
            else df
        )

    def merge(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Atomically delete the rows matching `keys` and insert `df`. Without `keys`, upsert `df` by key.

        Only the delta is written. After `MAX_MERGES` merges the table is compacted to keep reads cheap.
        """
        changes_df = df.select(
            *self.schema.names, lit(keys is None).alias("_clears_key")
        )
        if keys is not None:
            tombstones_df = keys.selectExpr(
                *self.key, "true AS _clears_key", "true AS _is_marker"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, "merge")
        if len(self.current_folders()) > MAX_MERGES:
            self.replace(self.read())

    def _write(self, df: DataFrame, kind: str) -> str:
        version = max((version for version, _ in self._writes()), default=0) + 1
        if kind != "full":
            df = df.withColumn("_write_no", lit(version).cast("bigint"))
        writer = df.write.format(self.file_format).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        folder = f"{self.folder}/{version:06d}-{kind}"
        writer.save(folder)
        return folder

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return _load(self.spark, folders, schema, self.file_format)

    def _writes(self) -> list[tuple[int, str]]:
        names = hadoop.list_names(self.spark, self.folder)
        return [
            (int(match[1]), name)
            for name in names
            if (match := _WRITE_NAME.fullmatch(name))
        ]


class BucketedLog:
    """An append-only table partitioned by `bucket`, so reads open only the requested partitions."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame) -> None:
        """Append `df` as one file per bucket, which makes the write atomic within each bucket."""
        df = df.select(*self.schema.names, "bucket").repartition("bucket")
        df.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
            "bucket"
        ).parquet(self.folder)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        partitions = {
            name
            for name in hadoop.list_names(self.spark, self.folder)
            if name.startswith("bucket=")
        }
        selected = (
            partitions
            if buckets is None
            else partitions & {f"bucket={bucket}" for bucket in buckets}
        )
        return _load(
            self.spark,
            [f"{self.folder}/{name}" for name in sorted(selected)],
            self.schema,
            "parquet",
        )


def publish(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Replace the table under `folder` with `df` and return it, read back from storage."""
    table = StoredTable(df.sparkSession, folder, df.schema, file_format=file_format)
    table.replace(df)
    return table.read()


def publish_text(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write a single column of lines to `folder/report-*.txt` and return them, read back from storage.

    Text reports are read with standard tools that are unaware of table versions. Existing report files are therefore
    overwritten once the new ones are fully staged, and leftover ones are truncated. Other files are not modified.
    """
    spark = lines_df.sparkSession
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    filesystem, staging_path = hadoop.resolve(spark, staging)
    try:
        lines_df.write.text(staging, compression="none")
        part_files = sorted(
            name
            for name in hadoop.list_names(spark, staging)
            if name.startswith("part-")
        )
        report_files = [f"report-{index:06d}.txt" for index in range(len(part_files))]
        for name in set(
            filter(_REPORT_NAME.fullmatch, hadoop.list_names(spark, folder))
        ).difference(report_files):
            filesystem.create(
                hadoop.resolve(spark, f"{folder}/{name}")[1], True
            ).close()
        conflicts = []
        for part, name in zip(part_files, report_files):
            if not hadoop.rename_if_absent(
                spark, f"{staging}/{part}", f"{folder}/{name}"
            ):
                conflicts.append((part, name))
        if conflicts:
            _overwrite_files(spark, staging, folder, conflicts)
    finally:
        filesystem.delete(staging_path, True)
    return _load(
        spark, [f"{folder}/{name}" for name in report_files], lines_df.schema, "text"
    )


def _overwrite_files(
    spark: SparkSession, staging: str, folder: str, pairs: list[tuple[str, str]]
) -> None:
    """Overwrite files in `folder` with the paired part files from `staging`, using one task per file."""
    try:
        source = Folder.at(spark, staging)
        target = Folder.at(spark, folder)
    except (OSError, pa.ArrowException):
        # Fall back to the driver: Python tasks cannot access a filesystem that only has a Hadoop connector.
        for part, name in pairs:
            hadoop.overwrite_file(spark, f"{staging}/{part}", f"{folder}/{name}")
        return
    # On a local filesystem, Hadoop keeps a `.crc` sidecar for each file and rejects the file on a checksum mismatch.
    staged = {name for name, _ in source.children("")}
    checksums = {
        part: [(f".{part}.crc", f".{name}.crc")]
        for part, name in pairs
        if f".{part}.crc" in staged
    }
    tasks = [[(part, name), *checksums.get(part, [])] for part, name in pairs]

    def copy_files(file_pairs: list[tuple[str, str]]) -> None:
        for part, name in file_pairs:
            with source.open(part) as src, target.filesystem.open_output_stream(
                target.root + name, None
            ) as dst:
                shutil.copyfileobj(src, dst, _COPY_BYTES)

    spark.sparkContext.parallelize(tasks, len(tasks)).foreach(copy_files)


def _load(
    spark: SparkSession, locations: list[str], schema: StructType, file_format: str
) -> DataFrame:
    if not locations:
        return (
            spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in locations
    ]
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("lineSep", "\n")
        .load(escaped_paths)
    )
