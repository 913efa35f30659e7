"""List an evidence directory and read byte ranges from its files. Both operations run on the executors.

Spark's `binaryFile` source is unsuitable for evidence: it skips empty files and names that start with
`.` or `_`, treats brackets and braces as glob patterns, and can neither split a file nor read one over 2 GiB.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count_if, expr, isnull, lit

from sectorsift.common import hadoop
from sectorsift.common.arrow import flat_map, map_partitions
from sectorsift.common.joins import skew_join
from sectorsift.common.scratch import checkpoint, checkpoint_with_metrics
from sectorsift.functions.descent import ScanWindow

ENTRIES_PER_TASK = 50_000
MARGIN_BYTES = 4096

_ENTRY_SCHEMA = "path string, length bigint, error string"
# Maps `pyarrow.fs` S3 option names to the corresponding Hadoop S3A config key suffixes.
_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}
_NEEDS_ESCAPE = re.compile("[\udc80-\udcff]|\ufffd(?=[89a-f][0-9a-f])")
_ESCAPED_BYTE = re.compile("\ufffd([89a-f][0-9a-f])".encode())


@dataclass(frozen=True)
class Folder:
    """A directory accessible from every executor. For a single file, `root` is its parent and `entry` its name.

    In file names that are not valid UTF-8, each invalid byte is escaped as U+FFFD followed by two hex digits.
    """

    filesystem: fs.FileSystem
    root: str
    entry: str = ""

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Resolve a location using the cluster's Hadoop configuration, as Spark does, but without glob expansion."""
        hadoop_filesystem, path = hadoop.resolve(spark, location)
        path = hadoop_filesystem.makeQualified(path)
        entry = ""
        if hadoop_filesystem.isFile(path):
            path, entry = path.getParent(), path.getName()
        if path.toUri().getScheme() == "viewfs":
            path = hadoop_filesystem.resolvePath(path)
        scheme = path.toUri().getScheme()
        host = path.toUri().getAuthority() or ""
        root = path.toUri().getPath()
        if scheme in ("s3", "s3a", "s3n"):
            filesystem = fs.S3FileSystem(**get_s3_options(spark, host))
            root = host + root
        else:
            filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{host}{quote(root)}")
        return cls(filesystem, root.rstrip("/") + "/", entry)

    def size_of(self, path: str) -> int | None:
        """Return the size of a file in bytes, or None for a directory.

        Directory symlinks are rejected: in copied evidence they can form cycles or point to the lab's own disks.
        """
        full_path = self._name(path)
        (info,) = self.filesystem.get_file_info([full_path])
        if info.is_file:
            return info.size
        if info.type != fs.FileType.Directory:
            raise OSError(
                "no such file or folder"
                if info.type == fs.FileType.NotFound
                else "not a regular file"
            )
        if self.filesystem.type_name == "local" and os.path.islink(full_path):
            raise OSError("link to a folder")
        return None

    def children(self, path: str) -> Iterator[tuple[str, int | None]]:
        """Yield `(path, size)` for each directory entry. The size is None unless the listing provides it."""
        if self.filesystem.type_name != "local":
            for info in self.filesystem.get_file_info(
                fs.FileSelector(self.root + path)
            ):
                yield info.path[len(self.root) :], info.size if info.is_file else None
            return
        with os.scandir(self._name(path)) as entries:
            for entry in entries:
                yield posixpath.join(path, _escape_name(entry.name)), None

    def open(self, path: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(self._name(path))

    def _name(self, path: str) -> os.PathLike:
        return _BytesPath(
            self.root.encode()
            + _ESCAPED_BYTE.sub(lambda m: bytes([int(m[1], 16)]), path.encode())
        )


class _BytesPath(bytes):
    """A path-like wrapper for bytes, since `pyarrow.fs` accepts byte paths only from path-like objects."""

    def __fspath__(self) -> bytes:
        return bytes(self)


def list_files(
    spark: SparkSession, location: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list the relative `path` and `length` of each file, including empty and hidden files."""
    return filter_files(
        list_entries(spark, location, entries_per_task=entries_per_task)
    )


def filter_files(entries_df: DataFrame) -> DataFrame:
    """Filter the output of `list_entries` to files."""
    return entries_df.filter("length IS NOT NULL").select("path", "length")


def list_entries(
    spark: SparkSession,
    location: str,
    paths_df: DataFrame | None = None,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return the `path` and `length` of each file, and an `error` for each path that could not be listed.

    `paths_df` restricts the listing to a single column of file and directory paths, relative to `location`.

    Each task stats up to `entries_per_task` child entries and returns only the paths of the rest. The next
    pass repartitions those across the cluster, so even a single flat directory is processed in parallel.
    """
    if not location or not hadoop.exists(spark, location):
        raise ValueError(f"no such file or folder: {location!r}")
    folder = Folder.at(spark, location)

    def list_partition(rows: Iterator[tuple[str, bool]]) -> Iterator[tuple]:
        n_seen = 0
        for start_path, recursive in rows:
            queue = deque([start_path])
            while queue:
                path = queue.popleft()
                try:
                    if (size := folder.size_of(path)) is not None:
                        yield path, size, None
                        continue
                    for child, size in folder.children(path) if recursive else ():
                        n_seen += 1
                        if size is None and n_seen <= entries_per_task:
                            queue.append(child)
                        else:
                            yield child, size, None
                except OSError as error:
                    yield path, None, error.strerror or str(error)

    if paths_df is None:
        result_dfs = []
        pending_df = spark.range(1, numPartitions=1).select(
            lit(folder.entry), lit(True)
        )
    else:
        rejected_df, pending_df = _resolve_input_paths(paths_df)
        result_dfs = [rejected_df]
    is_pending = isnull("length") & isnull("error")
    while True:
        listed_df = map_partitions(
            pending_df.toDF("path", "descends"), list_partition, _ENTRY_SCHEMA
        )
        listed_df, metrics = checkpoint_with_metrics(
            listed_df, n_left=count_if(is_pending)
        )
        result_dfs.append(listed_df.filter(~is_pending))
        if not metrics["n_left"]:
            entries_df = reduce(DataFrame.union, result_dfs)
            return entries_df if paths_df is None else checkpoint(entries_df.distinct())
        n_tasks = min(metrics["n_left"], 2 * spark.sparkContext.defaultParallelism)
        pending_df = (
            listed_df.filter(is_pending)
            .select("path", lit(True))
            .repartition(n_tasks, "path")
        )


def explode_path_and_ancestors() -> Column:
    """Explode `path` into one row for the path itself and one for each ancestor directory."""
    return expr(
        "explode(transform(split(path, '/'), (name, n) -> substring_index(path, '/', n + 1)))"
    )


def _resolve_input_paths(paths_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split paths into error rows for those that could escape the root directory, and valid paths to list.

    Paths are deduplicated and nested ones are marked non-recursive, so no directory is traversed twice.
    """
    paths_df = paths_df.toDF("path").dropna().distinct()
    is_invalid = col("path").rlike(r"(?:\A|/)\.{0,2}(?:/|\z)|\x00")
    rejected_df = paths_df.filter(is_invalid).selectExpr(
        "path", "bigint(NULL) AS length", "'not a relative path' AS error"
    )
    valid_df = paths_df.filter(~is_invalid)
    ancestors_df = valid_df.select(
        "path", explode_path_and_ancestors().alias("folder")
    ).filter("folder != path")
    nested_df = skew_join(
        ancestors_df, valid_df.toDF("folder"), ["folder"], "left_semi"
    ).select("path", lit(False))
    pending_df = (
        valid_df.withColumn("descends", lit(True))
        .union(nested_df)
        .groupBy("path")
        .agg(bool_and("descends"))
    )
    return rejected_df, pending_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def read_view(
    file: pa.NativeFile,
    range_start: int,
    range_length: int,
    file_length: int,
    margin: int,
) -> ScanWindow:
    """Read a byte range plus up to `margin` bytes on each side."""
    base_offset = max(0, range_start - margin)
    end = min(file_length, range_start + range_length + margin)
    data = file.read_at(end - base_offset, base_offset)
    if len(data) < end - base_offset:
        raise OSError(f"file is shorter than the {file_length} bytes listed")
    return ScanWindow(
        base_offset,
        data,
        range_start - base_offset,
        range_start + range_length - base_offset,
        end < file_length,
    )


def read_ranges(
    ranges_df: DataFrame, location: str, margin: int = MARGIN_BYTES
) -> DataFrame:
    """Read the raw bytes of each range from `split_into_ranges`, plus a margin, without reading the whole file.

    `content` starts at `base_offset`. A range that cannot be read has an `error` instead.
    """
    folder = Folder.at(ranges_df.sparkSession, location)

    def read_range(path: str, *extent: int) -> Iterator[tuple]:
        try:
            with folder.open(path) as file:
                window = read_view(file, *extent, margin)
            yield window.base, window.data, None
        except OSError as error:
            yield None, None, str(error)

    columns = ["path", "range_start", "range_length", "file_length"]
    return flat_map(
        ranges_df,
        columns[:3],
        columns,
        read_range,
        "base_offset bigint, content binary, error string",
    )


def get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return the endpoint, region and credentials configured on the cluster for an S3 bucket."""
    options = {
        option: hadoop.get_conf(spark, f"fs.s3a.bucket.{bucket}.{name}")
        or hadoop.get_conf(spark, f"fs.s3a.{name}")
        for option, name in _S3_SETTINGS.items()
    }
    return {option: value for option, value in options.items() if value}


def _escape_name(name: bytes) -> str:
    def escape(match: re.Match) -> str:
        return "".join(
            f"\ufffd{byte:02x}"
            for byte in match.group().encode(errors="surrogateescape")
        )

    return _NEEDS_ESCAPE.sub(escape, name.decode(errors="surrogateescape"))
