"""The corpus tables and their declared schemas. Each is stored at `<folder>/<name>.parquet`, a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorsift.common import hadoop

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Test items that must not leak into training data.
    "benchmark": "item_id bigint, text string",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SPLIT_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if the input files are too few and too small to use all cores."""
    docs = read_table(spark, folder, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if 3 * len(docs.inputFiles()) >= n_cores:
        return docs
    filesystem, path = hadoop.resolve(spark, f"{folder}/documents.parquet")
    is_small = filesystem.getContentSummary(path).getLength() < n_cores * _SPLIT_BYTES
    return docs.repartition(n_cores, "doc_id") if is_small else docs
