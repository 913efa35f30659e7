"""Incrementally update the stored findings as evidence files are added, replaced or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from sectorsift.functions.descent import DEFAULT_RULES, ScanRules
from sectorsift.operators.scan import FINDINGS_SCHEMA, scan_contents
from sectorsift.sources.store import StoredTable


def findings_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the evidence folder's findings table, keyed by path so that findings can be replaced per file."""
    return StoredTable(spark, table_dir, FINDINGS_SCHEMA, ["path"])


def merge_file_changes(
    table: StoredTable, changes: DataFrame, rules: ScanRules = DEFAULT_RULES
) -> None:
    """Merge file changes into a `findings_table`, scanning only each file's latest change, if it is a `put`.

    `changes` must include the latest change of every file it references. Old findings are deleted and
    new ones inserted in a single write, so the merge is safe to interrupt or retry.
    """
    row_number = F.row_number().over(
        Window.partitionBy("path").orderBy(desc("changed_at"), desc("change_id"))
    )
    upserted_files = changes.withColumn("position", row_number).filter(
        "position = 1 AND change_kind = 'put'"
    )
    table.merge(scan_contents(upserted_files, rules), changes.select("path").distinct())
