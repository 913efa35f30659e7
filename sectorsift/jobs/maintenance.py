"""Maintenance jobs for the findings archive and the hash lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sectorsift.common.scratch import checkpoint
from sectorsift.functions.columns import FINDING_KEY
from sectorsift.operators.archive import latest_findings
from sectorsift.operators.hash_lists import (
    normalize_hashes,
    refilter_findings,
    build_stop_list,
    find_widespread_payloads,
)
from sectorsift.sources.store import StoredTable, publish
from sectorsift.sources.tables import SCHEMAS

WIDESPREAD_SET_NAME = "widespread"


def compact_archive(archive: DataFrame, output_dir: str) -> DataFrame:
    """Write the deduplicated findings of each image's latest run and return the stored rows.

    The table is sorted by path and location, so a filter on one image can skip unrelated files while
    a very large image is still split across many files.
    """
    return publish(latest_findings(archive).orderBy(*FINDING_KEY), output_dir)


def refilter_archive(
    archive: DataFrame, known_hashes: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the findings of all runs, excluding currently stop-listed payloads and their contents."""
    return publish(
        refilter_findings(archive, build_stop_list(known_hashes)), output_dir
    )


def extend_stop_list(
    archive: DataFrame, catalogue: DataFrame, known_hashes: DataFrame, output_dir: str
) -> DataFrame:
    """Append widespread payloads that have no verdict yet to a stored copy of the hash list.

    Returns the full result of `find_widespread_payloads`, including payloads that were not appended.
    """
    table = StoredTable(archive.sparkSession, output_dir, SCHEMAS["known_hashes"])
    if not table.exists():
        table.replace(known_hashes)
    widespread = checkpoint(find_widespread_payloads(archive, catalogue, known_hashes))
    classified = normalize_hashes(table.read()).filter("verdict IN ('ignore', 'alert')")
    new_hashes = widespread.filter("outcome = 'added'").join(
        classified.select("md5").distinct(), "md5", "left_anti"
    )
    table.append(
        new_hashes.withColumns(
            {"verdict": lit("ignore"), "set_name": lit(WIDESPREAD_SET_NAME)}
        )
    )
    return widespread
