"""Query plans over the weekly file listings of the long-term store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from sectorsift.operators import scheduling
from sectorsift.sources.tables import read_table

TRIAL_FILE_CAPS = (1, 100)

_FILES_SQL = "SELECT DISTINCT * FROM store_listing WHERE listed_at = (SELECT max(listed_at) FROM store_listing)"
_RUNNING_BYTES_SQL = f"""
SELECT path, length, (sum(length) OVER (ORDER BY path))::BIGINT AS running_bytes FROM ({_FILES_SQL})
"""


def _read_latest_listing(spark: SparkSession, tables: str) -> DataFrame:
    return scheduling.get_latest_listing(read_table(spark, tables, "store_listing"))


def file_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Split each listed file into block-sized ranges so that a large file can be scanned in parallel."""
    return scheduling.split_into_ranges(
        _read_latest_listing(spark, tables), scheduling.block_bytes()
    )


FILE_RANGES_SQL = f"""
WITH sized AS (SELECT path, length, if(block_size >= 1048576, block_size, 134217728) AS size FROM ({_FILES_SQL}))
SELECT path, range_start, least(size, length - range_start) AS range_length, length AS file_length
FROM (SELECT *, unnest(range(0, length, size)) AS range_start FROM sized)
"""


def total_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the files and bytes that a scan would schedule, per folder and for the whole store."""
    return scheduling.compute_folder_totals(_read_latest_listing(spark, tables))


TOTAL_BYTES_SQL = f"""
SELECT '/' AS folder, count(*) AS n_files, coalesce(sum(length), 0)::BIGINT AS total_bytes FROM ({_FILES_SQL})
UNION ALL
SELECT path[:slash - 1], count(*), sum(length)::BIGINT
FROM (SELECT path, length, unnest(generate_series(2, length(path))) AS slash FROM ({_FILES_SQL}))
WHERE path[slash] = '/' GROUP BY 1
"""


def limit_files(spark: SparkSession, tables: str) -> DataFrame:
    """Select the files for trial runs limited to 1 and 100 files."""
    first_files = scheduling.limit_files(
        _read_latest_listing(spark, tables), max(TRIAL_FILE_CAPS)
    )
    capped_files = first_files.withColumn(
        "file_cap", explode(lit(list(TRIAL_FILE_CAPS)))
    ).filter("file_no <= file_cap")
    return capped_files.selectExpr(
        "file_cap", "int(file_no) AS file_no", "path", "length"
    )


LIMIT_FILES_SQL = f"""
SELECT * FROM (SELECT unnest([1, 100]) AS file_cap, file_no, path, length
               FROM (SELECT *, (row_number() OVER (ORDER BY path))::INT AS file_no FROM ({_FILES_SQL})))
WHERE file_no <= file_cap
"""


def limit_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Select files for a single run until their cumulative size exceeds the byte budget."""
    return scheduling.limit_bytes(
        _read_latest_listing(spark, tables).select("path", "length")
    )


LIMIT_BYTES_SQL = f"SELECT * FROM ({_RUNNING_BYTES_SQL}) WHERE running_bytes - length <= 3510000000000"


def plan_scan_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Assign all files in the store to consecutive runs, each roughly the size of the byte budget."""
    return scheduling.plan_scan_runs(
        _read_latest_listing(spark, tables).select("path", "length")
    )


PLAN_SCAN_RUNS_SQL = f"""
SELECT path, length, running_bytes - length AS bytes_before, bytes_before // 3510000000000 AS run_no
FROM ({_RUNNING_BYTES_SQL})
"""


def listing_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Find files added, removed or modified between the two most recent listings."""
    return scheduling.diff_listings(read_table(spark, tables, "store_listing"))


LISTING_CHANGES_SQL = """
WITH aged AS (SELECT DISTINCT *, dense_rank() OVER (ORDER BY listed_at DESC) AS age FROM store_listing)
SELECT path, CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'modified' END AS change_kind,
       o.length AS old_length, n.length AS new_length
FROM (FROM aged WHERE age = 2) o FULL JOIN (FROM aged WHERE age = 1) n USING (path)
WHERE o.length IS DISTINCT FROM n.length OR o.modified_at IS DISTINCT FROM n.modified_at
"""


def scan_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """List the stored files that need scanning, with the reason for each."""
    return scheduling.find_scan_backlog(
        _read_latest_listing(spark, tables),
        read_table(spark, tables, "archived_findings"),
    )


SCAN_BACKLOG_SQL = f"""
WITH last AS (SELECT DISTINCT ON (path) path, run_id, scanned_at FROM archived_findings
              ORDER BY path, scanned_at DESC, run_id DESC),
     failed AS (SELECT DISTINCT path, run_id, true AS had_errors FROM archived_findings WHERE artifact_class = 'error')
SELECT path, length,
       CASE WHEN scanned_at IS NULL THEN 'no_record' WHEN modified_at > scanned_at THEN 'modified'
            WHEN had_errors THEN 'read_errors' END AS reason,
       scanned_at AS last_scanned_at
FROM ({_FILES_SQL}) LEFT JOIN last USING (path) LEFT JOIN failed USING (path, run_id)
WHERE length > 0 AND reason IS NOT NULL
"""
