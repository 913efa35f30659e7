"""Query plans over the logs of past scan runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorsift.common.scratch import new_scratch_path
from sectorsift.functions.addresses import ADDRESS
from sectorsift.jobs import ingest
from sectorsift.operators import reports
from sectorsift.sources.tables import read_table


def load_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse the text reports in the logs into a typed findings table, quarantining malformed lines."""
    return ingest.load_reports(
        read_table(spark, tables, "run_logs"),
        output or new_scratch_path(spark, "reports"),
    )


def _unescape_sql(field: str) -> str:
    return rf"""array_to_string(list_transform(regexp_extract_all({field}, '(?s)\\[\\tn]|.'),
                lambda c: CASE c WHEN '\\' THEN '\' WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) ELSE c END), '')"""


LOAD_REPORTS_SQL = f"""
WITH lines AS (SELECT DISTINCT run_id, log_name, line_no, string_split(line_text, chr(9)) AS f
               FROM run_logs WHERE log_name != '{reports.SCHEDULE_LOG}')
SELECT run_id, {_unescape_sql("f[1]")} AS path, regexp_extract(f[2], '(.*)-', 1) AS recursion_prefix,
       regexp_extract(f[2], '[0-9]+$')::BIGINT AS byte_offset, f[3] AS artifact_class,
       {_unescape_sql("f[4]")} AS artifact, len(regexp_extract_all(f[2], 'ZIP'))::INT AS depth,
       count(*) AS times_printed
FROM lines
WHERE len(f) = 4 AND f[1] != '' AND regexp_full_match(f[2], '([0-9]{{1,18}}-G?ZIP-)*[0-9]{{1,18}}')
  AND CASE WHEN f[3] = 'email' THEN regexp_full_match(f[4], '{ADDRESS}')
           WHEN f[3] IN ('zip', 'gzip')
           THEN regexp_full_match(f[4], '[0-9a-f]{{32}}|truncated|corrupt|unsupported|too_large')
           ELSE f[3] = 'error' AND f[4] != '' END
GROUP BY ALL
"""


def audit_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each past run completed and processed all the bytes it scheduled."""
    return reports.audit_runs(read_table(spark, tables, "run_logs"))


AUDIT_RUNS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT *,
           try_cast(regexp_extract(line_text, '(?s)^adding ([0-9]{{1,15}}) bytes at path .+$', 1) AS BIGINT) AS added,
           try_cast(regexp_extract(line_text, '^total bytes processed: ([0-9]{{1,15}})$', 1) AS BIGINT) AS total
    FROM run_logs WHERE log_name = '{reports.SCHEDULE_LOG}')
SELECT run_id, count(added) AS n_files, coalesce(sum(added), 0)::BIGINT AS bytes_added,
       arg_max(total, line_no) AS bytes_reported,
       CASE WHEN count(line_no) = 0 THEN 'no_driver_log'
            WHEN count(total) = 0 OR count(*) FILTER (line_text = 'Done.') = 0 THEN 'unfinished'
            WHEN bytes_added != bytes_reported THEN 'mismatch' ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT run_id FROM run_logs) LEFT JOIN lines USING (run_id) GROUP BY run_id
"""
