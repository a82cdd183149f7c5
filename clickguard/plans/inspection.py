"""Jobs for reconciling copies of the access log and inspecting clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators.file_audit import audit_files, classified_lines
from clickguard.operators.reconcile import earliest, extra_rows, extra_rows_counted, keyed_changes
from clickguard.schemas import ACCESS_LOG_KEY, ACCESS_LOG_SCHEMA, EVENT_RECORD, conform
from clickguard.sources.tables import read_table

# Oracle SQL (DuckDB), stating the result independently: the hundred earliest timed clicks in a total order.
EARLIEST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time, ip NULLS FIRST, url NULLS FIRST,
            event_type NULLS FIRST, user_agent NULLS FIRST) AS INTEGER) AS rank,
       url, ip, event_type, event_time, user_agent
FROM click_log WHERE event_time IS NOT NULL
ORDER BY event_time, ip NULLS FIRST, url NULLS FIRST, event_type NULLS FIRST, user_agent NULLS FIRST
LIMIT 100
"""

# Oracle SQL (DuckDB), stating the result independently: click_log bound to the event record.
SCHEMA_CONFORM_SQL = "SELECT url, ip, event_type, event_time FROM click_log"

# Reference SQL (DuckDB): keys at which log_export differs from access_log.
REPLICA_REPAIR_SQL = """
WITH x AS (
  SELECT ip, event_time, url, count(*) AS n, min((event_type IS NULL, event_type, is_bot IS NULL, is_bot)) AS v
  FROM log_export GROUP BY ALL)
SELECT ip, event_time, url,
       CASE WHEN x.n IS NULL THEN 'insert' WHEN a.k IS NULL THEN 'delete' ELSE 'replace' END AS action,
       event_type, is_bot
FROM x FULL JOIN (SELECT *, 1 AS k FROM access_log) a USING (ip, event_time, url)
WHERE x.n IS NULL OR a.k IS NULL OR x.n > 1
   OR x.v IS DISTINCT FROM (event_type IS NULL, event_type, is_bot IS NULL, is_bot)
"""


def _log_pair(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    actual = conform(read_table(spark, sf_dir, "log_export"), ACCESS_LOG_SCHEMA)
    expected = conform(read_table(spark, sf_dir, "access_log"), ACCESS_LOG_SCHEMA)
    return actual, expected


def reconcile_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct rows of log_export that access_log does not have."""
    return extra_rows(*_log_pair(spark, sf_dir))


def reconcile_multiset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of log_export beyond their count in access_log."""
    return extra_rows_counted(*_log_pair(spark, sf_dir))


def earliest_rows(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` earliest timed clicks, ranked, ties broken by every column."""
    clicks = read_table(spark, sf_dir, "click_log")
    return earliest(clicks, n, "event_time", ("ip", "url", "event_type", "user_agent"))


def schema_conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """click_log bound by name to the event record; extra columns dropped."""
    return conform(read_table(spark, sf_dir, "click_log"), EVENT_RECORD)


def replica_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The changes that turn the exported copy back into the access log."""
    return keyed_changes(*_log_pair(spark, sf_dir), ACCESS_LOG_KEY)


def audit_landing(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Audit the files that ``lines`` come from and write each rejected line to ``rejects_path``."""
    lines = classified_lines(lines).persist()
    lines.filter("kind = 'reject'").select("file_path", "line_number", "line").write.parquet(rejects_path)
    return audit_files(lines)
