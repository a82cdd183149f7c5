"""Jobs over the two stores: the ban list and the access log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT_RULE
from clickguard.operators.detection import detections, window_counts
from clickguard.operators.expiry import ban_entries, live_entries
from clickguard.operators.tagging import tag_with_history
from clickguard.plans.common import DEFAULT_AS_OF, SECOND_DAY
from clickguard.schemas import ACCESS_LOG_SCHEMA, conform
from clickguard.sinks.access_log import AccessLog
from clickguard.sinks.ban_list import BanList
from clickguard.sources.tables import read_table
from clickguard.storage import work_folder

# Oracle SQL (DuckDB), stating the result independently: bans live at the default instant.
BAN_LIST_SCAN_SQL = """
SELECT ip, event_time FROM ban_entries
WHERE expires_at > TIMESTAMPTZ '2026-03-02 12:00:00+00'
"""

# Oracle SQL (DuckDB), stating the result independently: stored bans merged with new detections, latest start wins.
BAN_LIST_UPSERT_SQL = """
WITH d AS (
  SELECT ip, make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS event_time
  FROM click_log WHERE event_time IS NOT NULL AND ip IS NOT NULL
  GROUP BY ip, epoch_us(event_time) // 10000000 HAVING count(*) > 20)
SELECT ip, max(event_time) AS event_time FROM (
  SELECT ip, CAST(event_time AS TIMESTAMP) AS event_time FROM ban_entries
  UNION ALL SELECT ip, event_time FROM d)
GROUP BY ip
"""

# Oracle SQL (DuckDB), stating the result independently: ban-list entries with expiry refreshed by every detection.
BAN_EXPIRY_REFRESHED_SQL = """
WITH d AS (
  SELECT DISTINCT ip, make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS d
  FROM click_log WHERE event_time IS NOT NULL AND ip IS NOT NULL
  GROUP BY ip, epoch_us(event_time) // 10000000 HAVING count(*) > 20),
g AS (
  SELECT ip, d, CASE WHEN lag(d) OVER (PARTITION BY ip ORDER BY d) IS NULL
                       OR d >= lag(d) OVER (PARTITION BY ip ORDER BY d) + INTERVAL 600 SECOND
                     THEN 1 ELSE 0 END AS new_run
  FROM d),
r AS (SELECT ip, d, sum(new_run) OVER (PARTITION BY ip ORDER BY d) AS run FROM g)
SELECT ip, min(d) AS created_at, max(d) + INTERVAL 600 SECOND AS expires_at, max(d) AS event_time
FROM r GROUP BY ip, run
"""

# Oracle SQL (DuckDB), stating the result independently: ban-list entries with expiry counted from creation.
BAN_EXPIRY_SQL = """
WITH RECURSIVE d AS (
  SELECT DISTINCT ip, make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS d
  FROM click_log WHERE event_time IS NOT NULL AND ip IS NOT NULL
  GROUP BY ip, epoch_us(event_time) // 10000000 HAVING count(*) > 20),
c AS (
  SELECT ip, min(d) AS created_at FROM d GROUP BY ip
  UNION ALL
  SELECT c.ip, (SELECT min(d.d) FROM d WHERE d.ip = c.ip AND d.d >= c.created_at + INTERVAL 600 SECOND)
  FROM c
  WHERE (SELECT min(d.d) FROM d WHERE d.ip = c.ip AND d.d >= c.created_at + INTERVAL 600 SECOND) IS NOT NULL)
SELECT c.ip, c.created_at, c.created_at + INTERVAL 600 SECOND AS expires_at,
       (SELECT max(d.d) FROM d WHERE d.ip = c.ip AND d.d >= c.created_at
          AND d.d < c.created_at + INTERVAL 600 SECOND) AS event_time
FROM c
"""

# Oracle SQL (DuckDB), stating the result independently: the access log after
# upserting click_log tagged against its detection history.
ACCESS_LOG_UPSERT_SQL = """
WITH d AS (
  SELECT ip, make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS d
  FROM click_log WHERE event_time IS NOT NULL AND ip IS NOT NULL
  GROUP BY ip, epoch_us(event_time) // 10000000 HAVING count(*) > 20),
t AS (
  SELECT c.ip, c.event_type, c.event_time, c.url,
         EXISTS (SELECT 1 FROM d WHERE d.ip = c.ip AND d.d <= c.event_time
                 AND epoch_us(c.event_time) // 1000000 < epoch_us(d.d) // 1000000 + 600) AS is_bot
  FROM click_log c
  WHERE c.ip IS NOT NULL AND c.event_time IS NOT NULL AND c.url IS NOT NULL),
b AS (
  SELECT ip, event_time, url,
         arg_max(event_type, (is_bot::INT, event_type IS NOT NULL, coalesce(event_type, ''))) AS event_type,
         bool_or(is_bot) AS is_bot
  FROM t GROUP BY ip, event_time, url)
SELECT a.ip, a.event_type, a.event_time, a.url, a.is_bot FROM access_log a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ip = a.ip AND b.event_time = a.event_time AND b.url = a.url)
UNION ALL
SELECT ip, event_type, event_time, url, is_bot FROM b
"""

# Oracle SQL (DuckDB), stating the result independently: the stored access log.
ACCESS_LOG_SCAN_SQL = "SELECT ip, event_type, event_time, url, is_bot FROM access_log"

# Reference SQL (DuckDB): the busiest gateway's stored clicks since the second day.
ACCESS_LOG_POINT_LOOKUP_SQL = """
SELECT ip, event_type, event_time, url, is_bot FROM access_log
WHERE ip = '100.64.0.1' AND event_time >= TIMESTAMPTZ '2026-03-03 00:00:00+00'
ORDER BY event_time DESC, url
"""

# Reference SQL (DuckDB): the access log with flags by the click log's detections.
ACCESS_LOG_REFLAG_SQL = """
WITH d AS (
  SELECT ip, epoch_us(event_time) // 10000000 * 10 + 10 AS d FROM click_log
  WHERE event_time IS NOT NULL AND ip IS NOT NULL GROUP BY ip, epoch_us(event_time) // 10000000 HAVING count(*) > 20)
SELECT ip, event_type, event_time, url,
       EXISTS (SELECT 1 FROM d WHERE d.ip = a.ip AND d * 1000000 <= epoch_us(event_time)
               AND epoch_us(event_time) < (d + 600) * 1000000) AS is_bot
FROM access_log a
"""

# Oracle SQL (DuckDB), stating the result independently: distinct exported rows the stored log does not have.
RECONCILE_DISTINCT_SQL = """
SELECT ip, event_type, event_time, url, is_bot FROM log_export
EXCEPT
SELECT ip, event_type, event_time, url, is_bot FROM access_log
"""

# Oracle SQL (DuckDB), stating the result independently: exported rows beyond their count in the stored log.
RECONCILE_MULTISET_SQL = """
SELECT ip, event_type, event_time, url, is_bot FROM log_export
EXCEPT ALL
SELECT ip, event_type, event_time, url, is_bot FROM access_log
"""


# -- ban list -------------------------------------------------------------
def _stored_bans(spark: SparkSession, sf_dir: str, path: str) -> BanList:
    return BanList(spark, path, DEFAULT_RULE.ttl_seconds).create(read_table(spark, sf_dir, "ban_entries"))


def ban_list_scan(spark: SparkSession, sf_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bans of the stored list still live at ``as_of``: one row per address."""
    entries = read_table(spark, sf_dir, "ban_entries")
    at = F.lit(as_of)
    return entries.where(F.col("expires_at") > at).select("ip", "event_time")


def ban_list_upsert(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the click_log detections into the stored list and return it (ip, event_time)."""
    path = table_path or f"{work_folder(spark, 'ban_list_upsert')}/ban_list"
    bans = _stored_bans(spark, sf_dir, path)
    clicks = read_table(spark, sf_dir, "click_log")
    bans.upsert(detections(window_counts(clicks)), batch_id=0, writer="click_log")
    return BanList(spark, path).entries().select("ip", "event_time")


def _detections(spark: SparkSession, sf_dir: str) -> DataFrame:
    clicks = read_table(spark, sf_dir, "click_log")
    return detections(window_counts(clicks))


def ban_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replayed ban-list entries, each living 600 s from its creation."""
    return ban_entries(_detections(spark, sf_dir), DEFAULT_RULE.ttl_seconds, "created")


def ban_expiry_refreshed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replayed ban-list entries whose expiry every new detection pushes back."""
    return ban_entries(_detections(spark, sf_dir), DEFAULT_RULE.ttl_seconds, "refreshed")


def live_bans_replay(
    spark: SparkSession, sf_dir: str, as_of=DEFAULT_AS_OF, expiry: str = "created"
) -> DataFrame:
    """The ban list as it stood at ``as_of``, replayed from the detection history."""
    return live_entries(_detections(spark, sf_dir), as_of, DEFAULT_RULE.ttl_seconds, expiry)


# -- access log ---------------------------------------------------------------
def _stored_log(spark: SparkSession, sf_dir: str, path: str) -> AccessLog:
    return AccessLog.create_from(spark, path, read_table(spark, sf_dir, "access_log"))


def access_log_scan(
    spark: SparkSession, sf_dir: str, ip: str | None = None, start=None, end=None
) -> DataFrame:
    """The stored access log, typed by its own schema, optionally filtered."""
    df = conform(read_table(spark, sf_dir, "access_log"), ACCESS_LOG_SCHEMA)
    if ip is not None:
        df = df.where(F.col("ip") == ip)
    if start is not None:
        df = df.where(F.col("event_time") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("event_time") < F.lit(end))
    return df


def tagged_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """click_log tagged against its own detection history, as access-log rows."""
    clicks = read_table(spark, sf_dir, "click_log")
    tagged = tag_with_history(clicks, detections(window_counts(clicks)), DEFAULT_RULE.ban_seconds)
    return conform(tagged, ACCESS_LOG_SCHEMA)


def access_log_upsert(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert the tagged click_log into the stored access log and return the table."""
    root = folder or work_folder(spark, "access_log_upsert")
    log = _stored_log(spark, sf_dir, f"{root}/access_log")
    log.upsert(tagged_clicks(spark, sf_dir), batch_id=0, writer="click_log", rejects_path=f"{root}/rejects")
    return AccessLog(spark, f"{root}/access_log").scan()


def access_log_point_lookup(
    spark: SparkSession, sf_dir: str, ip: str = "100.64.0.1", start: dt.datetime = SECOND_DAY, end: dt.datetime | None = None
) -> DataFrame:
    """One address's recent clicks, newest first, from the folders and blocks that can hold them."""
    log = _stored_log(spark, sf_dir, f"{work_folder(spark, 'access_log_point_lookup')}/access_log")
    return log.scan(ip, start, end).orderBy(F.desc("event_time"), "url")


def access_log_reflag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct the stored flags by the detections of the whole click log and return the table."""
    log = _stored_log(spark, sf_dir, f"{work_folder(spark, 'access_log_reflag')}/access_log")
    log.reflag(_detections(spark, sf_dir), DEFAULT_RULE.ban_seconds)
    return log.scan()


def _export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(read_table(spark, sf_dir, "log_export"), ACCESS_LOG_SCHEMA)


def save_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a new access-log table from log_export; fails on an existing table."""
    log = AccessLog(spark, f"{work_folder(spark, 'save_create')}/access_log")
    log.save(_export(spark, sf_dir), "errorifexists")
    return log.scan()


def save_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace a table holding access_log with the rows of log_export."""
    log = _stored_log(spark, sf_dir, f"{work_folder(spark, 'save_overwrite')}/access_log")
    log.save(_export(spark, sf_dir), "overwrite")
    return log.scan()


def save_ignore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write log_export only if the table is missing; it holds access_log, so nothing changes."""
    log = _stored_log(spark, sf_dir, f"{work_folder(spark, 'save_ignore')}/access_log")
    log.save(_export(spark, sf_dir), "ignore")
    return log.scan()
