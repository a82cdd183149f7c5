"""Jobs that tag clicks with whether a ban covers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.config import DEFAULT_RULE, STRICT_RULE
from clickguard.operators.detection import detections, window_counts
from clickguard.operators.broadcast import BROADCAST_MAX_ROWS
from clickguard.operators.tagging import tag_with_bans, tag_with_history
from clickguard.plans.common import DEFAULT_AS_OF
from clickguard.sources.tables import read_table

# Oracle SQL (DuckDB), stating the result independently: tag every click against the stored bans, joining on ip.
TAG_EVENTS_SQL = """
SELECT c.url, c.ip, c.event_type, c.event_time, c.user_agent,
       c.event_time >= b.event_time
         AND epoch(date_trunc('second', c.event_time)) < epoch(date_trunc('second', b.event_time)) + 600 AS is_bot
FROM click_log c LEFT JOIN ban_entries b ON c.ip = b.ip
"""

# Oracle SQL (DuckDB), stating the result independently: tag every click against the detection history.
TAG_HISTORY_SQL = """
WITH d AS (
  SELECT ip, make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS d
  FROM click_log WHERE event_time IS NOT NULL AND ip IS NOT NULL
  GROUP BY ip, epoch_us(event_time) // 10000000 HAVING count(*) > 20)
SELECT c.url, c.ip, c.event_type, c.event_time, c.user_agent,
       coalesce(EXISTS (SELECT 1 FROM d WHERE d.ip = c.ip AND d.d <= c.event_time
              AND epoch_us(c.event_time) // 1000000 < epoch_us(d.d) // 1000000 + 600), false) AS is_bot
FROM click_log c
"""


def tag_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left outer join of click_log to every stored ban on ip, with the coverage flag."""
    clicks = read_table(spark, sf_dir, "click_log")
    bans = read_table(spark, sf_dir, "ban_entries").select("ip", "event_time")
    return tag_with_bans(clicks, bans, DEFAULT_RULE.ban_seconds, broadcast_max_rows=BROADCAST_MAX_ROWS)


def tag_live_bans(spark: SparkSession, sf_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tag click_log against the bans still live in the store at ``as_of``."""
    from clickguard.plans.stores import ban_list_scan

    clicks = read_table(spark, sf_dir, "click_log")
    return tag_with_bans(
        clicks, ban_list_scan(spark, sf_dir, as_of), DEFAULT_RULE.ban_seconds, broadcast_max_rows=BROADCAST_MAX_ROWS
    )


def _history(spark: SparkSession, sf_dir: str, rule) -> DataFrame:
    clicks = read_table(spark, sf_dir, "click_log")
    dets = detections(window_counts(clicks, rule), rule)
    return tag_with_history(clicks, dets, rule.ban_seconds)


def tag_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per click: covered by any detection of its address (default rule)."""
    return _history(spark, sf_dir, DEFAULT_RULE)


def tag_history_strict_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per click under the strict rule (20 or more, ban from window start)."""
    return _history(spark, sf_dir, STRICT_RULE)
