"""Reports on how much traffic is automated and who sends it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators.detection import detections, window_counts
from clickguard.operators.reports import hourly_bot_share, top_offenders
from clickguard.operators.tagging import tag_with_history
from clickguard.sources.tables import read_table

# Oracle SQL (DuckDB), stating the result independently: per hour, clicks and clicks covered by a detection.
HOURLY_BOT_SHARE_SQL = """
WITH d AS (
  SELECT ip, make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS d
  FROM click_log WHERE event_time IS NOT NULL AND ip IS NOT NULL
  GROUP BY ip, epoch_us(event_time) // 10000000 HAVING count(*) > 20),
t AS (
  SELECT c.event_time,
         EXISTS (SELECT 1 FROM d WHERE d.ip = c.ip AND d.d <= c.event_time
                 AND epoch_us(c.event_time) // 1000000 < epoch_us(d.d) // 1000000 + 600) AS is_bot
  FROM click_log c WHERE c.event_time IS NOT NULL)
SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS clicks, count(*) FILTER (WHERE is_bot) AS bot_clicks,
       (count(*) FILTER (WHERE is_bot))::DOUBLE / count(*) AS bot_share
FROM t GROUP BY 1
"""


def _tagged(spark: SparkSession, sf_dir: str):
    clicks = read_table(spark, sf_dir, "click_log")
    counts = window_counts(clicks)
    return counts, tag_with_history(clicks, detections(counts))


def bot_traffic_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC hour of click_log: clicks, clicks inside a ban, and the share."""
    return hourly_bot_share(_tagged(spark, sf_dir)[1])


def top_bot_addresses(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The addresses of click_log flagged in the most windows, with their click totals."""
    counts, tagged = _tagged(spark, sf_dir)
    return top_offenders(counts, tagged, n)
