"""Jobs that review the detection rule on the click log and on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import rule_review
from clickguard.sources.messages import decode_messages, read_messages
from clickguard.sources.tables import read_table

# Reference SQL (DuckDB): each limit's bans, found limit by limit.
REQUEST_LIMIT_SWEEP_SQL = """
WITH w AS (
  SELECT ip, epoch_us(event_time) // 10000000 AS w, count(*) AS n FROM click_log
  WHERE ip IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
c AS (
  SELECT g.n AS clicks, coalesce(max(b.n), 0) AS most FROM w g
  LEFT JOIN w b ON b.ip = g.ip AND b.w + 1 <= g.w AND g.w < b.w + 61 GROUP BY g.ip, g.w, g.n),
l AS (SELECT unnest(range(1, (SELECT max(n) FROM w) + 1)) AS request_limit)
SELECT request_limit,
       (SELECT count(*) FROM w WHERE n > request_limit) AS detections,
       (SELECT count(DISTINCT ip) FROM w WHERE n > request_limit) AS addresses,
       (SELECT CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM c WHERE most > request_limit) AS banned_clicks
FROM l
"""

# Reference SQL (DuckDB): spans that begin with a click, and the one right before the edge.
WINDOW_EDGE_BURSTS_SQL = """
WITH c AS (
  SELECT ip, epoch_us(event_time) AS t FROM click_log WHERE ip IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT ip, t // 10000000 AS w, count(*) AS n FROM c GROUP BY ALL),
e AS (SELECT DISTINCT ip, (w + 1) * 10000000 AS e FROM w UNION SELECT DISTINCT ip, w * 10000000 FROM w),
s AS (
  SELECT e.ip, e, t AS b FROM e JOIN c ON c.ip = e.ip AND t > e - 10000000 AND t < e
  UNION SELECT ip, e, e - 1 FROM e),
p AS (
  SELECT s.ip, e, b, count(*) AS n FROM s JOIN c ON c.ip = s.ip AND t >= b AND t < b + 10000000 GROUP BY ALL),
m AS (SELECT ip, e, max(n) AS peak_requests FROM p GROUP BY ip, e HAVING max(n) > 20)
SELECT ip, make_timestamp(e) AS edge, peak_requests,
       EXISTS (SELECT 1 FROM w WHERE w.ip = m.ip AND n > 20 AND (w + 1) * 10000000 <= e
               AND e < (w + 61) * 10000000) AS already_banned
FROM m
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ip = m.ip AND n > 20 AND w IN (e // 10000000, e // 10000000 - 1))
"""


def _topic_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(read_messages(spark, f"{folder}/click_messages.parquet"), keep=("timestamp", "key", "value"))


def request_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """What each possible request limit would ban, to choose the limit by."""
    return rule_review.limit_sweep(read_table(spark, folder, "click_log"))


def detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each bot's requests reached the broker soon enough to register it within a minute."""
    return rule_review.detection_delay(_topic_clicks(spark, folder))


def lateness_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """What each allowed lateness up to an hour would lose, to choose the watermark by."""
    return rule_review.lateness_sweep(_topic_clicks(spark, folder))


def retry_false_bans(spark: SparkSession, folder: str) -> DataFrame:
    """Bans that exist only because producers' retries counted as requests."""
    clicks = _topic_clicks(spark, folder)
    # Digests stand for the messages, which are far longer.
    sent = clicks.select("ip", "event_time", F.md5("key").alias("key_digest"), F.md5("value").alias("value_digest"))
    return rule_review.retry_false_bans(sent, ["key_digest", "value_digest"])


def window_edge_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts that escape detection because they straddle two windows."""
    return rule_review.edge_bursts(read_table(spark, folder, "click_log"))
