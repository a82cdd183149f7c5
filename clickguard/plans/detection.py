"""Jobs that count requests per window and list bot detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT_RULE, STRICT_RULE
from clickguard.operators.detection import detections, window_counts
from clickguard.operators.latest import last_seen
from clickguard.sources.messages import decode_messages, read_messages
from clickguard.sources.tables import read_table

# Oracle SQL (DuckDB), stating the result independently: the window counts over click_log.
WINDOW_COUNTS_SQL = """
SELECT ip,
       count(*) AS num_of_requests,
       count(*) > 20 AS is_bot,
       make_timestamp(epoch_us(event_time) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS window_end
FROM click_log
WHERE event_time IS NOT NULL
GROUP BY ip, epoch_us(event_time) // 10000000
"""

# Oracle SQL (DuckDB), stating the result independently: the detections under the default rule.
BOT_DETECTIONS_SQL = """
SELECT ip, make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS event_time
FROM click_log
WHERE event_time IS NOT NULL
GROUP BY ip, epoch_us(event_time) // 10000000
HAVING count(*) > 20
"""

# Oracle SQL (DuckDB), stating the result independently: the detections under the strict rule.
BOT_DETECTIONS_STRICT_RULE_SQL = """
SELECT ip, make_timestamp(epoch_us(event_time) // 10000000 * 10000000) AS event_time
FROM click_log
WHERE event_time IS NOT NULL
GROUP BY ip, epoch_us(event_time) // 10000000
HAVING count(*) >= 20
"""

# Oracle SQL (DuckDB), stating the result independently: each address's last-seen time.
LAST_SEEN_SQL = """
SELECT ip, max(event_time) AS event_time
FROM click_log
WHERE ip IS NOT NULL AND event_time IS NOT NULL
GROUP BY ip
"""


def click_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "click_log")


def window_request_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests per address and 10-second window over click_log, with the bot flag."""
    return window_counts(click_log(spark, sf_dir), DEFAULT_RULE)


def bot_detections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per flagged window of click_log: address and ban start (window end)."""
    return detections(window_counts(click_log(spark, sf_dir), DEFAULT_RULE), DEFAULT_RULE)


def bot_detections_strict_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detections with at least 20 requests, the ban starting at the window start."""
    return detections(window_counts(click_log(spark, sf_dir), STRICT_RULE), STRICT_RULE)


def message_bot_detections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detections straight from the raw topic: decode, count, keep flagged windows."""
    events = decode_messages(read_messages(spark, f"{sf_dir}/click_messages.parquet"))
    return detections(window_counts(events, DEFAULT_RULE), DEFAULT_RULE)


def last_seen_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greatest click time per exact address over click_log."""
    return last_seen(click_log(spark, sf_dir).select("ip", "event_time"))


def detections_of(events: DataFrame, rule=DEFAULT_RULE) -> DataFrame:
    """Detections of ``events`` with null addresses dropped (store keys)."""
    return detections(window_counts(events, rule), rule).where(F.col("ip").isNotNull())
