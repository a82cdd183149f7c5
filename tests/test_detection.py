from pyspark.sql import functions as F

from clickguard.config import DEFAULT_RULE, STRICT_RULE
from clickguard.operators.detection import detections, window_counts
from clickguard.operators.latest import last_seen
from clickguard.plans import detection as plans
from tests.conftest import assert_same_rows, oracle
from tests.helpers import BASE, burst_scenario, clicks


def _windows(df):
    return sorted(
        ((r.num_of_requests, r.is_bot, int(r.s) - BASE, int(r.e) - BASE)
        for r in df.select(
            "num_of_requests", "is_bot", F.unix_seconds("window_start").alias("s"), F.unix_seconds("window_end").alias("e")
        ).collect()),
        key=lambda w: w[2],
    )


def _ban_starts(df, rule):
    found = detections(window_counts(df, rule), rule).select(F.unix_seconds("event_time")).collect()
    return sorted(r[0] - BASE for r in found)


def test_burst_windows_default_rule(spark):
    assert _windows(window_counts(burst_scenario(spark))) == [
        (1, False, 0, 10),
        (20, False, 10, 20),
        (21, True, 50, 60),
        (1, False, 300, 310),
        (1, False, 650, 660),
        (1, False, 700, 710),
    ]
    assert _ban_starts(burst_scenario(spark), DEFAULT_RULE) == [60]


def test_burst_windows_strict_rule(spark):
    assert _ban_starts(burst_scenario(spark), STRICT_RULE) == [10, 50]


def test_threshold_is_strict(spark):
    rows = [("u", "a", "click", 100 + i * 0.4) for i in range(20)] + [("u", "b", "click", 100 + i * 0.4) for i in range(21)]
    flags = {r.ip: r.is_bot for r in window_counts(clicks(spark, rows)).collect()}
    assert flags == {"a": False, "b": True}


def test_window_edges_and_null_times(spark):
    rows = [("u", "a", "click", 9.999999)] * 15 + [("u", "a", "click", 10)] * 15 + [("u", "a", "click", None)]
    got = _windows(window_counts(clicks(spark, rows)).withColumn("window_start", F.col("window_start")))
    assert [(n, b) for n, b, _, _ in got] == [(15, False), (15, False)]


def test_exact_ip_strings_and_null_ip(spark):
    rows = [("u", ip, "click", 5) for ip in ["10.0.1.2", " 10.0.1.2", None, None]]
    got = {(r.ip, r.num_of_requests) for r in window_counts(clicks(spark, rows)).collect()}
    assert got == {("10.0.1.2", 1), (" 10.0.1.2", 1), (None, 2)}


def test_last_seen(spark):
    rows = [("u", "a", "click", 5), ("u", "a", "click", 7.5), ("u", None, "click", 9), ("u", "b", "click", None)]
    got = {(r.ip, r.t) for r in last_seen(clicks(spark, rows)).select("ip", F.unix_micros("event_time").alias("t")).collect()}
    assert got == {("a", 7_500_000)}


def test_queries_match_oracle_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = oracle(folder)
        assert_same_rows(plans.window_request_counts(spark, folder), con, plans.WINDOW_COUNTS_SQL)
        assert assert_same_rows(plans.bot_detections(spark, folder), con, plans.BOT_DETECTIONS_SQL) > 0
        assert_same_rows(plans.bot_detections_strict_rule(spark, folder), con, plans.BOT_DETECTIONS_STRICT_RULE_SQL)
        assert_same_rows(plans.last_seen_batch(spark, folder), con, plans.LAST_SEEN_SQL)


def test_default_rule_values():
    assert (DEFAULT_RULE.threshold, DEFAULT_RULE.window, DEFAULT_RULE.anchor) == (20, "10 seconds", "end")
    assert (DEFAULT_RULE.ban_seconds, DEFAULT_RULE.ttl_seconds, DEFAULT_RULE.watermark) == (600, 600, "1 minute")
