import random

from pyspark.sql import functions as F

from clickguard.config import STRICT_RULE
from clickguard.operators.detection import detections, window_counts
from clickguard.operators.tagging import tag_with_bans, tag_with_history
from clickguard.plans import tagging as plans
from tests.conftest import assert_same_rows, oracle
from tests.helpers import BASE, bans, burst_scenario, clicks


def _flags(df):
    return [r.is_bot for r in df.orderBy("event_time").collect()]


def test_ban_edges(spark):
    ev = clicks(spark, [("u", "a", "click", t) for t in (9, 10, 609, 610)])
    assert _flags(tag_with_bans(ev, bans(spark, [("a", 10)]))) == [False, True, True, False]
    assert _flags(tag_with_history(ev, bans(spark, [("a", 10)]))) == [False, True, True, False]


def test_sub_second_ban(spark):
    ev = clicks(spark, [("u", "a", "click", t) for t in (10.4, 10.5, 610.2)])
    assert _flags(tag_with_bans(ev, bans(spark, [("a", 10.5)]))) == [False, True, False]
    assert _flags(tag_with_history(ev, bans(spark, [("a", 10.5)]))) == [False, True, False]


def test_overlapping_bans(spark):
    ev = clicks(spark, [("u", "a", "click", 25)])
    b = bans(spark, [("a", 10), ("a", 20)])
    assert tag_with_bans(ev, b).count() == 2
    assert _flags(tag_with_history(ev, b)) == [True]


def test_unlisted_and_null(spark):
    ev = clicks(spark, [("u", "a", "click", 25), ("u", None, "click", 25), ("u", "b", "click", None)])
    b = bans(spark, [("b", 10), (None, 20)])
    by_bans = {(r.ip, r.is_bot) for r in tag_with_bans(ev, b).collect()}
    assert by_bans == {("a", None), (None, None), ("b", None)}
    by_history = {(r.ip, r.is_bot) for r in tag_with_history(ev, b).collect()}
    assert by_history == {("a", False), (None, False), ("b", False)}


def test_burst_scenario_under_strict_rule(spark):
    ev = burst_scenario(spark)
    dets = detections(window_counts(ev, STRICT_RULE), STRICT_RULE)
    tagged = tag_with_history(ev, dets, STRICT_RULE.ban_seconds)
    rows = sorted((r.t - BASE, r.is_bot) for r in tagged.select(F.unix_seconds("event_time").alias("t"), "is_bot").collect())
    # Bans cover 10 to 610 and 50 to 650.
    assert [t for t, is_bot in rows if not is_bot] == [3, 655, 700]


def test_history_matches_brute_force(spark):
    rng = random.Random(7)
    events = [("u%d" % i, rng.choice(["a", "b", "c", None]), "click", rng.choice([None] + [rng.uniform(0, 5000)] * 8))
              for i in range(600)]
    ban_rows = [(rng.choice(["a", "b", "c"]), float(rng.randrange(0, 5000))) for _ in range(30)]
    got = sorted((r.url, r.is_bot) for r in tag_with_history(clicks(spark, events), bans(spark, ban_rows), 600).collect())
    want = []
    for u, ip, _, t in events:
        hit = ip is not None and t is not None and any(
            bip == ip and d <= t and int(t) < int(d) + 600 for bip, d in ban_rows
        )
        want.append((u, hit))
    assert got == sorted(want)


def test_queries_match_oracle_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = oracle(folder)
        assert_same_rows(plans.tag_events(spark, folder), con, plans.TAG_EVENTS_SQL)
        assert_same_rows(plans.tag_history(spark, folder), con, plans.TAG_HISTORY_SQL)


def test_ban_table_broadcast_only_within_bound(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ev = clicks(spark, [("u", "a", "click", 25)])
        b = bans(spark, [("a", 10), ("b", 20)])
        small = tag_with_bans(ev, b, broadcast_max_rows=2)
        big = tag_with_bans(ev, b, broadcast_max_rows=1)
        small.explain()
        small_plan = capsys.readouterr().out
        big.explain()
        big_plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in small_plan
        assert "BroadcastHashJoin" not in big_plan
        assert _flags(small) == _flags(big) == [True]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_history_needs_no_window(spark, capsys):
    ev = clicks(spark, [("u", "gw", "click", t) for t in (100, 119.5, 130, 700, 731)])
    tagged = tag_with_history(ev, bans(spark, [("gw", 120), ("gw", 130.5)]))
    tagged.explain()
    assert "Window" not in capsys.readouterr().out
    assert _flags(tagged) == [False, False, True, True, False]
