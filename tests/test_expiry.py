from pyspark.sql import functions as F

from clickguard.operators.expiry import ban_entries, live_entries
from clickguard.plans import stores as plans
from tests.conftest import assert_same_rows, oracle
from tests.helpers import bans, ts


def _entries(df):
    return sorted(
        tuple(r)
        for r in df.select(
            "ip",
            F.unix_seconds("created_at"),
            F.unix_seconds("expires_at"),
            F.unix_seconds("event_time"),
        ).collect()
    )


def test_created_expiry_example(spark):
    d = bans(spark, [("a", t) for t in (10, 310, 610, 730, 1210)] + [(None, 50)])
    assert _entries(ban_entries(d, 600, "created")) == [
        ("a", 10, 610, 310),
        ("a", 610, 1210, 730),
        ("a", 1210, 1810, 1210),
    ]


def test_refreshed_expiry_example(spark):
    d = bans(spark, [("a", t) for t in (10, 310, 610, 730, 1210, 1900)])
    assert _entries(ban_entries(d, 600, "refreshed")) == [("a", 10, 1810, 1210), ("a", 1900, 2500, 1900)]


def test_live_entries_replay(spark):
    d = bans(spark, [("a", t) for t in (10, 310, 610, 730, 1210)] + [("b", 100)])
    live = live_entries(d, ts(700), 600, "created")
    assert _entries(live) == [("a", 610, 1210, 610)]
    live = live_entries(d, ts(700), 600, "refreshed")
    # b's entry expires exactly at 700, so it is gone.
    assert _entries(live) == [("a", 10, 1210, 610)]


def test_queries_match_oracle_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = oracle(folder)
        assert_same_rows(plans.ban_expiry(spark, folder), con, plans.BAN_EXPIRY_SQL)
        assert_same_rows(plans.ban_expiry_refreshed(spark, folder), con, plans.BAN_EXPIRY_REFRESHED_SQL)


def _fold(times, ttl, policy):
    """Sequential replay of one address's detections, as a cache would apply them."""
    entries = []
    for d in sorted(set(times)):
        if entries and d < entries[-1][1]:
            created, _, _ = entries[-1]
            expires = d + ttl if policy == "refreshed" else created + ttl
            entries[-1] = (created, expires, d)
        else:
            entries.append((d, d + ttl, d))
    return entries


def test_expiry_matches_sequential_replay(spark):
    import random

    rng = random.Random(11)
    rows = []
    for ip in ["a", "b", "c", " a"]:
        t = 0
        for _ in range(rng.randrange(1, 40)):
            t += rng.choice([10, 10, 20, 300, 590, 600, 610, 1200])
            rows.append((ip, t))
    dets = bans(spark, rows)
    for policy in ("created", "refreshed"):
        got = _entries(ban_entries(dets, 600, policy))
        want = sorted(
            (ip, c, e, last)
            for ip in {r[0] for r in rows}
            for c, e, last in _fold([t for i, t in rows if i == ip], 600, policy)
        )
        assert got == want, policy
        as_of = rows[len(rows) // 2][1] + 5
        live = _entries(live_entries(dets, ts(as_of), 600, policy))
        want_live = []
        for ip in {r[0] for r in rows}:
            for c, e, last in _fold([t for i, t in rows if i == ip and t <= as_of], 600, policy):
                if c <= as_of < e:
                    want_live.append((ip, c, e, last))
        assert live == sorted(want_live), policy


def test_ban_store_equals_replay_however_history_is_split(spark):
    import random

    from clickguard.sinks.ban_list import BanList
    from clickguard.storage import work_folder

    rng = random.Random(5)
    rows = sorted(((rng.choice("abc"), 10 * rng.randrange(400)) for _ in range(60)), key=lambda r: r[1])
    store = BanList(spark, work_folder(spark, "test_replay") + "/bans").create()
    for first, end in ((0, 7), (7, 40), (40, 60)):
        store.upsert(bans(spark, rows[first:end]))
        now = rows[end - 1][1]
        live = store.entries().where(F.col("expires_at") > F.lit(ts(now)))
        assert _entries(live) == _entries(live_entries(bans(spark, rows[:end]), ts(now)))


def test_replay_of_one_busy_address(spark):
    times = spark.range(200_000).selectExpr("'a' AS ip", "timestamp_seconds(id * 10) AS event_time")
    found = ban_entries(times)
    assert found.count() == -(-200_000 // 60)
    assert found.where("unix_seconds(event_time) - unix_seconds(created_at) > 590").count() == 0
