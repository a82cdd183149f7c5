
from clickguard.plans import reports
from tests.conftest import assert_same_rows, oracle


def test_hourly_share_matches_oracle_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same_rows(reports.bot_traffic_share(spark, folder), oracle(folder), reports.HOURLY_BOT_SHARE_SQL) > 0


def test_top_addresses_match_brute_force(spark, odd_dir):
    con = oracle(odd_dir)
    want = con.sql(
        """
        WITH w AS (SELECT ip, epoch_us(event_time) // 10000000 AS b, count(*) AS n
                   FROM click_log WHERE event_time IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2),
             f AS (SELECT ip, count(*) AS flagged FROM w WHERE n > 20 GROUP BY ip),
             c AS (SELECT ip, count(*) AS clicks FROM click_log WHERE ip IS NOT NULL GROUP BY ip)
        SELECT f.ip, flagged, clicks FROM f JOIN c USING (ip)
        ORDER BY flagged DESC, clicks DESC, ip LIMIT 20
        """
    ).fetchall()
    got = reports.top_bot_addresses(spark, odd_dir).orderBy("rank").collect()
    assert [(r.ip, r.flagged_windows, r.clicks) for r in got] == [tuple(w) for w in want]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(r.bot_clicks <= r.clicks for r in got)
    assert all(r.first_ban <= r.last_ban for r in got)
