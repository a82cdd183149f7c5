"""Reviews of the rule against reference SQL and plain Python over whole tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickguard.plans import rule_review as plans
from clickguard.plans import detection, tagging
from clickguard.sources.messages import decode_messages, read_messages
from tests.conftest import assert_same_rows, oracle

SECOND, MINUTE = 1_000_000, 60_000_000


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def messages(spark, folder):
    """(address, time, arrival, key, value) of every click on the topic with a time."""
    clicks = decode_messages(read_messages(spark, f"{folder}/click_messages.parquet"), keep=("timestamp", "key", "value"))
    rows = clicks.select("ip", F.unix_micros("event_time"), F.unix_micros("timestamp"), "key", "value").collect()
    return [tuple(r) for r in rows if r[1] is not None]


def test_sweep_of_limits(spark, folder):
    found = plans.request_limit_sweep(spark, folder)
    assert assert_same_rows(found, oracle(folder), plans.REQUEST_LIMIT_SWEEP_SQL) > 20
    assert found.filter("request_limit = 20").first().banned_clicks == tagging.tag_history(spark, folder).filter("is_bot").count()


def test_bursts_across_edges(spark, folder):
    assert assert_same_rows(plans.window_edge_bursts(spark, folder), oracle(folder), plans.WINDOW_EDGE_BURSTS_SQL) > 0


def test_delay_of_detections(spark, folder, messages):
    windows = defaultdict(list)
    for ip, t, arrival, *_ in messages:
        if ip is not None:
            windows[ip, t // (10 * SECOND)].append((t, arrival))
    want = set()
    for (ip, w), times in windows.items():
        if len(times) > 20:
            exceeded, known = (sorted(x)[20] for x in zip(*times))
            want.add((ip, w * 10 * SECOND, exceeded, known, known <= exceeded + MINUTE))
    found = plans.detection_delay(spark, folder)
    found = found.select("ip", *[F.unix_micros(c) for c in ("window_start", "exceeded_at", "known_at")], "in_time").collect()
    assert len(found) == len(want) > 0 and {tuple(r) for r in found} == want


def test_sweep_of_lateness(spark, folder, messages):
    found = {r.lateness_minutes: (r.late_requests, r.detections) for r in plans.lateness_sweep(spark, folder).collect()}
    seen, greatest, lags = {}, None, []
    by_arrival = defaultdict(list)
    for ip, t, arrival, *_ in messages:
        by_arrival[arrival].append(t)
    for arrival in sorted(by_arrival):
        seen[arrival] = greatest
        greatest = max([*by_arrival[arrival], *([] if greatest is None else [greatest])])
    for ip, t, arrival, *_ in messages:
        lags.append((ip, t // (10 * SECOND), None if seen[arrival] is None else seen[arrival] - t))
    for minutes in range(61):
        late = [lag is not None and lag >= minutes * MINUTE for _, _, lag in lags]
        counts = Counter((ip, w) for (ip, w, _), is_late in zip(lags, late) if not is_late)
        assert found.pop(minutes) == (sum(late), sum(n > 20 for n in counts.values()))
    assert not found


def test_bans_made_by_retries(spark, folder, messages):
    sent = Counter((ip, t, key, value) for ip, t, _, key, value in messages if ip is not None)
    windows, requests = defaultdict(lambda: [0, 0]), defaultdict(list)
    for (ip, t, _, _), n in sent.items():
        windows[ip, t // (10 * SECOND)][0] += n
        windows[ip, t // (10 * SECOND)][1] += 1
        requests[ip].append(t)
    standing = defaultdict(list)
    for (ip, w), (_, n) in windows.items():
        if n > 20:
            standing[ip].append((w + 1) * 10 * SECOND)

    def under(t, d):
        return d <= t < d + 600 * SECOND

    want = {
        (ip, d, sum(under(t, d) and not any(under(t, s) for s in standing[ip]) for t in requests[ip]), *counts)
        for (ip, w), counts in windows.items()
        if counts[0] > 20 >= counts[1]
        for d in [(w + 1) * 10 * SECOND]
    }
    found = plans.retry_false_bans(spark, folder).select("ip", F.unix_micros("ban_start"), "misflagged_requests", "num_of_messages", "num_of_requests").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    bans = detection.message_bot_detections(spark, folder).filter("ip IS NOT NULL").count()
    assert len(want) + sum(len(s) for s in standing.values()) == bans


def test_reviews_of_an_empty_log(spark, tmp_path, small_dir):
    for table in ("click_log", "click_messages"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for review in (plans.request_limit_sweep, plans.detection_delay, plans.retry_false_bans, plans.window_edge_bursts):
        assert review(spark, str(tmp_path)).collect() == []
    assert {tuple(r)[1:] for r in plans.lateness_sweep(spark, str(tmp_path)).collect()} == {(0, 0)}
