"""Recovered clicks: small made-up messages, and whole topics against plain Python."""

import json
import math
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickguard.plans import recovery
from clickguard.plans.backfill import BackfillTargets
from clickguard.plans.decoding import decode_rejects
from clickguard.plans.detection import message_bot_detections
from clickguard.sinks.access_log import AccessLog
from clickguard.sinks.ban_list import BanList
from clickguard.sources.messages import read_messages
from clickguard.storage import work_folder

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _object(text):
    """The pairs of the object that JSON rules or else the lenient rules find in ``text``."""
    plain = {"parse_int": lambda n: Decimal(n), "parse_float": lambda n: Decimal(n)}

    def load(t):
        try:
            return json.loads(t, **plain)
        except ValueError:
            return None

    found = load(text)
    if isinstance(found, str):
        found = load(found)
    if not isinstance(found, dict):
        quoted = re.match(r'"(.+)"', text.replace("\\", ""))
        found = load(quoted[1]) if quoted else None
    return found if isinstance(found, dict) else None


def _repaired(key, value):
    found = _object(value) if value is not None else None
    if found is None:
        return None
    time = found.get("event_time")
    if isinstance(time, str):
        time = Decimal(time) if NUMBER.fullmatch(time) else None
    time = math.floor(time) if isinstance(time, Decimal) else None
    if time is not None and abs(time) > (2**63 - 1) // 1_000_000:
        time = None
    ip = found.get("ip")
    return found.get("url"), key if ip is None else ip, time, found.get("type")


def test_forms_that_can_be_repaired(spark):
    # Made up for the test: clicks in forms that the main job does not read.
    head = '{"url": "/a", "ip": "10.0.0.1", "type": "view", "event_time": '
    times = {
        "100": 100,
        "100.9": 100,
        "-0.5": -1,
        "1.5e2": 150,
        '"100"': 100,
        '"1772323200.9999999999999999999999"': 1772323200,
        '" 100"': None,
        '"0100"': None,
        '"100\\n"': None,
        "true": None,
        "null": None,
        "1e400": None,
        "99999999999999999": None,
    }
    values = [head + t + "}" for t in times] + [head + "100", "[1]", None, '{"url": "", "event_time": 7}']
    rows = [(b'"\\"10.9.9.9\\""', None if v is None else v.encode(), "click-events", 0, i) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    found = recovery.repaired_messages(messages).orderBy("offset").select("url", "ip", F.unix_seconds("event_time"), "was_rejected").collect()
    assert [r[2] for r in found[: len(times)]] == list(times.values())
    assert all(r.was_rejected and r.ip == "10.0.0.1" for r in found[: len(times)])
    assert [tuple(r)[:3] for r in found[len(times) :]] == [(None, "10.9.9.9", None)] * 3 + [("", "10.9.9.9", 7)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_topic(spark, folder, request):
    folder = request.getfixturevalue(folder)
    root = work_folder(spark, "test_recovery")
    targets = BackfillTargets.under(root)
    found = recovery.reject_recovery(spark, folder, root)

    messages = read_messages(spark, f"{folder}/click_messages.parquet")
    texts = {(r.partition, r.offset): (r.k, r.v) for r in messages.select("partition", "offset", F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v")).collect()}
    clean = lambda key: None if key is None else key.replace("\\", "").replace('"', "")
    rejected = {(r.partition, r.offset) for r in decode_rejects(spark, folder).collect()}
    mended = {at: _repaired(clean(texts[at][0]), texts[at][1]) for at in rejected}
    mended = {at: click for at, click in mended.items() if click is not None}

    sent = recovery.decode_messages(messages, keep=("partition", "offset")).select("partition", "offset", "ip", F.unix_seconds("event_time").alias("t"))
    requests = [(r.ip, r.t) for r in sent.collect() if (r.partition, r.offset) not in rejected]
    requests += [(ip, t) for _, ip, t, _ in mended.values() if t is not None]
    counts = Counter((ip, t // 10) for ip, t in requests if ip is not None)
    bans = {(ip, w * 10 + 10) for (ip, w), n in counts.items() if n > 20}
    want = {
        (*at, url, ip, t, kind, any((ip, d) in bans for d in range(t - 599, t + 1)))
        for at, (url, ip, t, kind) in mended.items()
        if None not in (url, ip, t)
    }
    rows = found.withColumn("event_time", F.unix_seconds("event_time")).collect()
    assert len(rows) == len(want) > 0 and {tuple(r) for r in rows} == want
    lost = spark.read.parquet(f"{targets.rejects}/recovery=0")
    assert lost.count() == len(rejected) - len(want)

    log, banned = AccessLog(spark, targets.access_log), BanList(spark, targets.ban_list)
    keys = log.scan().select("ip", "event_time", "url")
    assert found.join(keys, ["ip", "event_time", "url"], "left_anti").isEmpty()
    stored = lambda: (sorted(map(str, log.scan().collect())), sorted(map(str, banned.entries().collect())))
    before = stored()
    assert {r.ip for r in banned.entries().collect()} >= {ip for ip, _ in bans} >= {r.ip for r in message_bot_detections(spark, folder).collect() if r.ip is not None}
    recovery.reject_recovery(spark, folder, root)
    assert stored() == before
