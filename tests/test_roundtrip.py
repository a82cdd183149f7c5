"""Encoding clicks the way producers do and decoding them gives the clicks back."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickguard.sources.messages import decode_messages

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint"

plain_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Zl", "Zp"), blacklist_characters="\"\\"), max_size=30
)
any_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
clicks = st.tuples(st.one_of(st.none(), any_text), st.one_of(st.none(), any_text),
                   st.one_of(st.none(), st.integers(0, 4_000_000_000)), st.one_of(st.none(), any_text))


def _encode(rows, ensure_ascii):
    out = []
    for i, (url, ip, t, kind) in enumerate(rows):
        obj = {"type": kind, "ip": ip, "event_time": t, "url": url}
        out.append((b"k", json.dumps(json.dumps(obj, ensure_ascii=ensure_ascii), ensure_ascii=ensure_ascii).encode(),
                    "click-events", 0, i))
    return out


def _decoded(spark, rows, strict, ensure_ascii):
    df = spark.createDataFrame(_encode(rows, ensure_ascii), SCHEMA)
    got = decode_messages(df, strict=strict, keep=("offset",)).orderBy("offset")
    return [(r.url, r.ip, r.t, r.event_type) for r in got.select("url", "ip", F.unix_seconds("event_time").alias("t"), "event_type").collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(clicks, min_size=1, max_size=8))
def test_strict_decoding_round_trips(spark, rows):
    assert _decoded(spark, rows, strict=True, ensure_ascii=True) == rows
    assert _decoded(spark, rows, strict=True, ensure_ascii=False) == rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(plain_text, plain_text, st.integers(0, 4_000_000_000), plain_text), min_size=1, max_size=8))
def test_lenient_decoding_round_trips_plain_text(spark, rows):
    assert _decoded(spark, rows, strict=False, ensure_ascii=False) == rows
