import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickguard.functions.payload import clean_key, explode_click, lenient_payload, parse_click, strict_click
from clickguard.operators.quality import decode_error_counts, split_rejects
from clickguard.plans import decoding as plans
from clickguard.sources.json_files import read_click_files, read_click_lines
from clickguard.sources.messages import decode_messages, key_view, message_stream, payload_view
from clickguard.storage import work_folder, write_text

# Made up for the test: an object quoted as a string whose final quote is
# itself escaped, which isn't valid JSON.
SAMPLE_VALUE = r'"{\"url\": \"/shop/basket?item=7\", \"event_time\": 1772410805, \"type\": \"view\", \"ip\": \"10.4.0.9\"}\"'
SAMPLE_KEY = r'"\"10.4.0.9\""'


def _messages(spark, values, keys=None):
    keys = keys or [SAMPLE_KEY] * len(values)
    rows = [
        (None if k is None else k.encode(), None if v is None else v.encode(), "click-events", 0, i)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")


def _decoded(df):
    return [
        (r.url, r.ip, r.t, r.event_type)
        for r in df.select("url", "ip", F.unix_seconds("event_time").alias("t"), "event_type").orderBy("offset").collect()
    ]


def _decode(spark, values, strict=False):
    return _decoded(decode_messages(_messages(spark, values), strict=strict, keep=("offset",)))


def test_requoted_payload_and_key(spark):
    assert _decode(spark, [SAMPLE_VALUE]) == [("/shop/basket?item=7", "10.4.0.9", 1772410805, "view")]
    assert _decode(spark, [SAMPLE_VALUE], strict=True) == [(None, None, None, None)]
    keys = key_view(_messages(spark, [SAMPLE_VALUE, "x"], [SAMPLE_KEY, None])).orderBy("offset").collect()
    assert [k.client_id for k in keys] == ["10.4.0.9", None]


def test_plain_and_requoted_objects(spark):
    plain = '{"type": "Click", "ip": "10.0.0.1", "event_time": 100, "url": "https://x/\\u00e9"}'
    quoted = '"{\\"type\\": \\"view \\", \\"ip\\": \\"10.0.0.2\\", \\"event_time\\": 200, \\"url\\": \\"https://y/\\\\u00e9\\"}"'
    assert _decode(spark, [plain, quoted]) == [
        (None, None, None, None),
        ("https://y/u00e9", "10.0.0.2", 200, "view "),
    ]
    assert _decode(spark, [plain, quoted], strict=True) == [
        ("https://x/\u00e9", "10.0.0.1", 100, "Click"),
        ("https://y/\u00e9", "10.0.0.2", 200, "view "),
    ]


def test_time_encodings_and_bad_text(spark):
    values = [
        '"{\\"ip\\": \\"a\\", \\"event_time\\": \\"100\\"}"',
        '"{\\"ip\\": \\"a\\", \\"event_time\\": 100.5}"',
        '"{\\"ip\\": \\"a\\", \\"event_time\\": null, \\"session\\": {\\"n\\": 1}}"',
        '{bad',
        '',
        None,
        '  "{\\"ip\\": \\"a\\"}"',
    ]
    assert _decode(spark, values) == [
        (None, "a", None, None),
        (None, "a", None, None),
        (None, "a", None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]
    big = _messages(spark, ['"{\\"ip\\": \\"a\\", \\"event_time\\": 1772481089000}"'])
    year = decode_messages(big).select(F.year("event_time")).collect()[0][0]
    assert year > 55000


def test_payload_view_keeps_bad_rows_visible(spark):
    rows = payload_view(_messages(spark, ["{bad", "", None, '"{bad"', '"  "'])).orderBy("offset").collect()
    assert [r.payload for r in rows] == ["", "", None, "{bad", "  "]
    assert [r.parsed is None for r in rows] == [True, True, True, False, False]
    assert rows[3].parsed.ip is None and rows[4].parsed.url is None


def test_error_counts_and_rejects(spark):
    values = [SAMPLE_VALUE, "{bad", '"{\\"ip\\": \\"9.9.9.9\\", \\"url\\": \\"u\\"}"', SAMPLE_VALUE]
    keys = [SAMPLE_KEY, SAMPLE_KEY, SAMPLE_KEY, None]
    msgs = _messages(spark, values, keys).withColumn("client_id", clean_key(F.col("key").cast("string")))
    counts = decode_error_counts(decode_messages(msgs, keep=("client_id",))).collect()[0]
    assert tuple(counts) == (4, 1, 1, 1, 1)
    ok, bad = split_rejects(decode_messages(_messages(spark, values, keys), keep=("offset",)))
    assert sorted(r.offset for r in bad.collect()) == [1, 2]
    assert sorted(r.offset for r in ok.collect()) == [0, 3]


def test_json_lines_files(spark):
    root = tempfile.mkdtemp()
    os.makedirs(os.path.join(root, "landing/clicks/dt=2026-03-02"))
    lines = [
        '{"url": "a", "ip": "1.1.1.1", "event_time": 100, "type": "click"}\r',
        "",
        "   ",
        '  {"url": "b", "ip": "1.1.1.1", "event_time": "100", "type": "view"}  ',
        "[1, 2]",
        "null",
        '{"url": "c", "ip": ',
        '{"url": "d\\u00e9", "type": null, "extra": {"x": 1}}',
    ]
    with open(os.path.join(root, "landing/clicks/dt=2026-03-02/part-0.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    got = _decoded(read_click_files(spark, root).withColumn("offset", F.monotonically_increasing_id()))
    assert sorted(got, key=str) == sorted(
        [
            ("a", "1.1.1.1", 100, "click"),
            ("b", "1.1.1.1", None, "view"),
            (None, None, None, None),
            (None, None, None, None),
            (None, None, None, None),
            ("d\u00e9", None, None, None),
        ],
        key=str,
    )
    pos = read_click_files(spark, root, with_position=True)
    assert sorted(r.line_number for r in pos.collect()) == [1, 4, 5, 6, 7, 8]
    assert {r.file_path for r in pos.collect()} == {"landing/clicks/dt=2026-03-02/part-0.json"}


def test_topic_queries_on_dataset(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/click_messages.parquet").where("topic = 'click-events'").count()
    assert plans.message_decode(spark, small_dir).count() == n
    assert plans.message_decode_strict(spark, small_dir).count() == n
    assert plans.payload_parse(spark, small_dir).count() == n
    counts = plans.decode_error_counts(spark, small_dir).collect()[0]
    assert counts.n_messages == n and counts.n_unparsed > 0
    rejects = plans.decode_rejects(spark, small_dir)
    assert rejects.where("ip IS NOT NULL AND event_time IS NOT NULL AND url IS NOT NULL").count() == 0


def test_only_one_whole_object_with_a_numeric_time_is_a_click(spark):
    import json

    # Payloads made up for the test.
    good = '{"url":"/x","ip":"10.9.8.7","event_time":1772452800,"type":"view"}'
    timeless = [good.replace("1772452800", t) for t in ('"2026-03-02T12:00:00Z"', '"2026"', "1.5", "null", str(-(2**63)), "9" * 30)]
    broken = [good + " junk", good + good, good + "," + good, good + "] x", good.replace('"', "'"), f"[{good}]", "null", "{bad", ""]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([good, *timeless, *broken])], "i int, text string")
    quoted = spark.createDataFrame([(i, json.dumps(text)) for i, text in enumerate([good, *timeless, *broken])], "i int, text string")
    decoded = [
        rows.select("i", explode_click(parse_click("text"))),
        rows.select("i", explode_click(strict_click("text"))),
        quoted.select("i", explode_click(parse_click(lenient_payload("text")))),
        quoted.select("i", explode_click(strict_click("text"))),
    ]
    for clicks in decoded:
        got = [(r.url, r.ip, r.event_time is not None, r.type) for r in clicks.orderBy("i").collect()]
        want = [("/x", "10.9.8.7", True, "view")] + [("/x", "10.9.8.7", False, "view")] * len(timeless) + [(None, None, False, None)] * len(broken)
        assert got == want


def test_text_that_is_not_one_json_object_gives_nulls(spark):
    # Deliberately broken payloads, made up for this test.
    broken = ['{"ip":"a","event_time":5,"score":NaN}', '{"ip":"a"},null] x', '{"ip":"a"},{"event_time":7}]', '{"ip":"a"} x', '[{"ip":"a"}]', "null", ""]
    rows = spark.createDataFrame([(t,) for t in [*broken, ' {"ip":"a"} ']], "text string")
    found = [r.ip for r in rows.select(parse_click("text").alias("click")).select("click.ip").collect()]
    assert found == [None] * len(broken) + ["a"]


def test_line_numbers_of_files_split_into_blocks(spark):
    root = work_folder(spark, "line-numbers")
    texts = {f"d{n}/f{n}.json": [f'{{"ip":"{n}-{i}"}}' + " " * (i % 90) for i in range(n)] for n in (1, 700, 1500)}
    for name, lines in texts.items():
        write_text(spark, f"{root}/{name}", "\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_click_lines(spark, root)
        assert lines.rdd.getNumPartitions() > 10
        found = {(r.file_path, r.line_number): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def test_files_cannot_be_capped_by_messages(spark, tmp_path):
    with pytest.raises(ValueError, match="max_files_per_batch"):
        message_stream(spark, "files", path=str(tmp_path), max_messages_per_batch=30)
