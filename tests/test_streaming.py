import os

import pytest
from pyspark.sql import functions as F

from clickguard.operators.detection import window_counts
from clickguard.operators.tagging import tag_with_history
from clickguard.operators.detection import detections
from clickguard.sinks.access_log import AccessLog
from clickguard.sinks.ban_list import BanList
from clickguard.sinks.console import block_text, preview, printed_blocks
from clickguard.sources.json_files import click_file_stream, read_click_files
from clickguard.schemas import MESSAGE_SCHEMA
from clickguard.sinks.versioned import TableExistsError
from clickguard.sources.messages import decode_messages, message_stream
from clickguard.storage import work_folder
from clickguard.streaming.counts import latest_updates, stream_window_counts, write_counts
from clickguard.streaming.late import read_late_report, start_late_report
from clickguard.streaming.instant import start_instant_bans
from clickguard.streaming.pipelines import load_then_follow, tag_by_list
from clickguard.streaming.tagging import history_tagged_stream
from tests.helpers import bans, ts

FAR = 9_000_000_000_000
# Clicks are laid out from a recent instant: Spark's first watermark is the
# epoch itself, so a click at second 0 would count as late.
T0 = 1_772_400_000


def _write_file(root, name, times, ip="a", mtime=None):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        for i, t in enumerate(times):
            f.write('{"url": "u%d", "ip": "%s", "event_time": %s, "type": "click"}\n' % (i, ip, t))
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _local(spark, job):
    folder = work_folder(spark, job)
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    os.makedirs(folder, exist_ok=True)
    return folder


def _run(queries):
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()


def _counts(df):
    return sorted((r.ip, r.s, r.num_of_requests) for r in df.select("ip", F.unix_seconds("window_start").alias("s"), "num_of_requests").collect())


def test_late_rows_are_dropped(spark):
    folder = _local(spark, "test_late")
    landing = f"{folder}/landing"
    base = 1_700_000_000
    for i, times in enumerate([[T0 + 1], [T0 + 200], [T0 + 2], [T0 + 3, T0 + 4], [T0 + 205], [FAR]]):
        _write_file(landing, f"f{i}.json", times, mtime=base + i * 10)
    counts = stream_window_counts(click_file_stream(spark, landing, max_files_per_batch=1))
    late_events = click_file_stream(spark, landing, max_files_per_batch=1, with_position=True)
    q1 = write_counts(counts, f"{folder}/out", f"{folder}/chk")
    q2 = start_late_report(spark, late_events, f"{folder}/late", f"{folder}/chk2")
    _run([q1, q2])
    got = {(s - T0, n) for ip, s, n in _counts(spark.read.parquet(f"{folder}/out")) if s < FAR - 100}
    assert (0, 2) in got and (200, 2) in got
    late = read_late_report(spark, f"{folder}/late", "file_path string").collect()
    assert sorted(r.file_path for r in late) == ["f3.json", "f3.json"]


def test_stream_without_late_rows_equals_batch(spark):
    folder = _local(spark, "test_stream_equals_batch")
    landing = f"{folder}/landing"
    base = 1_700_000_000
    for i in range(4):
        times = [T0 + 1000 * i + k // 5 for k in range(25)] + [T0 + 1000 * i + 500]
        _write_file(landing, f"f{i}.json", times, ip="b" if i % 2 else "a", mtime=base + i)
    _write_file(landing, "z.json", [FAR], ip="flush", mtime=base + 100)
    counts = stream_window_counts(click_file_stream(spark, landing, max_files_per_batch=1))
    _run([write_counts(counts, f"{folder}/out", f"{folder}/chk")])
    streamed = _counts(spark.read.parquet(f"{folder}/out").where("ip != 'flush'"))
    batch = _counts(window_counts(read_click_files(spark, landing)).where("ip != 'flush'"))
    assert streamed == batch and any(n > 20 for _, _, n in batch)

    tagged = history_tagged_stream(click_file_stream(spark, landing, max_files_per_batch=1, with_position=True),
                                   ("file_path", "line_number"))
    q = tagged.writeStream.format("parquet").option("path", f"{folder}/tagged").option(
        "checkpointLocation", f"{folder}/chk3").start()
    _run([q])
    got = sorted((r.file_path, r.line_number, r.is_bot) for r in spark.read.parquet(f"{folder}/tagged").where("ip != 'flush'").collect())
    events = read_click_files(spark, landing, with_position=True).where("ip != 'flush'")
    want_df = tag_with_history(events, detections(window_counts(events)))
    want = sorted((r.file_path, r.line_number, r.is_bot) for r in want_df.collect())
    assert got == want and any(b for _, _, b in want)


def test_streams_read_files_with_zeroed_times(spark):
    folder = _local(spark, "test_old_files")
    message = [(b"k", b"{}", "click-events", 0, 0, None, 0)]
    for part, mtime in enumerate((T0, 0)):
        _write_file(f"{folder}/landing", f"f{part}.json", [T0 + part], mtime=mtime)
        spark.createDataFrame(message, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        for name in os.listdir(f"{folder}/topic"):
            if name.startswith("part-") and os.path.getmtime(f"{folder}/topic/{name}") > T0:
                os.utime(f"{folder}/topic/{name}", (mtime, mtime))
        streams = {"clicks": click_file_stream(spark, f"{folder}/landing"), "messages": message_stream(spark, "files", path=f"{folder}/topic")}
        _run([df.writeStream.format("parquet").option("path", f"{folder}/{n}").option("checkpointLocation", f"{folder}/{n}-chk").start() for n, df in streams.items()])
    assert [spark.read.parquet(f"{folder}/{n}").count() for n in streams] == [2, 2]


def test_update_mode_keeps_latest(spark):
    folder = _local(spark, "test_update")
    landing = f"{folder}/landing"
    for i in range(3):
        _write_file(landing, f"f{i}.json", [T0 + 5] * 8, mtime=1_700_000_000 + i)
    counts = stream_window_counts(click_file_stream(spark, landing, max_files_per_batch=1))
    _run([write_counts(counts, f"{folder}/out", f"{folder}/chk", "update")])
    updates = spark.read.parquet(f"{folder}/out")
    assert sorted(r.num_of_requests for r in updates.collect()) == [8, 16, 24]
    final = latest_updates(updates).collect()
    assert [(r.num_of_requests, r.is_bot) for r in final] == [(24, True)]


def test_preview_prints_every_row_whole(spark, capsys):
    folder = work_folder(spark, "preview")
    rows = spark.range(5000).selectExpr("concat('https://shop.example/', repeat('long/', 20), id) url", "timestamp_seconds(id) at", "if(id = 7, null, id) n")
    rows.write.parquet(f"{folder}/in")
    query = preview(spark.readStream.schema(rows.schema).parquet(f"{folder}/in"), "append", checkpoint=f"{folder}/chk", capture_path=f"{folder}/out", wait=False)
    _run([query])
    printed = capsys.readouterr().out.splitlines()
    want = [f"https://shop.example/{'long/' * 20}{i} | 1970-01-01 {i // 3600:02d}:{i // 60 % 60:02d}:{i % 60:02d} | {None if i == 7 else i}" for i in range(5000)]
    assert printed[1] == "Batch: 0" and printed[3] == "url | at | n" and sorted(printed[4:]) == sorted(want)
    assert spark.read.parquet(f"{folder}/out").count() == 5000
    # The driver gets far less than the text itself.
    blocks = [r.block for r in printed_blocks(rows).collect()]
    assert sorted("".join(map(block_text, blocks)).splitlines()) == sorted(want)
    assert sum(map(len, blocks)) * 5 < sum(map(len, want))


def test_access_log_stream_replay(spark):
    folder = _local(spark, "test_log_stream")
    schema = "ip string, event_type string, event_time timestamp, url string, is_bot boolean"
    src = f"{folder}/src"
    spark.createDataFrame([("a", "click", None, "u", True)], schema).write.parquet(f"{src}/0")
    df = spark.sql("SELECT 'a' ip, 'view' event_type, timestamp_seconds(10) event_time, 'u' url, true is_bot")
    df.write.mode("append").parquet(f"{src}/1")
    log = AccessLog.create_from(spark, f"{folder}/log", spark.createDataFrame([], schema))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(src)
    _run([log.write_stream(stream, f"{folder}/chk", rejects_path=f"{folder}/rejects")])
    rows = log.scan().collect()
    assert [(r.ip, r.event_type, r.is_bot) for r in rows] == [("a", "view", True)]
    assert spark.read.parquet(f"{folder}/rejects").count() == 1
    version = log.table.manifest()["version"]
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(src)
    _run([log.write_stream(stream, f"{folder}/chk", rejects_path=f"{folder}/rejects")])
    assert log.table.manifest()["version"] == version


def test_save_mode_applies_at_the_first_start_only(spark):
    folder = _local(spark, "test_stream_modes")
    schema = "ip string, event_type string, event_time timestamp, url string, is_bot boolean"

    def row(ip):
        return spark.sql(f"SELECT '{ip}' ip, 'view' event_type, timestamp_seconds(10) event_time, 'u' url, true is_bot")

    log = AccessLog.create_from(spark, f"{folder}/log", row("old"))
    with pytest.raises(TableExistsError):
        log.write(spark.readStream.schema(schema).parquet(folder), "errorifexists", "new", f"{folder}/none")
    assert log.write(spark.readStream.schema(schema).parquet(folder), "ignore", "new", f"{folder}/none") is None
    assert [r.ip for r in log.scan().collect()] == ["old"]
    for ip in ("a", "b"):
        row(ip).write.mode("append").parquet(f"{folder}/src")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/src")
        _run([AccessLog(spark, f"{folder}/log").write(stream, "overwrite", "rebuild", f"{folder}/chk")])
    assert sorted(r.ip for r in log.scan().collect()) == ["a", "b"]


@pytest.mark.parametrize("cutover", [0, 25, 100])
def test_any_cutover_logs_every_message_once(spark, cutover):
    folder = _local(spark, "test_cutover")
    payload = '"{\\"url\\": \\"/%d\\", \\"ip\\": \\"a\\", \\"event_time\\": %d}"'
    rows = [(None, (payload % (i, i)).encode(), "click-events", 0, i, ts(i), 0) for i in range(50)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/topic")
    log = AccessLog.create_from(spark, f"{folder}/log", spark.createDataFrame([], "ip string, event_type string, event_time timestamp, url string, is_bot boolean"))
    for _ in range(2):
        query = load_then_follow(
            spark.read.parquet(f"{folder}/topic"),
            message_stream(spark, "files", path=f"{folder}/topic"),
            ts(cutover),
            lambda m: tag_by_list(decode_messages(m), bans(spark, [("a", 30)])),
            log,
            f"{folder}/chk",
            f"{folder}/rejects",
        )
        _run([query])
        assert sorted((int(r.url[1:]), r.is_bot) for r in log.scan().collect()) == [(i, i >= 30) for i in range(50)]


def test_instant_bans_last_ten_minutes_and_leave_no_counts(spark):
    folder = _local(spark, "test_instant")
    files = [[T0] * 20, [T0 + 1, T0 + 10], [T0 + 609, T0 + 610], [T0 + 5000]]
    for i, times in enumerate(files):
        _write_file(f"{folder}/landing", f"f{i}.json", times, mtime=1_700_000_000 + i)
    bans = BanList(spark, f"{folder}/bans").create()
    events = click_file_stream(spark, f"{folder}/landing", max_files_per_batch=1)
    _run([start_instant_bans(events, bans, folder, f"{folder}/chk")])
    found = spark.read.parquet(f"{folder}/tagged").select(F.unix_seconds("event_time").alias("t"), "is_bot").distinct().collect()
    assert sorted((r.t - T0, r.is_bot) for r in found) == [(0, False), (1, False), (10, True), (609, True), (610, False), (5000, False)]
    assert [(r.ip, r.event_time.timestamp() - T0) for r in bans.scan().collect()] == [("a", 10)]
    assert spark.read.parquet(f"{folder}/counts/batch-{3:012d}").count() == 1
