"""Jobs on a landing folder go by the order of its files, however many share a micro-batch."""

import os

import pytest
from pyspark.sql import functions as F

from clickguard.sinks.ban_list import BanList
from clickguard.sources.json_files import click_file_stream
from clickguard.streaming.counts import latest_updates, stream_window_counts, write_counts
from clickguard.streaming.instant import start_instant_bans
from clickguard.streaming.intake import start_file_intake, taken_in
from clickguard.streaming.late import read_late_report, start_late_report
from tests.test_streaming import FAR, T0, _counts, _local, _run, _write_file

# The last file's first click is late although its window is still open; the blank file has a place too.
FILES = [[T0 + 5], [T0 + 68], [], [T0 + 8, T0 + 9], [T0 + 70]]


def _land(folder, files):
    for i, times in enumerate(files):
        name = f"{folder}/landing/f{i}.json"
        _write_file(folder, f"landing/f{i}.json", times)
        if not times:
            with open(name, "w") as f:
                f.write(" \n")
        os.utime(name, (1_700_000_000 + i,) * 2)


@pytest.mark.parametrize("mode,files_per_batch", [("append", 3), ("update", None)])
def test_counts_leave_out_late_clicks_of_open_windows(spark, mode, files_per_batch):
    folder = _local(spark, "test_intake")
    _land(folder, [*FILES, [FAR]])
    files = click_file_stream(spark, f"{folder}/landing", files_per_batch, with_arrival=True)
    _run([start_file_intake(files, f"{folder}/intake", f"{folder}/intake_chk")])
    clicks = taken_in(spark, f"{folder}/intake", files.drop("file_time", "is_blank").schema)
    _run([write_counts(stream_window_counts(clicks), f"{folder}/out", f"{folder}/chk", mode)])
    counts = spark.read.parquet(f"{folder}/out")
    counts = counts if mode == "append" else latest_updates(counts)
    assert [(s - T0, n) for _, s, n in _counts(counts) if s < FAR - 100] == [(0, 2), (60, 1), (70, 1)]
    assert [r.line_number for r in spark.read.parquet(f"{folder}/intake/late/*").collect()] == [1]


@pytest.mark.parametrize("files_per_batch", [2, None])
def test_late_report_judges_file_by_file(spark, files_per_batch):
    folder = _local(spark, "test_late_files")
    _land(folder, FILES)
    files = click_file_stream(spark, f"{folder}/landing", files_per_batch, with_arrival=True)
    _run([start_late_report(spark, files, f"{folder}/late", f"{folder}/chk", arrival=("file_time", "file_path"))])
    late = read_late_report(spark, f"{folder}/late", "file_path string")
    assert [(r.file_path, r.line_number) for r in late.collect()] == [("f3.json", 1)]


@pytest.mark.parametrize("files_per_batch", [3, None])
def test_instant_bans_are_known_from_the_file_that_brings_them(spark, files_per_batch):
    folder = _local(spark, "test_instant_files")
    # The third file brings the 21st request; the sixth is late for a window that is over and forgotten.
    _land(folder, [[T0] * 20, [T0 + 10], [T0 + 1, T0 + 11], [T0 + 100] * 15, [T0 + 5000], [T0 + 101] * 10 + [T0 + 12], [T0 + 5001]])
    bans = BanList(spark, f"{folder}/bans").create()
    files = click_file_stream(spark, f"{folder}/landing", files_per_batch, with_arrival=True).where("NOT is_blank")
    _run([start_instant_bans(files, bans, folder, f"{folder}/chk", arrival=("file_time", "file_path"))])
    tagged = spark.read.parquet(f"{folder}/tagged").filter("is_bot").select(F.unix_seconds("event_time").alias("t"))
    assert sorted({r.t - T0 for r in tagged.collect()}) == [11, 100]
    assert [(r.ip, r.event_time.timestamp() - T0) for r in bans.scan().collect()] == [("a", 10)]
