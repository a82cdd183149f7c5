import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickguard.plans import inspection, stores
from clickguard.sinks.access_log import AccessLog
from clickguard.sinks.ban_list import BanList
from clickguard.sinks.versioned import TableExistsError
from clickguard.storage import exists, work_folder
from tests.conftest import assert_same_rows, oracle
from tests.helpers import bans, ts

SCHEMA = "ip string, event_type string, event_time timestamp, url string, is_bot boolean"


def _log_rows(spark, rows):
    return spark.createDataFrame([(ip, et, ts(t), u, b) for ip, et, t, u, b in rows], SCHEMA)


def _content(df):
    return sorted(
        ((r.ip, r.event_type, r.t, r.url, r.is_bot)
         for r in df.select("ip", "event_type", F.unix_micros("event_time").alias("t"), "url", "is_bot").collect()),
        key=repr,
    )


def test_access_log_upsert(spark):
    folder = work_folder(spark, "test_access_log")
    log = AccessLog.create_from(spark, f"{folder}/log", _log_rows(spark, [("a", "click", 10, "u", False), ("b", "view", 86400 * 3, "u", True)]))
    batch = _log_rows(
        spark,
        [
            ("a", "click", 10, "u", True),
            ("a", "view", 10, "u", True),
            ("a", None, 10, "u", False),
            ("c", None, 20, "u", False),
            ("c", "Click", 20, "u", False),
            (None, "click", 20, "u", True),
        ],
    )
    assert log.upsert(batch, batch_id=1, writer="t", rejects_path=f"{folder}/rejects")
    want = [
        ("a", "view", 10_000_000, "u", True),
        ("b", "view", 86400 * 3 * 1_000_000, "u", True),
        ("c", "Click", 20_000_000, "u", False),
    ]
    assert _content(log.scan()) == want
    assert not log.upsert(batch, batch_id=1, writer="t")
    assert log.upsert(batch, batch_id=2, writer="t")
    assert _content(log.scan()) == want
    assert spark.read.parquet(f"{folder}/rejects").count() == 1
    later = _log_rows(spark, [("a", "purchase", 10, "u", False)])
    log.upsert(later, batch_id=3, writer="t")
    assert ("a", "purchase", 10_000_000, "u", False) in _content(log.scan())
    assert _content(log.scan(ip="b")) == [want[1]]


def test_save_modes(spark):
    folder = work_folder(spark, "test_save_modes")
    rows = _log_rows(spark, [("a", "click", 10, "u", False)] * 2)
    log = AccessLog(spark, f"{folder}/log")
    assert log.save(rows, "errorifexists")
    assert len(_content(log.scan())) == 2
    with pytest.raises(TableExistsError):
        log.save(rows, "errorifexists")
    assert not log.save(_log_rows(spark, [("z", "click", 1, "u", True)]), "ignore")
    assert len(_content(log.scan())) == 2
    log.save(_log_rows(spark, [("z", "click", 1, "u", True)]), "overwrite")
    assert _content(log.scan()) == [("z", "click", 1_000_000, "u", True)]


def test_ban_list_upsert_is_idempotent(spark):
    folder = work_folder(spark, "test_ban_list")
    bl = BanList(spark, f"{folder}/bans").create()
    d = bans(spark, [("a", 10), ("a", 30), ("b", 5), (None, 7)])
    bl.upsert(d)
    first = sorted((r.ip, r.t) for r in bl.entries().select("ip", F.unix_seconds("event_time").alias("t")).collect())
    assert first == [("a", 30), ("b", 5)]
    bl.upsert(d)
    again = sorted((r.ip, r.t) for r in bl.entries().select("ip", F.unix_seconds("event_time").alias("t")).collect())
    assert again == first
    bl.upsert(bans(spark, [("a", 20)]))
    assert {r.ip: r.t for r in bl.entries().select("ip", F.unix_seconds("event_time").alias("t")).collect()}["a"] == 30
    # Entries live 600 s from creation: a was created at 10, b at 5.
    live = bl.scan(ts(607))
    assert sorted(r.ip for r in live.collect()) == ["a"]
    bl.compact(ts(607))
    assert sorted(r.ip for r in bl.entries().collect()) == ["a"]
    assert sorted(r.ip for r in bl.scan(ts(607)).collect()) == ["a"]


def test_queries_match_oracle_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = oracle(folder)
        assert_same_rows(stores.ban_list_scan(spark, folder), con, stores.BAN_LIST_SCAN_SQL)
        assert_same_rows(stores.ban_list_upsert(spark, folder), con, stores.BAN_LIST_UPSERT_SQL)
        assert_same_rows(stores.access_log_scan(spark, folder), con, stores.ACCESS_LOG_SCAN_SQL)
        assert_same_rows(stores.access_log_upsert(spark, folder), con, stores.ACCESS_LOG_UPSERT_SQL)
        assert_same_rows(stores.save_ignore(spark, folder), con, stores.ACCESS_LOG_SCAN_SQL)
        assert_same_rows(inspection.reconcile_distinct(spark, folder), con, stores.RECONCILE_DISTINCT_SQL)
        assert_same_rows(inspection.reconcile_multiset(spark, folder), con, stores.RECONCILE_MULTISET_SQL)
        assert_same_rows(inspection.earliest_rows(spark, folder), con, inspection.EARLIEST_ROWS_SQL)
        assert_same_rows(inspection.schema_conform(spark, folder), con, inspection.SCHEMA_CONFORM_SQL)
        assert_same_rows(stores.access_log_point_lookup(spark, folder), con, stores.ACCESS_LOG_POINT_LOOKUP_SQL)
        assert_same_rows(stores.access_log_reflag(spark, folder), con, stores.ACCESS_LOG_REFLAG_SQL)
        assert_same_rows(inspection.replica_repair(spark, folder), con, inspection.REPLICA_REPAIR_SQL)


def test_upsert_and_backfill_on_dataset(spark, odd_dir):
    from clickguard.plans.backfill import stop_bot_backfill

    table = stores.access_log_upsert(spark, odd_dir)
    keys = table.select("ip", "event_time", "url")
    assert keys.count() == keys.distinct().count()
    folder = work_folder(spark, "test_backfill")
    first = _content(stop_bot_backfill(spark, odd_dir, folder))
    second = _content(stop_bot_backfill(spark, odd_dir, folder))
    assert first == second and len(first) > 0


def test_conform_names_missing_column(spark):
    from clickguard.schemas import EVENT_RECORD, MissingColumnError, conform

    with pytest.raises(MissingColumnError, match="event_type"):
        conform(spark.createDataFrame([("u", "ip", None)], "url string, ip string, event_time timestamp"), EVENT_RECORD)


def test_log_files_are_ordered(spark, odd_dir):
    import glob

    import pyarrow.parquet as pq

    folder = work_folder(spark, "test_log_order")
    stores.access_log_upsert(spark, odd_dir, folder)
    root = folder[len("file:"):] if folder.startswith("file:") else folder
    files = glob.glob(f"{root}/access_log/data/v=*/dt=*/bucket=*/*.parquet")
    assert files
    for path in files:
        t = pq.read_table(path, columns=["ip", "event_time", "url"]).to_pylist()
        keys = [(r["ip"], -r["event_time"].timestamp(), r["url"]) for r in t]
        assert keys == sorted(keys), path


def test_busy_address_is_written_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = AccessLog(spark, work_folder(spark, "access-log-busy"))
        log.save(_log_rows(spark, [("10.0.0.1", "click", i, "/x", False) for i in range(4000)]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(log.scan().inputFiles()) > 1 and log.scan().count() == 4000


def test_scan_keeps_years_above_9999(spark):
    log = AccessLog(spark, work_folder(spark, "access-log-years"))
    rows = spark.sql(
        "SELECT 'a' ip, 'click' event_type, timestamp_seconds(t) event_time, '/x' url, false is_bot FROM VALUES (1600000000L), (1772409600000L) v(t)"
    )
    log.save(rows, "errorifexists")
    assert log.scan(start=dt.datetime(2020, 1, 1)).count() == 2


def test_lookup_opens_only_folders_of_the_address_and_dates(spark):
    log = AccessLog(spark, work_folder(spark, "access-log-lookup"))
    rows = [(f"10.0.0.{i}", "click", 86400 * day + i, "/x", False) for i in range(40) for day in range(4)]
    log.save(_log_rows(spark, [*rows, ("10.0.0.7", None, None, "/x", None)]))
    found = log.scan("10.0.0.7", start=ts(86400), end=ts(86400 * 2 + 7))
    assert [r.event_time.timestamp() for r in found.orderBy("event_time").collect()] == [86407.0]
    assert {f.split("/dt=")[1].split("/")[0] for f in found.inputFiles()} == {"1970-01-02", "1970-01-03"}
    assert len({f.rsplit("/", 1)[0] for f in found.inputFiles()}) == 2
    assert "EqualTo(ip,10.0.0.7)" in found._jdf.queryExecution().executedPlan().toString()
    assert log.scan("10.0.0.7").count() == 5 and log.scan(start=ts(0)).count() == 160


def test_upsert_of_one_address_rewrites_one_folder(spark):
    log = AccessLog(spark, work_folder(spark, "access-log-buckets"))
    log.save(_log_rows(spark, [(f"10.0.0.{i}", "click", 86400 * day + i, "/x", False) for i in range(40) for day in range(3)]))
    before = log.table.manifest()["parts"]
    log.table.grace_seconds = 0
    log.upsert(_log_rows(spark, [("10.0.0.7", "view", 86407, "/x", True)]))
    after = log.table.manifest()["parts"]
    changed = {p for p in after if after[p] != before[p]}
    assert len(changed) == 1 and set(after) == set(before) and log.scan().count() == 120
    # What the writer itself had written there is gone.
    gone = changed.pop()
    assert not exists(spark, log.table._part_dir(gone, before[gone])) and exists(spark, log.table._part_dir(gone, after[gone]))


def test_batches_are_added_to_large_folders(spark):
    log = AccessLog(spark, work_folder(spark, "access-log-additions"))
    log.table.small_bytes = log.table.grace_seconds = 0
    stored = [("a", "click", i, f"/{i * 7919}", False) for i in range(3000)]
    log.save(_log_rows(spark, [*stored, stored[9], (None, "click", 5, "/x", False)]))
    want = {r[2:4]: r for r in stored}
    written = []
    for n in range(8):
        batch = [("a", "view", i, f"/{i * 7919}", n % 2 == 0) for i in range(n * 250, n * 250 + 500)]
        want |= {r[2:4]: r for r in batch}
        log.upsert(_log_rows(spark, batch), batch_id=n, writer="t")
        newest = max(log.table._folders(log.table.manifest()), key=lambda f: int(f[1].split("_")[0]))
        written.append(spark.read.parquet(log.table._part_dir(*newest)).count())
        expected = [(ip, kind, t * 1_000_000, url, bot) for ip, kind, t, url, bot in want.values()]
        assert _content(log.scan("a").distinct()) == sorted(expected, key=repr)
    # Most batches are written alone; now and then one merges what was added.
    assert written[0] == 500 and max(written) >= 3000 and written.count(500) > 5
    assert log.scan().where("ip IS NULL").count() == 1
    assert log.scan("a", start=ts(100), end=ts(200)).count() == 100
    folders = log.table._folders(log.table.manifest())
    assert all(exists(spark, log.table._part_dir(*f)) for f in folders)


def test_reflag_rewrites_only_folders_whose_flags_change(spark):
    log = AccessLog(spark, work_folder(spark, "access-log-reflag"))
    log.save(_log_rows(spark, [("a", "click", 100, "/x", False), ("a", "click", 90000, "/x", None), ("b", None, 100, "/x", False)]))
    found = bans(spark, [("a", 50), ("a", 60), (None, 1)])
    assert log.reflag(found) == 2
    assert [r[:1] + r[4:] for r in _content(log.scan())] == [("a", True), ("a", False), ("b", False)]
    version = log.table.manifest()["version"]
    assert log.reflag(found) == 0 and log.table.manifest()["version"] == version


def test_changes_turn_the_replica_into_the_log(spark, odd_dir):
    replica, truth = inspection._log_pair(spark, odd_dir)
    changes = inspection.replica_repair(spark, odd_dir)
    key = ["ip", "event_time", "url"]
    added = changes.filter("action <> 'delete'").select(*truth.columns)
    assert _content(replica.join(changes, key, "left_anti").select(*truth.columns).unionByName(added)) == _content(truth)
