"""What a batch reads of the stored tables, and how long seen devices count. All messages are made up."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import itertools
import json

import pytest
from pyspark.sql import functions as F
from devicepulse.operators.dedup import drop_seen
from devicepulse.operators.pipeline import DailyJobPaths, process_batch
from devicepulse.operators.seen import Memory
from devicepulse.operators.tables import DAILY_SCHEMA, read_daily, upsert
from devicepulse.plans import pipeline
from devicepulse.plans.engagement import purchase_funnel_job
from devicepulse.sources.topics import LOG_COLUMNS, LOG_SCHEMA, TopicLog

UTC = dt.timezone.utc


def messages(spark, rows):
    """Rows of (partition, offset, day of March, value or device)."""

    def row(partition, offset, day, value):
        at = dt.datetime(2024, 3, day, 12, tzinfo=UTC)
        text = value if value.startswith("{") or value == "junk" else json.dumps({"common": {"mid": value}, "ts": int(at.timestamp() * 1000)})
        return (None, text, "app_start", partition, offset, at, 0)

    return spark.createDataFrame([row(*r) for r in rows], LOG_SCHEMA).select(*LOG_COLUMNS)


def spoil(*folders):
    """Overwrite the data files under some folders, so that reading one of them fails."""
    for folder in folders:
        files = glob.glob(f"{folder}/**/*.parquet", recursive=True)
        assert files
        for path in files:
            with open(path, "wb") as f:
                f.write(b"not a table")


def test_a_batch_opens_only_its_own_days(spark, scratch):
    paths = DailyJobPaths(f"{scratch}/daily", f"{scratch}/rejects", f"{scratch}/commits")
    # The partitions' offsets lie far apart, so a range of offsets would cover everything.
    process_batch(messages(spark, [(0, 5, 1, "a"), (1, 10**9, 1, "b"), (0, 6, 1, "junk")]), paths)
    process_batch(messages(spark, [(0, 7, 2, "a"), (0, 8, 2, "junk")]), paths)
    spoil(f"{paths.daily}/index_dt=2024-03-01", f"{paths.seen}/dt=2024-03-01", f"{paths.rejects}/topic=app_start/arrival_dt=2024-03-01")
    batch = messages(spark, [(0, 9, 2, "a"), (1, 10**9 + 1, 2, "c"), (0, 10, 3, "a"), (0, 11, 2, "junk")])
    for _ in range(2):
        process_batch(batch, paths)
    later = read_daily(spark, paths.daily).where("index_dt > '2024-03-01'")
    assert sorted((r.dt, r.mid) for r in later.collect()) == [("2024-03-02", "a"), ("2024-03-02", "c"), ("2024-03-03", "a")]


def test_daily_runs_do_not_read_the_files_of_other_days(spark, scratch, monkeypatch):
    paths = DailyJobPaths(f"{scratch}/daily", f"{scratch}/rejects", f"{scratch}/commits")
    # One file holds all days, as in a log that is kept in order of offsets.
    messages(spark, [(p, day, day, f"{p}{day % 2}") for p in (0, 1) for day in (1, 2, 3)]).coalesce(1).write.parquet(f"{scratch}/log")
    read = []

    def process(batch, *args, **more):
        read.append((set(batch.inputFiles()), {r.offset for r in batch.collect()}))
        return process_batch(batch, *args, **more)

    monkeypatch.setattr(pipeline, "process_batch", process)
    pipeline.backfill_by_arrival_day(spark.read.parquet(f"{scratch}/log"), paths)
    assert [offsets for _, offsets in read] == [{1}, {2}, {3}]
    assert not any(a & b for (a, _), (b, _) in itertools.combinations(read, 2))
    assert read_daily(spark, paths.daily).count() == 6


def test_a_day_is_forgotten_whole_and_later_pairs_do_not_extend_it(spark, scratch):
    paths = DailyJobPaths(f"{scratch}/daily", f"{scratch}/rejects", f"{scratch}/commits")
    start = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
    seen = lambda: {(r.mid, r.born) for r in spark.read.parquet(paths.seen).collect()}
    ms = lambda hours: int((start + dt.timedelta(hours=hours)).timestamp() * 1000)
    for offset, (hours, mid) in enumerate([(0, "a"), (20, "b"), (23, "a"), (24, "b"), (25, "a"), (26, "b")]):
        memory = Memory(dt.timedelta(hours=24), start + dt.timedelta(hours=hours))
        process_batch(messages(spark, [(0, offset, 1, mid)]), paths, memory=memory)
    # After 24 hours both are new again, though b was stored only 4 hours before; one row is left for each.
    assert seen() == {("a", ms(0)), ("b", ms(0)), ("b", ms(24)), ("a", ms(24))}
    assert sorted(r.mid for r in read_daily(spark, paths.daily).collect()) == ["a", "b"]


def test_seen_pairs_are_looked_up_where_they_are_read(spark, scratch):
    rows = [("d1", "a"), ("d1", "b"), ("d2", "a"), (None, "a")]
    batch = spark.createDataFrame(rows, "dt string, mid string")
    spark.createDataFrame([("d1", "a"), ("d1", "a"), ("d2", "z")] * 9, "dt string, mid string").write.parquet(f"{scratch}/seen")
    seen = spark.read.parquet(f"{scratch}/seen")
    for few in (True, False, None):
        assert sorted(map(str, drop_seen(batch, seen, few=few).collect())) == sorted(map(str, batch.where("dt is null or dt = 'd2' or mid = 'b'").collect()))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        drop_seen(batch, seen, few=True).explain()
    lines = text.getvalue().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    above = [line for line in lines[:scan] if "LeftSemi" in line or "Exchange hashpartitioning" in line]
    assert "BroadcastHashJoin" in above[-1] and "LeftSemi" in above[-1]


def test_a_group_with_all_offsets_saved_does_not_read_the_topic(spark, scratch):
    saved = spark.createDataFrame([(0, 7), (1, 9)], "partition int, next_offset bigint")
    missing = TopicLog("parquet", f"{scratch}/nothing here", partitions=2)
    assert missing.resume_offsets(spark, "t", saved) == {0: 7, 1: 9}
    messages(spark, [(p, 3, 1, "a") for p in range(3)]).write.parquet(f"{scratch}/log")
    assert TopicLog("parquet", f"{scratch}/log").resume_offsets(spark, "app_start", saved) == {0: 7, 1: 9, 2: 4}


def test_repeating_any_batch_changes_nothing(spark, scratch):
    row = lambda uid: spark.createDataFrame([("m", uid, None, None, None, "d", "00", "00", 5, "d")], "mid string, uid string, ar string, ch string, vc string, dt string, hour string, mi string, ts bigint, index_dt string")
    state = lambda: [r.uid for r in spark.read.schema(DAILY_SCHEMA).parquet(f"{scratch}/t").collect()]
    upsert(row("a"), f"{scratch}/t")
    upsert(row("b"), f"{scratch}/t")
    before = state()
    for uid in ("a", "b"):
        upsert(row(uid), f"{scratch}/t")
        assert state() == before


def test_a_text_that_holds_a_page_is_no_page(spark):
    value = lambda page: json.dumps({"common": {"mid": "m"}, "ts": 1, "page": page})
    log = messages(spark, [(0, 0, 1, value('{"page_id":"good_detail"}'))]).withColumn("topic", F.lit("app_page"))
    assert [r.devices for r in purchase_funnel_job(log).collect()] == [0, 0, 0, 0]
    log = messages(spark, [(0, 0, 1, value({"page_id": "good_detail"}))]).withColumn("topic", F.lit("app_page"))
    assert sorted(r.devices for r in purchase_funnel_job(log).collect()) == [0, 0, 0, 1]
