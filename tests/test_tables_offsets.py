"""Laws of the table sinks, the commit log and topic publishing, on small made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from devicepulse.operators.offsets import (
    COMMIT_SCHEMA,
    commit_offsets,
    from_offsets,
    load_offsets,
    offset_gaps,
)
from devicepulse.operators.tables import (
    DAILY_COLUMNS,
    DAILY_SCHEMA,
    read_daily,
    replace_event_days,
    upsert,
    write_daily,
)
from devicepulse.sources.topics import TopicLog
from support import data_dir

ROW_SCHEMA = "mid string, uid string, ar string, ch string, vc string, dt string, hour string, mi string, ts bigint, index_dt string"


def _rows(spark, rows):
    full = [(m, u, None, None, None, d, "10", "00", ts, d) for (m, u, d, ts) in rows]
    return spark.createDataFrame(full, ROW_SCHEMA)


def _table(spark, path):
    return {(r.index_dt, r.mid): (r.uid, r.ts) for r in read_daily(spark, path).collect()}


def test_upsert_last_write_wins_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    upsert(_rows(spark, [("a", "1", "2024-01-01", 1), ("b", "1", "2024-01-01", 1)]), path)
    second = _rows(spark, [("a", "2", "2024-01-01", 2), ("c", "2", "2024-01-01", 2), ("a", "3", "2024-01-01", 3)])
    upsert(second, path)
    expected = {("2024-01-01", "a"): ("3", 3), ("2024-01-01", "b"): ("1", 1), ("2024-01-01", "c"): ("2", 2)}
    assert _table(spark, path) == expected
    upsert(second, path)
    upsert(spark.createDataFrame([], ROW_SCHEMA), path)
    assert _table(spark, path) == expected


def test_upsert_leaves_other_days_untouched(spark, scratch):
    path = os.path.join(scratch, "t")
    upsert(_rows(spark, [("a", "1", "2024-01-01", 1), ("a", "1", "2024-01-02", 5)]), path)
    day1 = os.path.join(path, "index_dt=2024-01-01")
    before = sorted((f, os.path.getmtime(os.path.join(day1, f))) for f in os.listdir(day1))
    upsert(_rows(spark, [("b", "2", "2024-01-02", 6)]), path)
    after = sorted((f, os.path.getmtime(os.path.join(day1, f))) for f in os.listdir(day1))
    assert before == after
    assert _table(spark, path)[("2024-01-02", "b")] == ("2", 6)


def test_processing_date_routing_keeps_one_document(spark, scratch):
    path = os.path.join(scratch, "t")
    records = _rows(spark, [("m2", "u1", "2024-01-01", 1704153599999), ("m2", "u1", "2024-01-02", 1704153600000)])
    write_daily(records.drop("index_dt"), path, processing_date="2024-01-02")
    got = read_daily(spark, path).collect()
    assert [(r.index_dt, r.mid, r.ts) for r in got] == [("2024-01-02", "m2", 1704153600000)]
    assert list(read_daily(spark, path).columns) == DAILY_COLUMNS


def _ranges(spark, parts):
    return spark.createDataFrame(
        [("t", p, 0, o) for p, o in parts.items()], "topic string, partition int, from_offset bigint, until_offset bigint"
    )


def test_partial_commit_and_rewind(spark, scratch):
    path = os.path.join(scratch, "commits")
    commit_offsets(_ranges(spark, {0: 4, 1: 7}), path, "g1")
    commit_offsets(_ranges(spark, {0: 2}), path, "g1")
    log = spark.read.schema(COMMIT_SCHEMA).parquet(path)
    got = {r.partition: r.next_offset for r in load_offsets(log, "t", "g1").collect()}
    assert got == {0: 2, 1: 7}
    assert load_offsets(log, "t", "g2").count() == 0
    seqs = [r.commit_seq for r in log.collect()]
    assert len(seqs) == len(set(seqs)) == 3


def test_from_offsets_is_inclusive_and_defaults_to_earliest(spark):
    rows = [(p, o) for p in (0, 1, 2) for o in range(6)]
    log = spark.createDataFrame(rows, "partition int, offset bigint")
    got = sorted(tuple(r) for r in from_offsets(log, {0: 3, 1: 10}).collect())
    assert got == [(0, 3), (0, 4), (0, 5)] + [(2, o) for o in range(6)]
    assert from_offsets(log, {0: 3}, default_start=None).count() == 3


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 20])
def test_offset_gaps_runs(spark, bits):
    offsets = [0, 1, 2, 5, 6, 9, 9, 10, 14, 16, 16, 17]
    log = spark.createDataFrame([("t", 0, o) for o in offsets] + [("t", 1, 3), ("t", 1, 3)], "topic string, partition int, offset bigint")
    got = sorted(tuple(r) for r in offset_gaps(log, bucket_bits=bits).collect())
    assert got == [("t", 0, 3, 4, 2), ("t", 0, 7, 8, 2), ("t", 0, 11, 13, 3), ("t", 0, 15, 15, 1)]


def test_publish_keyed_laws(spark, scratch):
    sink = TopicLog("parquet", os.path.join(scratch, "log"))
    msgs = spark.createDataFrame(
        [(f"k{i % 7}" if i % 5 else None, f"v{i}") for i in range(200)], "key string, value string"
    ).repartition(4)
    sink.publish(msgs, "copy", partitions=8)
    sink.publish(msgs, "copy", partitions=8)
    got = sink.read(spark, "copy").collect()
    assert len(got) == 400
    per_key = {}
    for r in got:
        if r.key is not None:
            per_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in per_key.values())
    coords = [(r.partition, r.offset) for r in got]
    assert len(coords) == len(set(coords))
    assert sorted(r.value for r in got) == sorted([f"v{i}" for i in range(200)] * 2)
    assert all(0 <= r.partition < 8 for r in got)


def test_publish_unkeyed_keeps_values(spark, scratch):
    sink = TopicLog("parquet", os.path.join(scratch, "log"))
    msgs = spark.createDataFrame([("a",), (None,), ("",), ("a",)], "value string")
    sink.publish(msgs, "plain")
    got = sink.read(spark, "plain").select("key", "value").collect()
    assert sorted("~" if r.value is None else r.value for r in got) == ["", "a", "a", "~"]
    assert all(r.key is None for r in got)
    assert sink.read(spark, "plain").where(F.col("offset").isNull()).count() == 0


def test_upsert_in_batches_equals_one_batch(spark, scratch):
    from devicepulse.plans.pipeline import keyed_upsert_job

    rows = spark.read.parquet(f"{data_dir('odd')}/daily_activity.parquet").select(*DAILY_COLUMNS)
    days = sorted(r[0] for r in rows.select("dt").distinct().collect())
    batches = [rows.where(F.col("dt") == d) for d in days] + [rows.where(F.col("dt") == days[-1])]
    batches.append(rows.limit(0))
    one = keyed_upsert_job(rows, os.path.join(scratch, "one"))
    many = keyed_upsert_job(rows, os.path.join(scratch, "many"), batches)
    def keyed(df):
        return sorted((r.index_dt, r.mid, r.ts) for r in df.collect())

    assert keyed(one) == keyed(many)
    assert len(keyed(one)) == rows.select("index_dt", "mid").distinct().count()


def test_quarantine_holds_each_reject_once_and_replays_add_nothing(spark, scratch):
    from devicepulse.operators.quarantine import REJECT_SCHEMA
    from devicepulse.plans.activity import JSON_DECODE_SQL, json_decode
    from support import duckdb_rows

    tables = data_dir("odd")
    path = os.path.join(scratch, "rejects")
    json_decode(spark, tables, quarantine_path=path)
    json_decode(spark, tables, quarantine_path=path)
    stored = spark.read.schema(REJECT_SCHEMA).parquet(path)
    got = sorted((r.topic, r.partition, r.offset, r.reject_reason) for r in stored.collect())
    _, expected = duckdb_rows(
        f'SELECT DISTINCT topic, "partition", "offset", reject_reason FROM ({JSON_DECODE_SQL}) '
        "WHERE reject_reason IS NOT NULL",
        tables,
    )
    assert got == sorted(expected)


@pytest.mark.parametrize("bits", [0, 1, 2, 16])
def test_rewinds_across_buckets(spark, bits):
    from devicepulse.operators.offsets import rewinds

    # Made-up commit log: group g rewinds partition 0 at seq 3 and 6, partition 1 never.
    rows = [
        (1, "t", "g", 0, 10), (2, "t", "g", 1, 5), (3, "t", "g", 0, 4), (4, "t", "g", 0, 12),
        (5, "t", "g", 1, 9), (6, "t", "g", 0, 11), (7, "t", "h", 0, 1), (9, "t", "g", 0, 30),
    ]
    df = spark.createDataFrame(rows, "commit_seq bigint, topic string, group_id string, partition int, next_offset bigint")
    got = sorted(tuple(r) for r in rewinds(df, bucket_bits=bits).collect())
    assert got == [("t", "g", 0, 3, 10, 4, 6), ("t", "g", 0, 6, 12, 11, 1)]


def test_replaced_event_days_leave_no_old_row_and_keep_the_others(spark, scratch):
    def row(mid, dt, index_dt, uid="u"):
        return (mid, uid, None, None, None, dt, "00", "00", 1, index_dt)

    path = f"{scratch}/daily"
    # Made-up rows: the folder of the 3rd holds nothing but a late row of the 2nd.
    old = [row("a", "2024-01-01", "2024-01-01"), row("b", "2024-01-01", "2024-01-02"), row("c", "2024-01-02", "2024-01-02"), row("d", "2024-01-02", "2024-01-03")]
    spark.createDataFrame(old, DAILY_SCHEMA).write.partitionBy("index_dt").parquet(path)
    new = [row("d", "2024-01-02", "2024-01-02", "new")]
    for _ in range(2):
        replace_event_days(spark.createDataFrame(new, DAILY_SCHEMA), path, "2024-01-02", "2024-01-02")
        assert sorted(tuple(r) for r in read_daily(spark, path).select(*DAILY_COLUMNS).collect()) == sorted(old[:2] + new)
