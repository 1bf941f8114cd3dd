"""Sinks and saved offsets after repeated batches, failed writes and other writers; strict JSON reading."""

from __future__ import annotations

import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from devicepulse.functions.events import decode_value
from devicepulse.operators.offsets import COMMIT_SCHEMA, commit_offsets
from devicepulse.operators.pipeline import DailyJobPaths, process_batch
from devicepulse.operators.sketches import daily_sketches, estimate
from devicepulse.operators.tables import keep_earliest, read_daily, upsert
from devicepulse.plans.activity import json_enrich_job
from devicepulse.plans.quality import json_field_profile_job
from devicepulse.sources.topics import EARLIEST, LATEST, TopicLog

LOG = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def events(spark, folder, batches):
    """One file for each batch of (mid, epoch ms, arrival) app starts, in order; the events are made up."""
    offset = 0
    for n, batch in enumerate(batches):
        rows = []
        for mid, ts, arrival in batch:
            rows.append((None, json.dumps({"common": {"mid": mid}, "ts": ts}), "app_start", 0, offset, arrival, 1))
            offset += 1
        df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, at string, timestampType int")
        df = df.withColumn("timestamp", F.to_timestamp("at")).drop("at")
        df.select(*[c.split()[0] for c in LOG.split(", ")]).coalesce(1).write.mode("append").parquet(f"{folder}/{n}")
    return lambda: spark.readStream.schema(LOG).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


DAY = 1_709_251_200_000  # 2024-03-01


def test_repeating_an_earlier_batch_changes_nothing(spark, scratch):
    schema = "index_dt string, mid string, ts bigint"
    write = lambda ts: upsert(spark.createDataFrame([("2024-03-01", "a", ts)], schema), f"{scratch}/t", schema=schema)
    for ts in (1, 2, 1):
        write(ts)
    assert [r.ts for r in spark.read.schema(schema).parquet(f"{scratch}/t").collect()] == [2]


def test_commit_seq_never_repeats(spark, scratch):
    path = f"{scratch}/commits"
    first = commit_offsets([("t", 0, 0, 10)], path, "g")
    other = [(first + 5, "t", "g", 0, 90, None)]  # another writer, which keeps no head
    spark.createDataFrame(other, COMMIT_SCHEMA).write.mode("append").parquet(path)
    assert commit_offsets([("t", 0, 90, 100)], path, "g") == first + 6
    assert commit_offsets([("t", 0, 100, 110)], path, "g", last_seq=first) == first + 7
    seq = [r.commit_seq for r in spark.read.schema(COMMIT_SCHEMA).parquet(path).collect()]
    assert len(seq) == len(set(seq))


GOOD = '{"common":{"mid":"m"},"ts":1}'


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (GOOD, None),
        (f" {GOOD}\n", None),
        ('{"ts":1,"common":{"mid":"} x"}}', None),
        (f"{GOOD} x", "bad_json"),
        (f"{GOOD} {GOOD}", "bad_json"),
        ("{'common':{'mid':'m'},'ts':1}", "bad_json"),
        ('{"common":{"mid":"m"},"ts":1,"x":NaN}', "bad_json"),
        ('{"common":{"mid":"m"},"ts":"1\\n"}', "bad_ts"),
    ],
)
def test_only_whole_json_objects_are_read(spark, value, reason):
    df = spark.createDataFrame([(value,)], "value string").select(decode_value(F.col("value")).alias("e"))
    assert df.first().e.reject_reason == reason


def test_sketches_count_an_empty_device_id(spark):
    pairs = spark.createDataFrame([("2024-03-01", "")], "dt string, mid string")
    assert daily_sketches(pairs).select(estimate()).first()[0] == 1


ODD_DOCUMENTS = [
    '{"ts":1,"a":"x","a":2}',  # a repeated name
    '{"ts":1,"n":' + "7" * 50 + ',"dt":"old"}',  # more digits than a decimal holds
    '{"ts":1,"dt":"old","hour":5,"common":{"mid":"m","uid":null}} \n',
    '{"ts":1,"common":null,"s":"} {\\"dt\\":1"}',
    '{"ts":1,"common":"{\\"mid\\":1}"}',
    '{"ts":1}}',  # not JSON: one brace too many
    '{"ts":1} x',
]


def odd_log(spark):
    rows = [("t", 0, n, value) for n, value in enumerate(ODD_DOCUMENTS)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")


def test_enriched_documents_keep_all_other_fields(spark):
    got = {r.offset: json.loads(r.value_out) for r in json_enrich_job(odd_log(spark)).collect()}
    want = {n: json.loads(v) | {"dt": "1970-01-01", "hour": "00"} for n, v in enumerate(ODD_DOCUMENTS[:5])}
    assert got == want


def test_field_profile_of_odd_documents(spark):
    want: dict[str, list[int]] = {}
    for doc in map(json.loads, ODD_DOCUMENTS[:5]):
        inner = doc.get("common") if isinstance(doc.get("common"), dict) else {}
        for name, value in [*doc.items(), *((f"common.{k}", v) for k, v in inner.items())]:
            count = want.setdefault(name, [0, 0])
            count[0] += 1
            count[1] += value is None
    got = {r.path: [r.rows, r.nulls] for r in json_field_profile_job(odd_log(spark)).collect()}
    assert got == want


def test_published_offsets_follow_earlier_ones(spark, scratch):
    log = TopicLog("parquet", f"{scratch}/log")
    messages = spark.range(400).select(F.col("id").cast("string").alias("value")).repartition(50)
    for key in ("one", "two", "two"):  # the second is repeated, as after a failure
        log.publish(messages, "t", partitions=3, batch_key=key)
    rows = log.read(spark, "t").select("partition", "offset", "value").collect()
    assert len(rows) == 800
    assert len({(r.partition, r.offset) for r in rows}) == 800
    assert sorted(r.value for r in rows) == sorted(2 * list(map(str, range(400))))
    first = log.read(spark).where(F.input_file_name().contains("publish_batch=one")).agg(F.max("offset")).first()[0]
    assert sum(r.offset > first for r in rows) == 400


def test_repair_rewrites_only_days_with_repeats(spark, scratch):
    schema = "mid string, ts bigint, index_dt string"
    rows = [("a", 2, "2024-03-01"), ("a", 1, "2024-03-01"), ("b", 3, "2024-03-01"), ("a", 5, "2024-03-02")]
    path = f"{scratch}/daily"
    spark.createDataFrame(rows, schema).write.partitionBy("index_dt").parquet(path)
    files = lambda: sorted(os.listdir(f"{path}/index_dt=2024-03-02"))
    before = files()
    assert keep_earliest(spark, path, schema=schema) == ["2024-03-01"]
    assert files() == before
    got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())
    assert got == [("a", 1, "2024-03-01"), ("a", 5, "2024-03-02"), ("b", 3, "2024-03-01")]
    assert keep_earliest(spark, path, schema=schema) == []


def test_strict_batches_and_processing_date(spark, scratch):
    rows = [(None, v, "app_start", 0, n, 1) for n, v in enumerate([GOOD, "broken"])]
    log = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestampType int")
    log = log.withColumn("timestamp", F.to_timestamp(F.lit("2024-03-01 12:00:00")))
    paths = DailyJobPaths(f"{scratch}/daily", f"{scratch}/rejects", f"{scratch}/commits")
    with pytest.raises(ValueError, match="1 messages"):
        process_batch(log, paths, strict=True)
    assert os.listdir(scratch) == []
    process_batch(log, paths, processing_date="2024-03-05")
    assert [(r.dt, r.index_dt) for r in read_daily(spark, paths.daily).collect()] == [("1970-01-01", "2024-03-05")]


class Reader:
    """Stands in for a Kafka reader, of which no broker is needed to see the options."""

    def __init__(self):
        self.given = {}

    def format(self, name):
        self.given["format"] = name
        return self

    def option(self, name, value):
        self.given[name] = value
        return self

    def options(self, **more):
        self.given |= more
        return self

    def load(self):
        raise StopIteration


@pytest.mark.parametrize(
    ("starting", "text"), [({0: 5, 1: LATEST, 2: EARLIEST}, '{"t": {"0": 5, "1": -1, "2": -2}}'), ("latest", "latest")]
)
def test_kafka_reader_options(starting, text):
    reader = Reader()
    log = TopicLog("kafka", options={"kafka.bootstrap.servers": "broker:9092"})
    with pytest.raises(StopIteration):
        log.read_stream(SimpleNamespace(readStream=reader), "t", starting, group_id="g")
    assert reader.given == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "t",
        "groupIdPrefix": "g",
        "startingOffsets": text,
    }
