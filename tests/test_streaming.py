"""Streams over a log split into several files: batch boundaries, failures and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from devicepulse.plans import pipeline
from devicepulse.sources.topics import LOG_COLUMNS, TopicLog
from support import assert_same_rows, data_dir

ONE_FILE = {"availableNow": True}


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """The sf0.001 log written as four files in arrival order, one append each."""
    folder = str(tmp_path_factory.mktemp("log") / "activity_log")
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "activity_log.parquet")).select(*LOG_COLUMNS)
    ms = F.unix_millis("timestamp")
    cuts = [r[0] for r in log.select(F.percentile(ms, [0.25, 0.5, 0.75]).alias("q")).collect()][0]
    edges = [None] + [int(c) for c in cuts] + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = log
        if lo is not None:
            part = part.where(ms > lo)
        if hi is not None:
            part = part.where(ms <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


class FailOnce:
    """Raises once at the given step and batch, as a crash would."""

    def __init__(self, step, batch_id):
        self.step, self.batch_id, self.fired = step, batch_id, False

    def __call__(self, step, batch_id):
        if not self.fired and step == self.step and batch_id == self.batch_id:
            self.fired = True
            raise RuntimeError(f"injected failure before {step} of batch {batch_id}")


def _run_with_restarts(start):
    for _ in range(5):
        try:
            start()
            return
        except Exception as exc:
            if "injected failure" not in str(exc):
                raise
    raise AssertionError("did not finish after restarts")


def test_dau_stream_survives_failures(spark, split_log, tmp_path):
    tables = data_dir("sf0.001")
    paths = pipeline.new_job_tables(spark, tables, "test-dau-stream")
    log = TopicLog("parquet", split_log)
    checkpoint = str(tmp_path / "checkpoint")
    failures = [FailOnce("write", 1), FailOnce("commit", 2)]

    def fail(step, batch_id):
        for f in failures:
            f(step, batch_id)

    _run_with_restarts(
        lambda: pipeline.dau_stream_job(
            spark, log, paths, checkpoint, trigger=ONE_FILE, max_files_per_trigger=1, fail=fail
        )
    )
    assert all(f.fired for f in failures)
    assert_same_rows(pipeline.appended_rows(spark, paths), pipeline.DAU_STREAM_SQL, tables)
    # Running again from the same checkpoint appends nothing.
    pipeline.dau_stream_job(spark, log, paths, checkpoint, trigger=ONE_FILE, max_files_per_trigger=1)
    assert_same_rows(pipeline.appended_rows(spark, paths), pipeline.DAU_STREAM_SQL, tables)


def test_write_then_commit_survives_failures(spark, split_log, tmp_path):
    log = TopicLog("parquet", split_log)
    base = str(tmp_path / "wtc")
    failures = [FailOnce("write", 0), FailOnce("commit", 1), FailOnce("commit", 3)]

    def fail(step, batch_id):
        for f in failures:
            f(step, batch_id)

    result = {}

    def start():
        result["df"] = pipeline.write_then_commit_job(
            spark, log, base, trigger=ONE_FILE, max_files_per_trigger=1, fail=fail
        )

    _run_with_restarts(start)
    assert_same_rows(result["df"], pipeline.WRITE_THEN_COMMIT_SQL, data_dir("sf0.001"))


def odd_messages(spark, folder, topic):
    """A topic of made-up messages: a copy, a retry at another offset, no offset, null fields, and texts that are not messages."""
    start = '{"common":{"mid":"m1"},"start":{"entry":"icon"},"ts":1709251200000}'
    page = (
        '{"common":{"mid":"m2","uid":null,"ar":"1"},"page":{"page_id":"home","item":null},'
        '"actions":[{"action_id":"like","item":"7"},null,{"item":""}],"ts":1709251200001}'
    )
    values = [(1, start), (1, start), (2, start), (3, page), (None, page), (None, page), (4, None), (5, ""), (6, "{}"), (6, "{}")]
    rows = [(None, value, topic, 0, offset, 1709251300, 0) for offset, value in values]
    schema = "key string, value string, topic string, partition int, offset bigint, seconds bigint, timestampType int"
    log = spark.createDataFrame(rows, schema).withColumn("timestamp", F.timestamp_seconds("seconds"))
    log.select(*LOG_COLUMNS).coalesce(1).write.parquet(folder)
    return TopicLog("parquet", folder).read_stream(spark, topic, "earliest")


def test_filing_by_write_date_ignores_batch_boundaries(spark):
    tables = data_dir("sf0.001")
    paths = pipeline.new_job_tables(spark, tables, "test-write-date")
    log = spark.read.parquet(os.path.join(tables, "activity_log.parquet"))
    cut = F.col("timestamp") < F.lit("2024-03-12 07:00:00").cast("timestamp")
    # The first batch comes twice, as after a failure.
    pipeline.file_by_write_date([log.where(cut), log.where(~cut), log.where(cut)], paths)
    assert_same_rows(pipeline.appended_rows(spark, paths), pipeline.DAU_FILED_BY_WRITE_DATE_SQL, tables)
