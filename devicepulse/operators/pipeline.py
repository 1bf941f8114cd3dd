"""The daily-active-device batch body, shared by backfills and the stream.

For one batch of raw topic rows:

1. record each partition's offset range (before anything is dropped);
2. decode the events and quarantine the rejects;
3. keep the first-arriving event of each (dt, mid);
4. append those whose pair is not in the seen table, and store the pairs there;
5. only then commit the batch's next offsets for the consumer group.

Every step is idempotent, so a batch replayed after a failure at any point
appends and quarantines nothing twice; offsets are committed even when no
row survives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicepulse.functions.events import (
    activity_record_columns,
    decode_log,
    event_date,
    usable,
    utc_day_of_timestamp,
)
from devicepulse.operators.dedup import ARRIVAL_ORDER, drop_seen, first_per_key
from devicepulse.operators.offsets import commit_offsets
from devicepulse.operators.quarantine import append_rejects, read_if_exists
from devicepulse.operators.seen import SEEN_SCHEMA, Memory, remember, seen_pairs, start_from
from devicepulse.operators.tables import DAILY_COLUMNS, DAILY_SCHEMA, upsert
from devicepulse.session import materialize


@dataclass
class DailyJobPaths:
    """Tables the job maintains: daily output, quarantine, the offsets commit log, and seen pairs (beside the daily table)."""

    daily: str
    rejects: str
    commits: str
    seen: str = ""

    def __post_init__(self) -> None:
        self.seen = self.seen or self.daily.rstrip("/").rsplit("/", 1)[0] + "/seen"


def first_events(batch: DataFrame, topic: str = "app_start", tz: str = "UTC") -> DataFrame:
    """Activity records of the first-arriving event per (dt, mid), with ``index_dt`` = dt."""
    return first_of_decoded(decode_log(batch.where(F.col("topic") == F.lit(topic))), tz)


def first_of_decoded(decoded: DataFrame, tz: str = "UTC") -> DataFrame:
    ev = usable(decoded, tz)
    first = first_per_key(ev, ["dt", "mid"], ARRIVAL_ORDER, ["uid", "ar", "ch", "vc", "hour", "ts"])
    return first.select(*activity_record_columns()).withColumn("index_dt", F.col("dt")).select(*DAILY_COLUMNS)


def unseen(first: DataFrame, paths: DailyJobPaths, days: list[str], memory: Memory) -> tuple[DataFrame, DataFrame | None]:
    """Stored first events whose pair no earlier batch recorded, and the seen pairs of the batch's days.

    A daily table without a seen table beside it gives the first one.
    """
    spark = first.sparkSession
    if read_if_exists(spark, paths.seen, SEEN_SCHEMA) is None:
        daily = read_if_exists(spark, paths.daily, DAILY_SCHEMA)
        if daily is not None:
            start_from(daily, paths.seen)
    seen = seen_pairs(spark, paths.seen, days, memory)
    return (first if seen is None else drop_seen(first, seen)), seen


def file_by_arrival_day(decoded: DataFrame, paths: DailyJobPaths, days: list[str], memory: Memory = Memory()) -> None:
    """File the first event of each new (dt, mid) under the UTC day it arrived.

    There a device has one record, which a later one replaces. The seen pairs are stored last: a batch repeated
    after a failure in between files the same records again.
    """
    keep = ["uid", "ar", "ch", "vc", "hour", "ts", *ARRIVAL_ORDER]
    first = materialize(first_per_key(usable(decoded), ["dt", "mid"], ARRIVAL_ORDER, keep))
    new, seen = unseen(first, paths, days, memory)
    new = materialize(new.withColumn("index_dt", utc_day_of_timestamp(F.col("timestamp"))))
    last = first_per_key(new, ["index_dt", "mid"], ARRIVAL_ORDER, last=True)
    upsert(last.select(*activity_record_columns(), "index_dt"), paths.daily, order_by=())
    remember(new, paths.seen, seen, memory)


def append_first_events(
    first: DataFrame, paths: DailyJobPaths, days: list[str], memory: Memory, processing_date: str | None = None
) -> None:
    """Append the first event of each new (dt, mid), filed under its event day or the given date.

    Pairs are stored after the rows. A batch that failed in between left its rows in the daily folders that it writes
    to, so those are checked too. After a day is forgotten its devices are recorded again, in place of their old rows.
    """
    spark = first.sparkSession
    first = materialize(first.withColumn("index_dt", F.lit(processing_date)) if processing_date else first)
    new, seen = unseen(first, paths, days, memory)
    if memory.lifetime:
        new = materialize(new)
        upsert(new, paths.daily, order_by=())
    else:
        stored = read_if_exists(spark, paths.daily, DAILY_SCHEMA)
        fresh = new
        if stored is not None:
            fresh = drop_seen(new, stored.where(F.col("index_dt").isin([processing_date] if processing_date else days)))
        fresh.write.mode("append").partitionBy("index_dt").parquet(paths.daily)
    remember(new, paths.seen, seen, memory)


def process_batch(
    batch: DataFrame,
    paths: DailyJobPaths,
    group_id: str = "dau_live",
    topic: str = "app_start",
    tz: str = "UTC",
    fail=None,
    last_seq: int | None = None,
    strict: bool = False,
    processing_date: str | None = None,
    store: Callable[[DataFrame, list[str]], None] | None = None,
    memory: Memory = Memory(),
) -> int | None:
    """Run steps 1-5 on one batch of raw topic rows; return the last commit_seq written.

    The batch is decoded once into a narrow frame that keeps the raw key and
    value only for rejected messages; the quarantine, the first events and
    one small aggregate (offset ranges and event days per partition) all
    read it. It is persisted for the duration of the batch (lost blocks are
    recomputed from the batch, never skipped). ``last_seq`` is the value a
    previous call returned, when batches run back to back.

    With ``strict``, a batch that holds a message which cannot be used fails
    before anything is written. ``processing_date`` files the batch's rows
    under that day instead of their event days. ``store``, given the decoded
    batch and its event days, takes the place of steps 3 and 4. ``memory`` says how long seen pairs count.

    ``fail`` is an optional hook called with a step name ('write' or
    'commit') before that step, used to test recovery.
    """
    batch = batch.where(F.col("topic") == F.lit(topic))
    decoded = decode_log(batch, keep=("topic", "partition", "offset", "timestamp", "key", "value"))
    rejected = F.col("reject_reason").isNotNull()
    narrow = decoded.withColumns(
        {"key": F.when(rejected, F.col("key")), "value": F.when(rejected, F.col("value"))}
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable_day = F.when(~rejected, event_date(F.col("ts"), tz))
        summary = (
            narrow.groupBy("topic", "partition")
            .agg(
                F.min("offset").alias("from_offset"),
                (F.max("offset") + F.lit(1)).alias("until_offset"),
                F.collect_set(usable_day).alias("days"),
                F.count_if(rejected).alias("rejects"),
                F.collect_set(F.when(rejected, utc_day_of_timestamp(F.col("timestamp")))).alias("reject_days"),
            )
            .collect()
        )
        ranges = [(r["topic"], int(r["partition"]), int(r["from_offset"]), int(r["until_offset"])) for r in summary]
        days = sorted({d for r in summary for d in r["days"]})
        if strict and (bad := sum(r["rejects"] for r in summary)):
            raise ValueError(f"{bad} messages of {topic} cannot be used")
        append_rejects(narrow.where(rejected), paths.rejects, sorted({d for r in summary for d in r["reject_days"]}))
        if fail:
            fail("write")
        if store:
            store(narrow.drop("key", "value"), days)
        else:
            append_first_events(first_of_decoded(narrow.drop("key", "value"), tz), paths, days, memory, processing_date)
        if fail:
            fail("commit")
        return commit_offsets(ranges, paths.commits, group_id, last_seq)
    finally:
        narrow.unpersist()
