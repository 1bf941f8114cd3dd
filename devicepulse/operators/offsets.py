"""Consumer offsets: batch ranges, the commit log, and checks on the archive.

The commit log is an append-only table ``(commit_seq, topic, group_id,
partition, next_offset, committed_at)``. A group resumes each partition at
the ``next_offset`` of its highest ``commit_seq``, even when that is lower
than an earlier commit (a rewind). Offset tables hold one row per topic
partition and group, so they are metadata-sized.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicepulse.operators.quarantine import read_if_exists
from devicepulse.session import materialize

COMMIT_SCHEMA = (
    "commit_seq bigint, topic string, group_id string, partition int, "
    "next_offset bigint, committed_at timestamp"
)
COMMIT_COLUMNS = ["commit_seq", "topic", "group_id", "partition", "next_offset", "committed_at"]


def offset_ranges(batch: DataFrame) -> DataFrame:
    """Per (topic, partition) of a batch: smallest offset and largest offset + 1.

    Run it on the raw batch, before any row is dropped, or the end comes
    out too low.
    """
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + F.lit(1)).alias("until_offset")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """The commit with the highest commit_seq of every (topic, group_id, partition)."""
    latest = F.max_by(F.struct("next_offset", "commit_seq", "committed_at"), "commit_seq").alias("c")
    return commits.groupBy("topic", "group_id", "partition").agg(latest).select(
        "topic", "group_id", "partition", "c.next_offset", "c.commit_seq", "c.committed_at"
    )


def load_offsets(commits: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Next offset to read per partition for one topic and group; empty on a first run."""
    mine = commits.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id)))
    return latest_commits(mine).select("topic", "group_id", "partition", "next_offset")


def rewinds(commits: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Commits whose next_offset is below the previous commit of the same partition and group.

    Commits are cut into buckets of ``2 ** bucket_bits`` commit_seq values,
    so no window holds a partition's whole history: ``lag`` within a bucket
    gives the previous commit of all but each bucket's first row, and a
    second window over only the bucket edges (two rows per bucket) gives it
    for those.
    """
    group = ["topic", "group_id", "partition"]
    bucket = F.shiftright(F.col("commit_seq"), bucket_bits).alias("bucket")
    w = Window.partitionBy(*group, "bucket").orderBy("commit_seq")
    marked = commits.select(*group, "commit_seq", "next_offset", bucket).select(
        *group, "commit_seq", "next_offset",
        F.lag("next_offset").over(w).alias("prev_offset"),
        F.lag("commit_seq").over(w).alias("prev_seq"),
        F.lead("commit_seq").over(w).alias("next_seq"),
    )
    inside = marked.where(F.col("prev_seq").isNotNull()).select(*group, "commit_seq", "prev_offset", "next_offset")
    edges = materialize(marked.where(F.col("prev_seq").isNull() | F.col("next_seq").isNull()))
    w_edges = Window.partitionBy(*group).orderBy("commit_seq")
    firsts = edges.select(
        *group, "commit_seq", "next_offset", "prev_seq",
        F.lag("next_offset").over(w_edges).alias("prev_offset"),
    ).where(F.col("prev_seq").isNull())
    both = inside.unionByName(firsts.select(*group, "commit_seq", "prev_offset", "next_offset"))
    return both.where(F.col("next_offset") < F.col("prev_offset")).select(
        *group, "commit_seq", "prev_offset", "next_offset",
        (F.col("prev_offset") - F.col("next_offset")).alias("replayed"),
    )


def log_end(log: DataFrame) -> DataFrame:
    """Largest stored offset + 1 per (topic, partition)."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("log_end"))


def offsets_at(log: DataFrame, time: _dt.datetime) -> DataFrame:
    """Per (topic, partition), the range to skip so that reading starts at the first message stored at ``time`` or later.

    Where all messages are older, that is the end of the log.
    """
    later = F.min(F.when(F.col("timestamp") >= F.lit(time), F.col("offset")))
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), F.coalesce(later, F.max("offset") + F.lit(1)).alias("until_offset")
    )


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Saved offset, log end and their distance for every committed group partition."""
    latest = latest_commits(commits).select(
        "group_id", "topic", "partition", F.col("next_offset").alias("committed")
    )
    out = latest.join(log_end(log), ["topic", "partition"], "left")
    return out.select(
        "group_id", "topic", "partition", "committed", "log_end",
        (F.col("log_end") - F.col("committed")).alias("lag"),
    )


def offset_gaps(log: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Maximal runs of missing offsets between the smallest and largest stored offset.

    Offsets are cut into buckets of ``2 ** bucket_bits`` per topic partition,
    so every window holds at most one bucket: ``lead``/``lag`` within a
    bucket find the gaps inside it, and a second window over only the
    bucket edges (two rows per bucket) finds the gaps that cross buckets.
    One shuffle of the three columns, no partition-sized task. Copies need
    no distinct: a copy's neighbour is the same offset, which is no gap.
    """
    bucket = F.shiftright(F.col("offset"), bucket_bits).alias("bucket")
    rows = log.select("topic", "partition", "offset", bucket)
    w = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    marked = rows.select(
        "topic", "partition", "offset",
        F.lead("offset").over(w).alias("nxt"), F.lag("offset").over(w).alias("prv"),
    )
    after_gap = F.col("nxt") > F.col("offset") + F.lit(1)
    # Gap starts and bucket edges only: as many rows as gaps plus two per bucket.
    interesting = materialize(marked.where(after_gap | F.col("nxt").isNull() | F.col("prv").isNull()))
    inner = interesting.where(after_gap).select(
        "topic", "partition",
        (F.col("offset") + F.lit(1)).alias("first_missing"), (F.col("nxt") - F.lit(1)).alias("last_missing"),
    )
    # A bucket's last row sorts after its other edge rows at the same offset.
    w_edges = Window.partitionBy("topic", "partition").orderBy("offset", F.col("nxt").isNull())
    edges = interesting.where(F.col("nxt").isNull() | F.col("prv").isNull()).select(
        "topic", "partition", "offset", "nxt", F.lead("offset").over(w_edges).alias("after")
    )
    cross = edges.where(
        F.col("nxt").isNull() & (F.col("after") > F.col("offset") + F.lit(1))
    ).select(
        "topic", "partition",
        (F.col("offset") + F.lit(1)).alias("first_missing"), (F.col("after") - F.lit(1)).alias("last_missing"),
    )
    gaps = inner.unionByName(cross)
    return gaps.withColumn("missing", F.col("last_missing") - F.col("first_missing") + F.lit(1))


def commit_offsets(ranges, commit_log_path: str, group_id: str, last_seq: int | None = None) -> int | None:
    """Append one commit per partition of ``ranges`` to the commit log at ``commit_log_path``.

    ``ranges`` is a batch's ``offset_ranges`` DataFrame or the list from
    ``collect_ranges``: one row per topic partition, so the commit rows are
    built on the driver and written as one small file. Partitions absent
    from the batch keep their saved offsets; nothing stops a rewind, as with
    any consumer that commits explicitly. A one-row head beside the log
    (``_seq``, hidden from readers of the log) or ``last_seq``, as this function
    returned it before, gives a lower bound of the highest commit_seq. Rows of
    the log at or above it are read as well, since other writers may have
    committed, or a crash may have kept the head from being written; file
    statistics skip the rest. Returns the highest commit_seq after the commit.
    """
    if isinstance(ranges, DataFrame):
        spark, ranges = ranges.sparkSession, collect_ranges(ranges)
    else:
        spark = SparkSession.getActiveSession()
    if not ranges:
        return last_seq
    head_path = f"{commit_log_path.rstrip('/')}/_seq"
    if last_seq is None:
        head = read_if_exists(spark, head_path, "commit_seq bigint")
        last_seq = (head.agg(F.max("commit_seq")).first()[0] if head is not None else None) or 0
    log = read_if_exists(spark, commit_log_path, COMMIT_SCHEMA)
    if log is not None:
        last_seq = max(last_seq, log.where(F.col("commit_seq") >= last_seq).agg(F.max("commit_seq")).first()[0] or 0)
    base = last_seq
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [
        (base + i + 1, topic, group_id, partition, until, now)
        for i, (topic, partition, _lo, until) in enumerate(sorted(ranges))
    ]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(commit_log_path)
    spark.createDataFrame([(rows[-1][0],)], "commit_seq bigint").coalesce(1).write.mode("overwrite").parquet(
        head_path
    )
    return rows[-1][0]


def ranges_and_days(batch: DataFrame, day: Column) -> tuple[list[tuple[str, int, int, int]], list[str], int]:
    """A batch's offset ranges (topic, partition, from, until), distinct days and row count: a few values for each partition."""
    rows = batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.collect_set(day).alias("days"), F.count("*").alias("n")
    ).collect()
    ranges = [(r["topic"], int(r["partition"]), int(r["lo"]), int(r["hi"]) + 1) for r in rows]
    return ranges, sorted({d for r in rows for d in r["days"]}), sum(r["n"] for r in rows)


def collect_ranges(ranges: DataFrame) -> list[tuple[str, int, int, int]]:
    """A batch's offset ranges on the driver: one row per topic partition."""
    return [
        (r["topic"], int(r["partition"]), int(r["from_offset"]), int(r["until_offset"]))
        for r in ranges.collect()
    ]


def offsets_map(starts: DataFrame, column: str = "start_offset") -> dict[int, int]:
    """Offsets collected to the driver: one small value per topic partition."""
    return {int(r["partition"]): int(r[column]) for r in starts.collect()}


def from_offsets(log: DataFrame, starts: dict[int, int], default_start: int | None = 0) -> DataFrame:
    """Rows at or after their partition's start offset (inclusive).

    The start offsets are a literal map with one entry per partition, so
    the filter is a plain expression on every row: no join, no shuffle.
    Partitions missing from ``starts`` begin at ``default_start``
    (0 = earliest); with ``default_start=None`` they yield nothing.
    """
    if starts:
        lit_map = F.create_map(*[x for p, o in sorted(starts.items()) for x in (F.lit(p), F.lit(o).cast("bigint"))])
        start = F.try_element_at(lit_map, F.col("partition"))
    else:
        start = F.lit(None).cast("bigint")
    if default_start is not None:
        start = F.coalesce(start, F.lit(default_start).cast("bigint"))
    return log.where(F.col("offset") >= start)

