"""Jobs over consumer offsets and the completeness of the archived log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.operators import offsets as ops
from devicepulse.session import read_table, run_dir

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Offset range each topic partition covers in a batch (here: the whole log)."""
    return ops.offset_ranges(read_table(spark, tables, "activity_log"))


OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM activity_log GROUP BY topic, "partition"
"""


def offsets_load(
    spark: SparkSession, tables: str, topic: str = "app_start", group_id: str = "dau_live"
) -> DataFrame:
    """Next offset per partition for one topic and consumer group."""
    return ops.load_offsets(read_table(spark, tables, "offset_commits"), topic, group_id)


OFFSETS_LOAD_SQL = """
SELECT topic, group_id, "partition", arg_max(next_offset, commit_seq) AS next_offset
FROM offset_commits WHERE topic = 'app_start' AND group_id = 'dau_live'
GROUP BY topic, group_id, "partition"
"""


def offsets_compact(spark: SparkSession, tables: str) -> DataFrame:
    """The commit log compacted to the latest commit of every topic, group and partition."""
    return ops.latest_commits(read_table(spark, tables, "offset_commits"))


OFFSETS_COMPACT_SQL = """
SELECT topic, group_id, "partition", arg_max(next_offset, commit_seq) AS next_offset,
       max(commit_seq) AS commit_seq, arg_max(committed_at, commit_seq) AS committed_at
FROM offset_commits GROUP BY topic, group_id, "partition"
"""


def offset_rewinds(spark: SparkSession, tables: str) -> DataFrame:
    """Commits that moved a group's saved offset backwards."""
    return ops.rewinds(read_table(spark, tables, "offset_commits"))


OFFSET_REWINDS_SQL = """
SELECT topic, group_id, "partition", commit_seq, prev_offset, next_offset, prev_offset - next_offset AS replayed
FROM (SELECT *, lag(next_offset) OVER (PARTITION BY topic, group_id, "partition" ORDER BY commit_seq) AS prev_offset
      FROM offset_commits)
WHERE next_offset < prev_offset
"""


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Distance between each group's saved offset and the end of the log."""
    return ops.consumer_lag(read_table(spark, tables, "offset_commits"), read_table(spark, tables, "activity_log"))


CONSUMER_LAG_SQL = """
WITH c AS (SELECT group_id, topic, "partition", arg_max(next_offset, commit_seq) AS committed
           FROM offset_commits GROUP BY ALL),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM activity_log GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed, e.log_end, e.log_end - c.committed AS lag
FROM c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
"""


def offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of offsets missing from the archive, per topic partition."""
    return ops.offset_gaps(read_table(spark, tables, "activity_log"))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM activity_log),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""


def redelivery_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The archived log with re-delivered copies collapsed to one row per message."""
    # Copies are equal in every column; this way they are hashed, not sorted.
    return read_table(spark, tables, "activity_log").select(*LOG_COLUMNS).distinct()


REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM activity_log
"""


def offsets_commit_job(
    batch: DataFrame, commit_log_path: str, topic: str = "app_start", group_id: str = "dau_live"
) -> DataFrame:
    """Commit a batch's next offsets, then return what the group would now load."""
    ops.commit_offsets(ops.offset_ranges(batch), commit_log_path, group_id)
    log = batch.sparkSession.read.schema(ops.COMMIT_SCHEMA).parquet(commit_log_path)
    return ops.load_offsets(log, topic, group_id)


def offsets_commit(
    spark: SparkSession, tables: str, group_id: str = "dau_live", commit_log_path: str | None = None
) -> DataFrame:
    """Commit the app_start batch's offsets for a group on top of the saved commit log."""
    path = commit_log_path or run_dir(spark, "commits") + "/offset_commits"
    if commit_log_path is None:
        # The job's commit log starts as the saved one.
        read_table(spark, tables, "offset_commits").select(*ops.COMMIT_COLUMNS).write.parquet(path)
    batch = read_table(spark, tables, "activity_log").where(F.col("topic") == "app_start")
    return offsets_commit_job(batch, path, "app_start", group_id)


OFFSETS_COMMIT_SQL = """
WITH b AS (SELECT topic, "partition", max("offset") + 1 AS next_offset FROM activity_log
           WHERE topic = 'app_start' GROUP BY ALL),
s AS (SELECT topic, "partition", arg_max(next_offset, commit_seq) AS next_offset FROM offset_commits
      WHERE topic = 'app_start' AND group_id = 'dau_live' GROUP BY ALL)
SELECT topic, 'dau_live' AS group_id, "partition", next_offset FROM b
UNION ALL
SELECT topic, 'dau_live', "partition", next_offset FROM s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b."partition" = s."partition")
"""


DEFAULT_RESET = _dt.datetime(2024, 3, 15, tzinfo=_dt.timezone.utc)


def offsets_reset_to_time(
    spark: SparkSession,
    tables: str,
    topic: str = "app_start",
    group_id: str = "dau_live",
    time: _dt.datetime = DEFAULT_RESET,
) -> DataFrame:
    """Move a group to a point in time, back or ahead; return the offsets that it would now load."""
    path = run_dir(spark, "reset") + "/offset_commits"
    read_table(spark, tables, "offset_commits").select(*ops.COMMIT_COLUMNS).write.parquet(path)
    log = read_table(spark, tables, "activity_log").where(F.col("topic") == topic)
    ops.commit_offsets(ops.offsets_at(log, time), path, group_id)
    return ops.load_offsets(spark.read.schema(ops.COMMIT_SCHEMA).parquet(path), topic, group_id)


OFFSETS_RESET_TO_TIME_SQL = """
WITH b AS (SELECT "partition", coalesce(min("offset") FILTER ("timestamp" >= TIMESTAMPTZ '2024-03-15 00:00:00+00'),
                                        max("offset") + 1) AS next_offset
           FROM activity_log WHERE topic = 'app_start' GROUP BY "partition"),
s AS (SELECT "partition", arg_max(next_offset, commit_seq) AS next_offset FROM offset_commits
      WHERE topic = 'app_start' AND group_id = 'dau_live' GROUP BY "partition")
SELECT 'app_start' AS topic, 'dau_live' AS group_id, "partition", coalesce(b.next_offset, s.next_offset) AS next_offset
FROM b FULL JOIN s USING ("partition")
"""
