"""The whole daily-active-device job (batch backfills and the stream) and its table sinks.

Jobs that maintain tables write them under a fresh folder of the shared
checkpoint location; the daily table and commit log start as copies of the
given ``daily_activity`` and ``offset_commits`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.functions.events import utc_day_of_timestamp
from devicepulse.operators.offsets import COMMIT_COLUMNS, COMMIT_SCHEMA, load_offsets, offsets_map
from devicepulse.operators.pipeline import DailyJobPaths, file_by_arrival_day, process_batch
from devicepulse.operators.quarantine import read_if_exists
from devicepulse.operators.seen import start_from
from devicepulse.operators.tables import DAILY_COLUMNS, DAILY_SCHEMA, batch_days, read_daily, upsert, write_daily
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import read_log, read_table, run_dir, table_path
from devicepulse.sources.topics import LOG_COLUMNS, LOG_SCHEMA, TopicLog
from devicepulse.streaming import jobs as streams


def new_job_tables(spark: SparkSession, tables: str, job: str) -> DailyJobPaths:
    """Tables for one run: the stored commits and the seen pairs of the stored daily table; new rows get a table of their own."""
    base = run_dir(spark, job)
    paths = DailyJobPaths(daily=f"{base}/daily_activity", rejects=f"{base}/rejects", commits=f"{base}/offset_commits")
    start_from(read_table(spark, tables, "daily_activity"), paths.seen)
    read_table(spark, tables, "offset_commits").select(*COMMIT_COLUMNS).write.parquet(paths.commits)
    return paths


def appended_rows(spark: SparkSession, paths: DailyJobPaths) -> DataFrame:
    """The rows that the run appended."""
    rows = read_if_exists(spark, paths.daily, DAILY_SCHEMA)
    return spark.createDataFrame([], DAILY_SCHEMA) if rows is None else rows.select(*DAILY_COLUMNS)


# --- batch backfills ------------------------------------------------------


def dau_backfill(spark: SparkSession, tables: str, group_id: str = "dau_live") -> DataFrame:
    """Backfill the daily table from the whole archived log in one pass; return the appended rows."""
    paths = new_job_tables(spark, tables, "dau-backfill")
    log = read_log(spark, tables)
    process_batch(log, paths, group_id=group_id)
    return appended_rows(spark, paths)


DAU_BACKFILL_SQL = with_events(
    """
, f AS (SELECT * FROM valid_start
        QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "partition", "offset") = 1)
SELECT mid, uid, ar, ch, vc, dt, "hour", '00' AS mi, ts, dt AS index_dt FROM f
WHERE NOT EXISTS (SELECT 1 FROM daily_activity d WHERE d.dt = f.dt AND d.mid = f.mid)
"""
)

DAU_BACKFILL_BATCHED_SQL = DAU_BACKFILL_SQL


def backfill_by_arrival_day(log: DataFrame, paths: DailyJobPaths, group_id: str = "dau_live") -> None:
    """One run per UTC arrival day, in order; each run reads only that day's rows.

    The log is kept in order of offsets, so any of its files can hold any day. It is first filed by
    arrival day, in one pass; else each run would read all of it. The day list (one value per day) is the
    only thing collected. Each run deduplicates against what earlier runs appended, so late events land in
    a later run but never twice, and the end state equals one pass.
    """
    spark = log.sparkSession
    by_day = run_dir(spark, "log-by-arrival-day")
    app = log.where(F.col("topic") == F.lit("app_start")).select(*LOG_COLUMNS)
    app.withColumn("arrival_dt", utc_day_of_timestamp(F.col("timestamp"))).write.partitionBy("arrival_dt").parquet(by_day)
    filed = spark.read.schema(f"{LOG_SCHEMA}, arrival_dt string").parquet(by_day)
    last_seq = None
    for day in batch_days(filed, "arrival_dt"):
        run = spark.read.schema(LOG_SCHEMA).parquet(f"{by_day}/arrival_dt={day}")
        last_seq = process_batch(run, paths, group_id=group_id, last_seq=last_seq)


def dau_backfill_batched(spark: SparkSession, tables: str, group_id: str = "dau_live") -> DataFrame:
    """Backfill one arrival day at a time; the appended rows equal a single pass."""
    paths = new_job_tables(spark, tables, "dau-backfill-daily")
    backfill_by_arrival_day(read_log(spark, tables), paths, group_id)
    return appended_rows(spark, paths)


def file_by_write_date(
    batches: list[DataFrame], paths: DailyJobPaths, group_id: str = "dau_live", strict: bool = False
) -> None:
    """Run batches of the log, in order of arrival, into a daily table that files records by the day they arrived."""

    def store(decoded: DataFrame, days: list[str]) -> None:
        file_by_arrival_day(decoded, paths, days)

    for batch in batches:
        process_batch(batch, paths, group_id=group_id, strict=strict, store=store)


def dau_filed_by_write_date(
    spark: SparkSession, tables: str, group_id: str = "dau_live", strict: bool = False
) -> DataFrame:
    """Backfill with first events filed under the day they arrived, where a later record of the device replaces it."""
    paths = new_job_tables(spark, tables, "dau-write-date")
    file_by_write_date([read_log(spark, tables)], paths, group_id, strict)
    return appended_rows(spark, paths)


DAU_FILED_BY_WRITE_DATE_SQL = with_events(
    """
, f AS (SELECT *, strftime("timestamp", '%Y-%m-%d') AS index_dt FROM valid_start
        QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "partition", "offset") = 1),
n AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM daily_activity d WHERE d.dt = f.dt AND d.mid = f.mid))
SELECT mid, uid, ar, ch, vc, dt, "hour", '00' AS mi, ts, index_dt FROM n
QUALIFY row_number() OVER (PARTITION BY index_dt, mid
                           ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""
)


# --- streams --------------------------------------------------------------


def resume_positions(spark: SparkSession, log: TopicLog, commits: DataFrame, topic: str, group_id: str) -> dict[int, int]:
    """Start offset per partition: the group's saved offset, else the log end (latest)."""
    return log.resume_offsets(spark, topic, load_offsets(commits, topic, group_id))


def dau_stream_job(
    spark: SparkSession,
    log: TopicLog,
    paths: DailyJobPaths,
    checkpoint: str,
    group_id: str = "dau_live",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fail=None,
) -> None:
    """Stream app_start from the group's saved offsets into the daily table.

    The start positions are taken once, at the first start, and saved beside
    the checkpoint; a restart reuses them and resumes where the checkpoint
    says, so positions the job itself committed later do not move the start.
    """
    saved_starts = f"{checkpoint}_starts"
    stored = read_if_exists(spark, saved_starts, "partition int, start_offset bigint")
    if stored is None:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(paths.commits)
        starts = resume_positions(spark, log, commits, "app_start", group_id)
        rows = [(p, o) for p, o in sorted(starts.items())]
        spark.createDataFrame(rows, "partition int, start_offset bigint").coalesce(1).write.parquet(saved_starts)
    else:
        starts = offsets_map(stored)
    stream = log.read_stream(spark, "app_start", starts, max_files_per_trigger, group_id)
    streams.dau_stream(stream, paths, group_id, checkpoint, trigger, fail)


def dau_stream(spark: SparkSession, tables: str, group_id: str = "dau_live") -> DataFrame:
    """Run the streaming job over the archived log; return the rows it appended."""
    paths = new_job_tables(spark, tables, "dau-stream")
    log = TopicLog("parquet", table_path(tables, "activity_log"))
    dau_stream_job(spark, log, paths, paths.daily.rsplit("/", 1)[0] + "/checkpoint", group_id)
    return appended_rows(spark, paths)


DAU_STREAM_SQL = with_events(
    """
, s AS (SELECT "partition", arg_max(next_offset, commit_seq) AS start_offset FROM offset_commits
        WHERE topic = 'app_start' AND group_id = 'dau_live' GROUP BY "partition"),
r AS (SELECT v.* FROM valid_start v JOIN s ON s."partition" = v."partition" AND v."offset" >= s.start_offset),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "partition", "offset") = 1)
SELECT mid, uid, ar, ch, vc, dt, "hour", '00' AS mi, ts, dt AS index_dt FROM f
WHERE NOT EXISTS (SELECT 1 FROM daily_activity d WHERE d.dt = f.dt AND d.mid = f.mid)
"""
)


def write_then_commit_job(
    spark: SparkSession,
    log: TopicLog,
    base: str,
    group_id: str = "dau_live",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    fail=None,
) -> DataFrame:
    """Stream app_start from earliest: write each batch keyed on its coordinates, then commit.

    Returns, per partition, the distinct offsets written and the latest
    committed next offset.
    """
    stream = log.read_stream(spark, "app_start", "earliest", max_files_per_trigger, group_id)
    sink, commits = f"{base}/sink", f"{base}/offset_commits"
    streams.write_then_commit(stream, sink, commits, group_id, f"{base}/checkpoint", trigger, fail)
    return write_then_commit_result(spark, sink, commits, group_id)


def write_then_commit_result(spark: SparkSession, sink: str, commits: str, group_id: str) -> DataFrame:
    written = spark.read.parquet(sink).groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("rows_written")
    )
    saved = load_offsets(spark.read.schema(COMMIT_SCHEMA).parquet(commits), "app_start", group_id)
    return written.join(saved.select("topic", "partition", "next_offset"), ["topic", "partition"], "left").select(
        "topic", "partition", "rows_written", "next_offset"
    )


def write_then_commit(spark: SparkSession, tables: str) -> DataFrame:
    """Write-then-commit over the archived log, from earliest, as group dau_live."""
    log = TopicLog("parquet", table_path(tables, "activity_log"))
    return write_then_commit_job(spark, log, run_dir(spark, "write-then-commit"))


WRITE_THEN_COMMIT_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS rows_written, max("offset") + 1 AS next_offset
FROM activity_log WHERE topic = 'app_start' GROUP BY topic, "partition"
"""


# --- table sinks ----------------------------------------------------------


def keyed_upsert_job(rows: DataFrame, path: str, batches: list[DataFrame] | None = None) -> DataFrame:
    """Upsert ``rows`` (or the given batches, in order) keyed on (index_dt, mid); read the table back.

    Batches may have any size; as long as they come in ascending event
    time, the table ends with each key's latest row, as one batch of all
    rows gives.
    """
    for batch in batches if batches is not None else [rows]:
        upsert(batch, path, ("index_dt", "mid"), ("ts",))
    return read_daily(rows.sparkSession, path).select(*DAILY_COLUMNS)


def keyed_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the daily rows into an empty table keyed on (index_dt, mid)."""
    rows = read_table(spark, tables, "daily_activity").select(*DAILY_COLUMNS)
    return keyed_upsert_job(rows, run_dir(spark, "keyed-upsert") + "/table")


KEYED_UPSERT_SQL = """
SELECT mid, uid, ar, ch, vc, dt, "hour", mi, ts, index_dt FROM daily_activity
QUALIFY row_number() OVER (PARTITION BY index_dt, mid ORDER BY ts DESC) = 1
"""


def daily_partition_write_job(records: DataFrame, path: str, processing_date: str | None = None) -> DataFrame:
    write_daily(records, path, processing_date)
    return read_daily(records.sparkSession, path).select(*DAILY_COLUMNS)


def daily_partition_write(
    spark: SparkSession, tables: str, mode: str = "event_day", processing_date: str = "2024-03-05"
) -> DataFrame:
    """File the daily records under their event day (or a processing date); read the table back."""
    records = read_table(spark, tables, "daily_activity").select(*[c for c in DAILY_COLUMNS if c != "index_dt"])
    date = processing_date if mode == "processing_date" else None
    return daily_partition_write_job(records, run_dir(spark, "daily-write") + "/table", date)


DAILY_PARTITION_WRITE_SQL = """
SELECT mid, uid, ar, ch, vc, dt, "hour", mi, ts, dt AS index_dt FROM daily_activity
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts DESC) = 1
"""
