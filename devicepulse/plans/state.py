"""Jobs over the stored state: the per-day seen set and the daily output table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.functions.events import valid_events
from devicepulse.operators.pipeline import first_events
from devicepulse.operators.tables import DAILY_COLUMNS, keep_earliest, read_daily, replace_event_days
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import materialize, read_log, read_table, run_dir


def seen_state_rebuild_job(daily: DataFrame) -> DataFrame:
    pairs = daily.groupBy("dt", "mid").agg(F.min("ts").alias("ts"))
    return pairs.select("dt", "mid", F.timestamp_millis("ts").alias("seen_at"))


def seen_state_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """The per-day seen set rebuilt from the daily output table."""
    return seen_state_rebuild_job(read_table(spark, tables, "daily_activity"))


SEEN_STATE_REBUILD_SQL = """
SELECT dt, mid, make_timestamp(min(ts) * 1000) AS seen_at FROM daily_activity GROUP BY dt, mid
"""


def seen_state_compact_job(seen: DataFrame) -> DataFrame:
    return seen.groupBy("dt", "mid").agg(F.min("seen_at").alias("seen_at"))


def seen_state_compact(spark: SparkSession, tables: str) -> DataFrame:
    """The seen set compacted to one row per day and device with its first insert time."""
    return seen_state_compact_job(read_table(spark, tables, "seen_devices"))


SEEN_STATE_COMPACT_SQL = "SELECT dt, mid, min(seen_at) AS seen_at FROM seen_devices GROUP BY dt, mid"

DEFAULT_AS_OF = _dt.datetime(2024, 3, 3, 12, 0, 0, tzinfo=_dt.timezone.utc)


def seen_state_expiry_job(
    seen: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, ttl: _dt.timedelta = _dt.timedelta(hours=24)
) -> DataFrame:
    """Pairs of the days whose first insert plus ``ttl`` is later than ``as_of``.

    A day expires as a whole: its first insert decides, later inserts do
    not extend it.
    """
    as_of_us = int(as_of.timestamp() * 1_000_000)
    ttl_us = int(ttl.total_seconds() * 1_000_000)
    first_insert = seen.groupBy("dt").agg(F.min(F.unix_micros("seen_at")).alias("first_us"))
    live = first_insert.where(F.col("first_us") + F.lit(ttl_us) > F.lit(as_of_us)).select("dt")
    # One row per day: the live-day list is as long as the retention span.
    return seen.join(live, "dt", "left_semi").select("dt", "mid").distinct()


def seen_state_expiry(spark: SparkSession, tables: str) -> DataFrame:
    """Seen pairs of the days still live at the default as-of time (24-hour lifetime)."""
    return seen_state_expiry_job(read_table(spark, tables, "seen_devices"))


SEEN_STATE_EXPIRY_SQL = """
WITH f AS (SELECT dt, min(seen_at) AS first_at FROM seen_devices GROUP BY dt)
SELECT DISTINCT s.dt, s.mid FROM seen_devices s JOIN f USING (dt)
WHERE f.first_at + INTERVAL 24 HOUR > TIMESTAMPTZ '2024-03-03 12:00:00+00'
"""


def daily_table_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Repair a copy of the daily table: one row per (index_dt, mid), the earliest event; return the table."""
    path = run_dir(spark, "daily-dedup") + "/daily_activity"
    read_table(spark, tables, "daily_activity").select(*DAILY_COLUMNS).write.partitionBy("index_dt").parquet(path)
    keep_earliest(spark, path)
    return read_daily(spark, path).select(*DAILY_COLUMNS)


def daily_table_rebuild(
    spark: SparkSession, tables: str, first_dt: str = "2024-03-01", last_dt: str = "2024-03-04"
) -> DataFrame:
    """Rebuild some event days of a copy of the daily table from the log; return the whole table."""
    path = run_dir(spark, "daily-rebuild") + "/daily_activity"
    read_table(spark, tables, "daily_activity").select(*DAILY_COLUMNS).write.partitionBy("index_dt").parquet(path)
    firsts = first_events(read_log(spark, tables)).where(F.col("dt").between(first_dt, last_dt))
    replace_event_days(firsts, path, first_dt, last_dt)
    return read_daily(spark, path).select(*DAILY_COLUMNS)


DAILY_TABLE_REBUILD_SQL = with_events(
    """
, f AS (SELECT * FROM valid_start WHERE dt BETWEEN '2024-03-01' AND '2024-03-04'
        QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "partition", "offset") = 1)
SELECT mid, uid, ar, ch, vc, dt, "hour", '00' AS mi, ts, dt AS index_dt FROM f
UNION ALL
SELECT mid, uid, ar, ch, vc, dt, "hour", mi, ts, index_dt FROM daily_activity
WHERE dt NOT BETWEEN '2024-03-01' AND '2024-03-04'
"""
)


def daily_table_reconcile_job(log_events: DataFrame, daily: DataFrame) -> DataFrame:
    # Both pair sets are read twice (for the shared days and the comparison).
    log_pairs = materialize(log_events.select("dt", "mid").distinct())
    table_pairs = materialize(daily.select("dt", "mid").distinct())
    both_days = log_pairs.select("dt").distinct().join(table_pairs.select("dt").distinct(), "dt")
    lp = log_pairs.join(both_days, "dt", "left_semi").withColumn("in_log", F.lit(True))
    tp = table_pairs.join(both_days, "dt", "left_semi").withColumn("in_table", F.lit(True))
    full = lp.join(tp, ["dt", "mid"], "full_outer")
    return full.where(F.col("in_log").isNull() | F.col("in_table").isNull()).select(
        "dt", "mid", F.when(F.col("in_table").isNull(), F.lit("missing")).otherwise(F.lit("extra")).alias("status")
    )


def daily_table_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Device-days the daily table misses or holds without a usable event, on shared days."""
    return daily_table_reconcile_job(
        valid_events(read_log(spark, tables)), read_table(spark, tables, "daily_activity")
    )


DAILY_TABLE_RECONCILE_SQL = with_events(
    """
, lp AS (SELECT DISTINCT dt, mid FROM valid_start),
tp AS (SELECT DISTINCT dt, mid FROM daily_activity),
d AS (SELECT dt FROM lp INTERSECT SELECT dt FROM tp)
SELECT dt, mid, 'missing' AS status FROM (SELECT * FROM lp EXCEPT SELECT * FROM tp) WHERE dt IN (SELECT dt FROM d)
UNION ALL
SELECT dt, mid, 'extra' FROM (SELECT * FROM tp EXCEPT SELECT * FROM lp) WHERE dt IN (SELECT dt FROM d)
"""
)
