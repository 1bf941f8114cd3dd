"""Daily-active-device metrics: counts by day, hour and dimension, trends, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from devicepulse.functions.events import utc_day_of_timestamp, valid_events
from devicepulse.operators.dedup import ARRIVAL_ORDER, first_per_key
from devicepulse.operators.metrics import (
    as_date,
    daily_counts,
    distinct_by_dimension,
    rolling_distinct,
)
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import materialize, read_log, read_table


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_log(spark, tables)


def _start_events(spark: SparkSession, tables: str) -> DataFrame:
    return valid_events(_log(spark, tables))


# --- daily counts ---------------------------------------------------------


def dau_daily_counts_job(events: DataFrame) -> DataFrame:
    return daily_counts(events.select("dt", "mid"))


def dau_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active devices per event day."""
    return dau_daily_counts_job(_start_events(spark, tables))


DAU_DAILY_COUNTS_SQL = with_events("SELECT dt, count(DISTINCT mid) AS dau FROM valid_start GROUP BY dt")


def dau_by_hour_job(events: DataFrame) -> DataFrame:
    first = first_per_key(events, ["dt", "mid"], ARRIVAL_ORDER, ["hour"])
    return first.groupBy("dt", "hour").agg(F.count("*").alias("devices"))


def dau_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """New active devices per hour: devices whose first-arriving event of the day is in it."""
    return dau_by_hour_job(_start_events(spark, tables))


DAU_BY_HOUR_SQL = with_events(
    """
, f AS (SELECT * FROM valid_start
        QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "partition", "offset") = 1)
SELECT dt, "hour", count(*) AS devices FROM f GROUP BY dt, "hour"
"""
)


def dau_hourly_cumulative_job(events: DataFrame, who: str = "mid", name: str = "devices") -> DataFrame:
    """Running count of distinct ``who`` for each of a day's 24 hours; events with a null there only name the day."""
    first_hour = events.groupBy("dt", who).agg(F.min("hour").alias("hour"))
    per_hour = first_hour.groupBy("dt", "hour").agg(F.count(who).alias("n"))
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    grid = per_hour.select("dt").distinct().select("dt", F.explode(hours).alias("hour"))
    filled = grid.join(per_hour, ["dt", "hour"], "left")
    running = Window.partitionBy("dt").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "dt", "hour", F.sum(F.coalesce("n", F.lit(0))).over(running).cast("bigint").alias(name)
    )


def dau_hourly_cumulative(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of a day's active devices by event hour (24 rows per day)."""
    return dau_hourly_cumulative_job(_start_events(spark, tables))


DAU_HOURLY_CUMULATIVE_SQL = with_events(
    """
, fh AS (SELECT dt, mid, min("hour") AS h FROM valid_start GROUP BY dt, mid),
hours AS (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS "hour" FROM range(24)),
days AS (SELECT DISTINCT dt FROM fh)
SELECT d.dt, h."hour", (SELECT count(*) FROM fh WHERE fh.dt = d.dt AND fh.h <= h."hour") AS devices
FROM days d, hours h
"""
)


def dau_by_hour_cumulative_users(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of a day's logged-in users by event hour (24 rows per day); an empty uid is no user."""
    events = _start_events(spark, tables).withColumn("uid", F.nullif("uid", F.lit("")))
    return dau_hourly_cumulative_job(events, "uid", "users")


DAU_BY_HOUR_CUMULATIVE_USERS_SQL = with_events(
    """
, fh AS (SELECT dt, uid, min("hour") AS h FROM valid_start WHERE uid <> '' GROUP BY dt, uid),
hours AS (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS "hour" FROM range(24)),
days AS (SELECT DISTINCT dt FROM valid_start)
SELECT d.dt, h."hour", (SELECT count(*) FROM fh WHERE fh.dt = d.dt AND fh.h <= h."hour") AS users
FROM days d, hours h
"""
)


def dau_restatements_job(events: DataFrame) -> DataFrame:
    known = events.groupBy("dt", "mid").agg(F.min("timestamp").alias("at"))
    added = known.groupBy("dt", utc_day_of_timestamp(F.col("at")).alias("arrival_dt")).agg(F.count("*").alias("added"))
    # One row for each arrival day of an event day.
    so_far = Window.partitionBy("dt").orderBy("arrival_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.withColumn("dau", F.sum("added").over(so_far))


def dau_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """How each day's active devices grow as late events arrive: devices added per arrival day, and the count so far."""
    return dau_restatements_job(_start_events(spark, tables))


DAU_RESTATEMENTS_SQL = with_events(
    """
, k AS (SELECT dt, mid, strftime(min("timestamp"), '%Y-%m-%d') AS arrival_dt FROM valid_start GROUP BY dt, mid),
a AS (SELECT dt, arrival_dt, count(*) AS added FROM k GROUP BY dt, arrival_dt)
SELECT dt, arrival_dt, added, CAST(sum(added) OVER (PARTITION BY dt ORDER BY arrival_dt) AS BIGINT) AS dau FROM a
"""
)


def _by_dimension(spark: SparkSession, tables: str, dim: str) -> DataFrame:
    return distinct_by_dimension(_start_events(spark, tables), dim)


def dau_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active devices per day and channel."""
    return _by_dimension(spark, tables, "ch")


def dau_by_version(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active devices per day and app version."""
    return _by_dimension(spark, tables, "vc")


DAU_BY_CHANNEL_SQL = with_events("SELECT dt, ch, count(DISTINCT mid) AS dau FROM valid_start GROUP BY dt, ch")
DAU_BY_VERSION_SQL = with_events("SELECT dt, vc, count(DISTINCT mid) AS dau FROM valid_start GROUP BY dt, vc")


def dau_by_area_job(events: DataFrame, areas: DataFrame) -> DataFrame:
    counts = distinct_by_dimension(events, "ar")
    # The area dimension has one row per area code; the join is left, so
    # unknown codes keep their counts with null names.
    dim = areas.select(F.col("area_code").alias("ar"), "area_name", "region_name")
    return counts.join(dim, "ar", "left").select("dt", "ar", "area_name", "region_name", "dau")


def dau_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active devices per day and area, named from the area dimension."""
    return dau_by_area_job(_start_events(spark, tables), read_table(spark, tables, "areas"))


DAU_BY_AREA_SQL = with_events(
    """
, c AS (SELECT dt, ar, count(DISTINCT mid) AS dau FROM valid_start GROUP BY dt, ar)
SELECT c.dt, c.ar, a.area_name, a.region_name, c.dau FROM c LEFT JOIN areas a ON a.area_code = c.ar
"""
)


def dau_cube_job(events: DataFrame) -> DataFrame:
    # Collapse events to distinct (dt, ar, ch, vc, mid) first, so the eightfold
    # expansion of the grouping sets runs on device-days, not on events.
    tuples = events.select("dt", "ar", "ch", "vc", "mid").distinct()
    sets = [
        [F.col("dt")] + [F.col(c) for c in combo]
        for combo in (
            ("ar", "ch", "vc"), ("ar", "ch"), ("ar", "vc"), ("ar",),
            ("ch", "vc"), ("ch",), ("vc",), (),
        )
    ]
    cube = tuples.groupingSets(sets, "dt", "ar", "ch", "vc").agg(
        (F.grouping("ar") * 4 + F.grouping("ch") * 2 + F.grouping("vc")).cast("int").alias("rollup"),
        F.count_distinct("mid").alias("dau"),
    )
    return cube.select("dt", "ar", "ch", "vc", "rollup", "dau")


def dau_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct devices per day over every subset of (area, channel, version), with a rollup mask."""
    return dau_cube_job(_start_events(spark, tables))


DAU_CUBE_SQL = with_events(
    """
SELECT dt, ar, ch, vc, CAST(grouping(ar, ch, vc) AS INTEGER) AS rollup, count(DISTINCT mid) AS dau
FROM valid_start GROUP BY GROUPING SETS ((dt, ar, ch, vc), (dt, ar, ch), (dt, ar, vc), (dt, ar),
                                          (dt, ch, vc), (dt, ch), (dt, vc), (dt))
"""
)


def dau_day_over_day_job(events: DataFrame) -> DataFrame:
    # One row per day, read three times: built once.
    daily = materialize(daily_counts(events.select("dt", "mid")).withColumn("d", as_date(F.col("dt"))))
    prev = daily.select(F.date_add("d", 1).alias("d"), F.col("dau").alias("prev_dau"))
    week = daily.select(F.date_add("d", 7).alias("d"), F.col("dau").alias("week_dau"))
    out = daily.join(prev, "d", "left").join(week, "d", "left")
    return out.select(
        "dt", "dau", "prev_dau", "week_dau", (F.col("dau") - F.col("prev_dau")).alias("dod_change")
    )


def dau_day_over_day(spark: SparkSession, tables: str) -> DataFrame:
    """Daily active devices with change against the day before and a week before."""
    return dau_day_over_day_job(_start_events(spark, tables))


DAU_DAY_OVER_DAY_SQL = with_events(
    """
, d AS (SELECT dt, CAST(dt AS DATE) AS day, count(DISTINCT mid) AS dau FROM valid_start GROUP BY dt)
SELECT d.dt, d.dau, p.dau AS prev_dau, w.dau AS week_dau, d.dau - p.dau AS dod_change
FROM d LEFT JOIN d p ON p.day = d.day - INTERVAL 1 DAY LEFT JOIN d w ON w.day = d.day - INTERVAL 7 DAY
"""
)


def rolling_active_devices_job(events: DataFrame) -> DataFrame:
    roll = rolling_distinct(events.select("dt", "mid"), {"dau": 1, "wau": 7, "mau": 30})
    return roll.select(
        "dt",
        "dau",
        "wau",
        "mau",
        F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")).cast("double").alias("stickiness"),
    )


def rolling_active_devices(spark: SparkSession, tables: str) -> DataFrame:
    """DAU, 7-day and 30-day distinct devices for every day of the span, with stickiness."""
    return rolling_active_devices_job(_start_events(spark, tables))


ROLLING_ACTIVE_DEVICES_SQL = with_events(
    """
, p AS (SELECT DISTINCT CAST(dt AS DATE) AS day, mid FROM valid_start),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p),
r AS (
  SELECT c.day,
         count(DISTINCT CASE WHEN p.day = c.day THEN p.mid END) AS dau,
         count(DISTINCT CASE WHEN p.day > c.day - 7 THEN p.mid END) AS wau,
         count(DISTINCT p.mid) AS mau
  FROM cal c LEFT JOIN p ON p.day <= c.day AND p.day > c.day - 30
  GROUP BY c.day)
SELECT strftime(day, '%Y-%m-%d') AS dt, dau, wau, mau,
       CASE WHEN mau > 0 THEN dau / mau END AS stickiness
FROM r
"""
)


# --- devices over time ----------------------------------------------------


def _all_pairs(events: DataFrame, seen: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct (dt, mid) of the log and both state tables, materialized once for reuse."""
    return materialize(
        events.select("dt", "mid")
        .unionByName(seen.select("dt", "mid"))
        .unionByName(daily.select("dt", "mid"))
        .distinct()
    )


def new_devices_daily_job(events: DataFrame, seen: DataFrame, daily: DataFrame) -> DataFrame:
    pairs = _all_pairs(events, seen, daily)
    first = pairs.groupBy("mid").agg(F.min("dt").alias("dt"))
    new = first.groupBy("dt").agg(F.count("*").alias("new_devices"))
    active = pairs.groupBy("dt").agg(F.count("*").alias("active"))
    return active.join(new, "dt", "left").select(
        "dt", "active", F.coalesce("new_devices", F.lit(0)).cast("bigint").alias("new_devices")
    )


def new_devices_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Active and first-ever-seen devices per day, with earlier state tables as history."""
    return new_devices_daily_job(
        _start_events(spark, tables),
        read_table(spark, tables, "seen_devices"),
        read_table(spark, tables, "daily_activity"),
    )


ALL_PAIRS_CTE = """
, pairs AS (SELECT dt, mid FROM valid_start UNION SELECT dt, mid FROM seen_devices
            UNION SELECT dt, mid FROM daily_activity),
firsts AS (SELECT mid, min(dt) AS first_dt FROM pairs GROUP BY mid)
"""

NEW_DEVICES_DAILY_SQL = with_events(
    ALL_PAIRS_CTE
    + """
SELECT p.dt, count(*) AS active, count(*) FILTER (WHERE f.first_dt = p.dt) AS new_devices
FROM pairs p JOIN firsts f USING (mid) GROUP BY p.dt
"""
)


def device_retention_job(events: DataFrame, seen: DataFrame, daily: DataFrame) -> DataFrame:
    pairs = _all_pairs(events, seen, daily).withColumn("d", as_date(F.col("dt")))
    first = pairs.groupBy("mid").agg(F.min("dt").alias("first_dt")).withColumn(
        "first_d", as_date(F.col("first_dt"))
    )
    later = pairs.select("mid", F.col("d").alias("later_d"))
    back = (
        first.join(later, "mid")
        .where(F.col("later_d").isin(F.date_add("first_d", 1), F.date_add("first_d", 7)))
        .select(
            "mid",
            (F.col("later_d") == F.date_add("first_d", 1)).alias("d1"),
            (F.col("later_d") == F.date_add("first_d", 7)).alias("d7"),
        )
        .groupBy("mid")
        .agg(F.max("d1").alias("d1"), F.max("d7").alias("d7"))
    )
    cohort = first.join(back, "mid", "left").groupBy(F.col("first_dt").alias("dt")).agg(
        F.count("*").alias("new_devices"),
        F.count(F.when(F.col("d1"), 1)).alias("retained_d1"),
        F.count(F.when(F.col("d7"), 1)).alias("retained_d7"),
    )
    return cohort.select(
        "dt",
        "new_devices",
        "retained_d1",
        "retained_d7",
        (F.col("retained_d1") / F.col("new_devices")).alias("rate_d1"),
        (F.col("retained_d7") / F.col("new_devices")).alias("rate_d7"),
    )


def device_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Cohort retention of devices new on each day, 1 and 7 days later."""
    return device_retention_job(
        _start_events(spark, tables),
        read_table(spark, tables, "seen_devices"),
        read_table(spark, tables, "daily_activity"),
    )


DEVICE_RETENTION_SQL = with_events(
    ALL_PAIRS_CTE
    + """
, c AS (
  SELECT f.first_dt AS dt, f.mid,
         EXISTS (SELECT 1 FROM pairs p WHERE p.mid = f.mid
                 AND TRY_CAST(p.dt AS DATE) = TRY_CAST(f.first_dt AS DATE) + 1) AS d1,
         EXISTS (SELECT 1 FROM pairs p WHERE p.mid = f.mid
                 AND TRY_CAST(p.dt AS DATE) = TRY_CAST(f.first_dt AS DATE) + 7) AS d7
  FROM firsts f)
SELECT dt, count(*) AS new_devices, count(*) FILTER (WHERE d1) AS retained_d1,
       count(*) FILTER (WHERE d7) AS retained_d7,
       count(*) FILTER (WHERE d1) / count(*) AS rate_d1, count(*) FILTER (WHERE d7) / count(*) AS rate_d7
FROM c GROUP BY dt
"""
)


def _distinct_messages(events: DataFrame, columns: list[str], key=("partition", "offset")) -> DataFrame:
    """One row per stored message: copies share every value, so any copy is the message."""
    return events.select(*key, *columns).distinct()


def device_activity_summary_job(events: DataFrame) -> DataFrame:
    msgs = _distinct_messages(events, ["mid", "dt", "uid"])
    users = F.when(F.col("uid") != F.lit(""), F.col("uid"))
    return msgs.groupBy("mid").agg(
        F.count("*").alias("events"),
        F.count_distinct("dt").alias("active_days"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct(users).alias("users"),
    )


def device_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per device: events, active days, first and last day, distinct users."""
    return device_activity_summary_job(_start_events(spark, tables))


DEVICE_ACTIVITY_SUMMARY_SQL = with_events(
    """
, m AS (SELECT DISTINCT "partition", "offset", mid, dt, uid FROM valid_start)
SELECT mid, count(*) AS events, count(DISTINCT dt) AS active_days, min(dt) AS first_dt, max(dt) AS last_dt,
       count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS users
FROM m GROUP BY mid
"""
)


def multi_device_users_job(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))
    per = ev.groupBy("dt", "uid").agg(F.count_distinct("mid").alias("devices"))
    return per.where(F.col("devices") >= 2)


def multi_device_users(spark: SparkSession, tables: str) -> DataFrame:
    """Users active on two or more devices on the same day."""
    return multi_device_users_job(_start_events(spark, tables))


MULTI_DEVICE_USERS_SQL = with_events(
    """
SELECT dt, uid, count(DISTINCT mid) AS devices FROM valid_start
WHERE uid IS NOT NULL AND uid <> '' GROUP BY dt, uid HAVING count(DISTINCT mid) >= 2
"""
)


def device_uid_changes_job(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))
    # Distinct (dt, mid, uid) first: a busy device contributes one row per
    # user rather than one per event to the list it is grouped into.
    users = ev.select("dt", "mid", "uid").distinct()
    per = users.groupBy("dt", "mid").agg(
        F.count("*").alias("users"), F.array_sort(F.collect_list("uid")).alias("uid_list")
    )
    return per.where(F.col("users") >= 2)


def device_uid_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Devices used under two or more user ids on one day, with the sorted ids."""
    return device_uid_changes_job(_start_events(spark, tables))


DEVICE_UID_CHANGES_SQL = with_events(
    """
SELECT dt, mid, count(DISTINCT uid) AS users, list_sort(list(DISTINCT uid)) AS uid_list FROM valid_start
WHERE uid IS NOT NULL AND uid <> '' GROUP BY dt, mid HAVING count(DISTINCT uid) >= 2
"""
)


def top_devices_daily_job(log: DataFrame, k: int = 10) -> DataFrame:
    ev = valid_events(log, topic=None)
    msgs = _distinct_messages(ev, ["mid", "dt"], key=("topic", "partition", "offset"))
    counts = msgs.groupBy("dt", "mid").agg(F.count("*").alias("events"))
    # row_number <= k lets Spark keep only the top k per day in each map task
    # before the rows are shuffled by day.
    w = Window.partitionBy("dt").orderBy(F.col("events").desc(), F.col("mid").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("dt", F.col("rank").cast("int"), "mid", "events")


def top_devices_daily(spark: SparkSession, tables: str) -> DataFrame:
    """The ten devices with the most usable events on each day."""
    return top_devices_daily_job(_log(spark, tables))


TOP_DEVICES_DAILY_SQL = with_events(
    """
, m AS (SELECT DISTINCT topic, "partition", "offset", mid, dt FROM valid_all),
c AS (SELECT dt, mid, count(*) AS events FROM m GROUP BY dt, mid),
r AS (SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY events DESC, mid ASC) AS INTEGER) AS rank,
             mid, events FROM c)
SELECT dt, rank, mid, events FROM r WHERE rank <= 10
"""
)

