"""Jobs that decode the topic log and keep first events per device and day.

Each ``*_job`` function takes DataFrames and returns a DataFrame; each
``<name>(spark, tables_dir)`` function reads the Parquet tables of a folder
and runs the job over them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.functions.events import (
    NO_MID,
    activity_record_columns,
    decode_log,
    event_date,
    event_hour,
    valid_events,
)
from devicepulse.functions.jsonrows import set_top_level_fields
from devicepulse.operators.dedup import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    active_set,
    drop_seen,
    first_per_key,
)
from devicepulse.operators.quarantine import append_rejects
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import materialize, read_log, read_table, run_dir

FIRST_SEEN_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hour", "ts", "partition", "offset"]


# --- decoding -------------------------------------------------------------


def json_decode_job(log: DataFrame) -> DataFrame:
    """Typed event fields and reject reason for every log row, copies included."""
    return decode_log(log, keep=("topic", "partition", "offset")).select(
        "topic", "partition", "offset", "mid", "uid", "ar", "ch", "vc", "ts", "reject_reason"
    )


def json_decode(spark: SparkSession, tables: str, quarantine_path: str | None = None) -> DataFrame:
    """Decode every message; rejected ones are also written to a quarantine table.

    The log is parsed once: the decoded rows (raw key and value kept only for
    rejects) are checkpointed, and both the quarantine and the result read
    the checkpoint.
    """
    log = read_log(spark, tables)
    path = quarantine_path or run_dir(spark, "quarantine") + "/rejects"
    decoded = decode_log(log, keep=("topic", "partition", "offset", "timestamp", "key", "value"))
    rejected = F.col("reject_reason").isNotNull()
    narrow = materialize(
        decoded.withColumns({"key": F.when(rejected, F.col("key")), "value": F.when(rejected, F.col("value"))})
    )
    append_rejects(narrow.where(rejected), path)
    return narrow.select("topic", "partition", "offset", "mid", "uid", "ar", "ch", "vc", "ts", "reject_reason")


JSON_DECODE_SQL = with_events(
    """
SELECT topic, "partition", "offset",
       CASE WHEN reject_reason IS DISTINCT FROM 'bad_json' THEN mid END AS mid,
       CASE WHEN reject_reason IS DISTINCT FROM 'bad_json' THEN uid END AS uid,
       CASE WHEN reject_reason IS DISTINCT FROM 'bad_json' THEN ar END AS ar,
       CASE WHEN reject_reason IS DISTINCT FROM 'bad_json' THEN ch END AS ch,
       CASE WHEN reject_reason IS DISTINCT FROM 'bad_json' THEN vc END AS vc,
       ts, reject_reason
FROM decoded_log
"""
)


def _timed_rows(log: DataFrame) -> DataFrame:
    """Rows whose value is a JSON object with a valid ts (mid not required)."""
    d = decode_log(log, keep=("topic", "partition", "offset", "value"))
    return d.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == F.lit(NO_MID)))


def event_time_columns_job(log: DataFrame, tz: str = "UTC") -> DataFrame:
    rows = _timed_rows(log)
    return rows.select(
        "topic",
        "partition",
        "offset",
        "ts",
        event_date(F.col("ts"), tz).alias("dt"),
        event_hour(F.col("ts"), tz).alias("hour"),
    )


def event_time_columns(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Event day and hour of every timed message, in zone ``tz``."""
    return event_time_columns_job(read_log(spark, tables), tz)


EVENT_TIME_COLUMNS_SQL = with_events(
    """
SELECT topic, "partition", "offset", ts,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
       strftime(make_timestamp(ts * 1000), '%H') AS "hour"
FROM decoded_log
WHERE reject_reason IS NULL OR reject_reason = 'no_mid'
"""
)


def json_enrich_job(log: DataFrame, tz: str = "UTC") -> DataFrame:
    rows = _timed_rows(log)
    out = set_top_level_fields(
        F.col("value"),
        {"dt": event_date(F.col("ts"), tz), "hour": event_hour(F.col("ts"), tz)},
    )
    return rows.select("topic", "partition", "offset", out.alias("value_out"))


def json_enrich(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Each timed event's JSON with top-level dt and hour set, all else intact."""
    return json_enrich_job(read_log(spark, tables), tz)


def activity_record_job(log: DataFrame, tz: str = "UTC") -> DataFrame:
    ev = valid_events(log, topic=None, tz=tz, keep=("topic", "partition", "offset"))
    return ev.select("topic", "partition", "offset", *activity_record_columns())


def activity_record(spark: SparkSession, tables: str) -> DataFrame:
    """The nine-field activity record of every usable event, both topics."""
    return activity_record_job(read_log(spark, tables))


ACTIVITY_RECORD_SQL = with_events(
    """
SELECT topic, "partition", "offset", mid, uid, ar, ch, vc, dt, "hour", '00' AS mi, ts
FROM valid_all
"""
)


# --- first events per device and day --------------------------------------


def first_seen_daily_job(log: DataFrame, tz: str = "UTC") -> DataFrame:
    ev = valid_events(log, tz=tz)
    first = first_per_key(
        ev, ["dt", "mid"], ARRIVAL_ORDER, ["uid", "ar", "ch", "vc", "hour", "ts", "partition", "offset"]
    )
    return first.select(*FIRST_SEEN_COLUMNS)


def first_seen_daily(spark: SparkSession, tables: str) -> DataFrame:
    """The first-arriving app_start event of each device and event day."""
    return first_seen_daily_job(read_log(spark, tables))


FIRST_ARRIVAL_CTE = """
, first_arrival AS (
  SELECT * FROM valid_start
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY "timestamp", "partition", "offset") = 1
)
"""

FIRST_SEEN_DAILY_SQL = with_events(
    FIRST_ARRIVAL_CTE
    + """
SELECT mid, uid, ar, ch, vc, dt, "hour", ts, "partition", "offset" FROM first_arrival
"""
)


def first_seen_incremental_job(log: DataFrame, seen: DataFrame, tz: str = "UTC") -> DataFrame:
    ev = valid_events(log, tz=tz)
    first = first_per_key(
        ev, ["dt", "mid"], ARRIVAL_ORDER, ["uid", "ar", "ch", "vc", "hour", "ts", "partition", "offset"]
    )
    # One row for each pair, stored because their keys are measured before they are looked up.
    return drop_seen(materialize(first), seen, ["dt", "mid"]).select(*FIRST_SEEN_COLUMNS)


def first_seen_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """First-arriving events of device-days that the stored seen set does not hold."""
    return first_seen_incremental_job(
        read_log(spark, tables), read_table(spark, tables, "seen_devices")
    )


FIRST_SEEN_INCREMENTAL_SQL = with_events(
    FIRST_ARRIVAL_CTE
    + """
SELECT mid, uid, ar, ch, vc, dt, "hour", ts, "partition", "offset" FROM first_arrival f
WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.dt = f.dt AND s.mid = f.mid)
"""
)


def daily_active_set_job(log: DataFrame, stored: DataFrame, tz: str = "UTC") -> DataFrame:
    return active_set(valid_events(log, tz=tz), stored, ["dt", "mid"])


def daily_active_set(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (day, device) pairs of the log merged with the stored seen set."""
    return daily_active_set_job(
        read_log(spark, tables), read_table(spark, tables, "seen_devices")
    )


DAILY_ACTIVE_SET_SQL = with_events(
    """
SELECT dt, mid FROM valid_start
UNION
SELECT dt, mid FROM seen_devices
"""
)


def first_seen_event_order_job(log: DataFrame, tz: str = "UTC") -> DataFrame:
    ev = valid_events(log, tz=tz)
    first = first_per_key(ev, ["dt", "mid"], EVENT_TIME_ORDER, ["uid", "ar", "ch", "vc", "hour", "ts"])
    return first.select(*activity_record_columns())


def first_seen_event_order(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill variant: each device's earliest event per day by event time."""
    return first_seen_event_order_job(read_log(spark, tables))


FIRST_SEEN_EVENT_ORDER_SQL = with_events(
    """
SELECT mid, uid, ar, ch, vc, dt, "hour", '00' AS mi, ts FROM valid_start
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, "partition", "offset") = 1
"""
)


def dau_by_user_job(log: DataFrame, tz: str = "UTC") -> DataFrame:
    ev = valid_events(log, tz=tz).where(F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))
    return first_per_key(ev, ["dt", "uid"], ARRIVAL_ORDER, ["mid", "hour", "ts"]).select(
        "dt", "uid", "mid", "hour", "ts"
    )


def dau_by_user(spark: SparkSession, tables: str) -> DataFrame:
    """Daily active users: the first-arriving event of each user id per day."""
    return dau_by_user_job(read_log(spark, tables))


DAU_BY_USER_SQL = with_events(
    """
SELECT dt, uid, mid, "hour", ts FROM valid_start
WHERE uid IS NOT NULL AND uid <> ''
QUALIFY row_number() OVER (PARTITION BY dt, uid ORDER BY "timestamp", "partition", "offset") = 1
"""
)
