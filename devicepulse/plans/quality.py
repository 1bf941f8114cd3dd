"""Quality jobs: rejects, volume, schema drift, arrival lag and late events of the feed, and errors of the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from devicepulse.functions.events import (
    JSON_OPTIONS,
    MS_PER_DAY,
    decode_log,
    parse_object,
    valid_events,
)
from devicepulse.functions.jsonrows import object_fields
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import read_log


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_log(spark, tables)


def reject_summary_job(log: DataFrame) -> DataFrame:
    d = decode_log(log, keep=("topic", "timestamp")).select(
        "topic", _arrival_day().alias("arrival_dt"), "reject_reason"
    )
    per = d.groupBy("topic", "arrival_dt", "reject_reason").agg(F.count("*").alias("n"))
    # The per-day totals are sums over the few reason rows of each day.
    w = Window.partitionBy("topic", "arrival_dt")
    out = per.withColumn("total", F.sum("n").over(w)).where(F.col("reject_reason").isNotNull())
    return out.select("topic", "arrival_dt", "reject_reason", F.col("n").alias("rejected"), "total")


def _arrival_day():
    # UTC day of the arrival timestamp, independent of the session zone.
    ms = F.unix_millis(F.col("timestamp"))
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int")).cast("string")


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected messages per topic, arrival day and reason, with the day's total."""
    return reject_summary_job(_log(spark, tables))


REJECT_SUMMARY_SQL = with_events(
    """
, d AS (SELECT topic, strftime("timestamp", '%Y-%m-%d') AS arrival_dt, reject_reason FROM decoded_log),
t AS (SELECT topic, arrival_dt, count(*) AS total FROM d GROUP BY ALL)
SELECT d.topic, d.arrival_dt, d.reject_reason, count(*) AS rejected, any_value(t.total) AS total
FROM d JOIN t USING (topic, arrival_dt) WHERE d.reject_reason IS NOT NULL GROUP BY d.topic, d.arrival_dt, d.reject_reason
"""
)


def event_volume_hourly_job(log: DataFrame) -> DataFrame:
    ms = F.unix_millis(F.col("timestamp"))
    hour = F.lpad(F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(3600000)).cast("string"), 2, "0")
    rows = log.select(
        "topic",
        F.concat(_arrival_day(), F.lit(" "), hour).alias("arrival_hour"),
        "partition",
        "offset",
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"),
    )
    # Count distinct messages on distinct (partition, offset) rows; copies are
    # collapsed by a partial aggregate before the shuffle.
    per_msg = rows.groupBy("topic", "arrival_hour", "partition", "offset").agg(
        F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
    )
    return per_msg.groupBy("topic", "arrival_hour").agg(
        F.sum("copies").alias("messages"),
        F.count("*").alias("distinct_messages"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def event_volume_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, distinct messages and bytes per topic and arrival hour."""
    return event_volume_hourly_job(_log(spark, tables))


EVENT_VOLUME_HOURLY_SQL = """
SELECT topic, strftime("timestamp", '%Y-%m-%d %H') AS arrival_hour, count(*) AS messages,
       count(DISTINCT ("partition", "offset")) AS distinct_messages,
       CAST(sum(coalesce(octet_length(encode(value)), 0)) AS BIGINT) AS bytes
FROM activity_log GROUP BY ALL
"""


def json_field_profile_job(log: DataFrame) -> DataFrame:
    # Read as a map of texts, a JSON null is null and any other value is not.
    value, as_map = F.col("value"), "map<string,string>"
    top = parse_object(value, as_map)
    # Null where ``common`` is not an object.
    common = F.from_json(value, f"common {as_map}", JSON_OPTIONS)["common"]
    docs = log.select("topic", F.inline(F.array(F.struct(top.alias("top"), common.alias("common"))))).where(F.col("top").isNotNull())
    inner = F.transform(
        object_fields(F.col("common")),
        lambda e: F.struct(F.concat(F.lit("common."), e["key"]).alias("key"), e["value"].alias("value")),
    )
    fields = F.concat(object_fields(F.col("top")), F.coalesce(inner, F.array()))
    return (
        docs.select("topic", F.inline(fields).alias("path", "value"))
        .groupBy("topic", "path")
        .agg(F.count("*").alias("rows"), F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"))
    )


def json_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Presence and null counts of top-level and common fields, per topic."""
    return json_field_profile_job(_log(spark, tables))


def arrival_lag_profile_job(log: DataFrame) -> DataFrame:
    ev = valid_events(log)
    msgs = ev.groupBy("partition", "offset").agg(F.first("ts").alias("ts"), F.first("timestamp").alias("timestamp"))
    lag = msgs.select(_arrival_day().alias("arrival_dt"), (F.unix_millis("timestamp") - F.col("ts")).alias("lag_ms"))
    return lag.groupBy("arrival_dt").agg(
        F.count("*").alias("events"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > 3600000, 1)).alias("late_1h"),
        F.count(F.when(F.col("lag_ms") > 86400000, 1)).alias("late_1d"),
        F.count(F.when(F.col("lag_ms") < 0, 1)).alias("ahead"),
    )


def arrival_lag_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per arrival day: events, maximum lag and counts beyond 1 hour, 1 day, and ahead."""
    return arrival_lag_profile_job(_log(spark, tables))


ARRIVAL_LAG_SQL_CTE = """
, m AS (SELECT DISTINCT "partition", "offset", ts, "timestamp", mid, dt FROM valid_start),
l AS (SELECT *, strftime("timestamp", '%Y-%m-%d') AS arrival_dt,
             epoch_us("timestamp") // 1000 - ts AS lag_ms FROM m)
"""

ARRIVAL_LAG_PROFILE_SQL = with_events(
    ARRIVAL_LAG_SQL_CTE
    + """
SELECT arrival_dt, count(*) AS events, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 3600000) AS late_1h, count(*) FILTER (WHERE lag_ms > 86400000) AS late_1d,
       count(*) FILTER (WHERE lag_ms < 0) AS ahead
FROM l GROUP BY arrival_dt
"""
)


def late_events_job(log: DataFrame, lateness_hours: int = 48) -> DataFrame:
    ev = valid_events(log)
    # Copies are equal in every column.
    msgs = ev.select("partition", "offset", "mid", "dt", "ts", "timestamp").distinct()
    day_end_ms = (F.floor(F.col("ts") / F.lit(MS_PER_DAY)) + F.lit(1)) * F.lit(MS_PER_DAY)
    deadline = day_end_ms + F.lit(lateness_hours * 3600000)
    late_by = F.unix_millis("timestamp") - deadline
    return msgs.where(F.unix_micros("timestamp") > deadline * F.lit(1000)).select(
        "partition", "offset", "mid", "dt", "ts", F.col("timestamp").alias("arrival"),
        late_by.cast("bigint").alias("late_by_ms"),
    )


def late_events(spark: SparkSession, tables: str, lateness_hours: int = 48) -> DataFrame:
    """Events arriving later than the allowed lateness after their event day ends."""
    return late_events_job(_log(spark, tables), lateness_hours)


LATE_EVENTS_SQL = with_events(
    """
, m AS (SELECT DISTINCT "partition", "offset", mid, dt, ts, "timestamp" FROM valid_start),
x AS (SELECT *, epoch_us("timestamp") // 1000 - ((floor(ts / 86400000) + 1) * 86400000 + 48 * 3600000) AS late_by
      FROM m)
SELECT "partition", "offset", mid, dt, ts, "timestamp" AS arrival, CAST(late_by AS BIGINT) AS late_by_ms
FROM x WHERE late_by > 0
"""
)


def arrival_lag_quantiles_job(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    ev = valid_events(log)
    msgs = ev.groupBy("partition", "offset").agg(F.first("ts").alias("ts"), F.first("timestamp").alias("timestamp"))
    lag = msgs.select(_arrival_day().alias("arrival_dt"), (F.unix_millis("timestamp") - F.col("ts")).alias("lag_ms"))
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99, 0.999], accuracy)
    out = lag.groupBy("arrival_dt").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select(
        "arrival_dt", "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99", "p999"])],
    )


def arrival_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 50/90/99/99.9th percentiles of arrival lag per arrival day."""
    return arrival_lag_quantiles_job(_log(spark, tables))


def error_rate_by_version_job(log: DataFrame) -> DataFrame:
    events = valid_events(log, topic=None, keep=("topic", "partition", "offset"), extra={"err": "struct<error_code:string>"})
    # One row for each device without regard to its messages, and one for each message with an error.
    error = F.when(F.col("err").isNotNull(), F.struct("topic", "partition", "offset")).alias("error")
    rows = events.select("dt", "vc", "mid", error).distinct()
    devices = rows.groupBy("dt", "vc", "mid").agg(F.count("error").alias("errors"))
    counted = devices.groupBy("dt", "vc").agg(
        F.count("*").alias("devices"), F.sum("errors").alias("errors"), F.count_if(F.col("errors") > 0).alias("error_devices")
    )
    return counted.withColumn("error_free_share", 1 - F.col("error_devices") / F.col("devices"))


def error_rate_by_version(spark: SparkSession, tables: str) -> DataFrame:
    """Errors, and the share of devices without any, per event day and app version, to stop a faulty rollout."""
    return error_rate_by_version_job(_log(spark, tables))


ERROR_RATE_BY_VERSION_SQL = with_events(
    """
, m AS (SELECT DISTINCT v.topic, v."partition", v."offset", v.dt, v.vc, v.mid, coalesce(json_type(d.j, '$.err') = 'OBJECT', false) AS bad
        FROM valid_all v JOIN raw_log d USING (topic, "partition", "offset"))
SELECT dt, vc, count(DISTINCT mid) AS devices, count(*) FILTER (WHERE bad) AS errors,
       count(DISTINCT mid) FILTER (WHERE bad) AS error_devices,
       1 - count(DISTINCT mid) FILTER (WHERE bad) / count(DISTINCT mid) AS error_free_share
FROM m GROUP BY dt, vc
"""
)
