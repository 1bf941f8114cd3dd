"""Jobs that read, publish and archive topics.

The topic of the given tables is the archived ``activity_log``; published
topics are Parquet topic logs under a fresh folder of the shared checkpoint
location. Streams run to the end of the archive and stop.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.functions.jsonrows import row_json, rows_to_json
from devicepulse.operators.offsets import load_offsets
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import read_log, read_table, run_dir, table_path
from devicepulse.sources.topics import SCAN_COLUMNS, TopicLog
from devicepulse.streaming import jobs as streams

PUBLISHED_COLUMNS = ["topic", "key", "value", "partition", "offset"]


def archived_log(tables: str) -> TopicLog:
    return TopicLog("parquet", table_path(tables, "activity_log"))


# --- reading --------------------------------------------------------------


def topic_scan(spark: SparkSession, tables: str, topic: str = "app_start") -> DataFrame:
    """Stream one topic from earliest into a table; return every row landed."""
    base = run_dir(spark, "topic-scan")
    stream = archived_log(tables).read_stream(spark, topic, "earliest")
    streams.scan_to_table(stream, f"{base}/rows", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows").select(*SCAN_COLUMNS)


TOPIC_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM activity_log WHERE topic = 'app_start'
"""


def topic_scan_group(
    spark: SparkSession, tables: str, group_id: str = "reader", topic: str = "app_start", state_dir: str | None = None
) -> DataFrame:
    """One run of a consumer group: rows stored since its previous run (all rows for a new group)."""
    groups = state_dir or run_dir(spark, "topic-groups")
    return streams.group_scan(spark, archived_log(tables), topic, f"{groups}/{topic}/{group_id}", uuid.uuid4().hex)


TOPIC_SCAN_GROUP_SQL = TOPIC_SCAN_SQL


def default_starts(log: TopicLog, spark: SparkSession, topic: str) -> dict[int, int]:
    """10 * (partition + 1) for every partition of the topic."""
    return {p: 10 * (p + 1) for p in log.end_offsets(spark, topic)}


def topic_scan_from_offsets(
    spark: SparkSession, tables: str, topic: str = "app_start", starts: dict[int, int] | None = None
) -> DataFrame:
    """Stream a topic starting each partition at a given offset, inclusive."""
    log = archived_log(tables)
    base = run_dir(spark, "topic-from-offsets")
    starting = starts if starts is not None else default_starts(log, spark, topic)
    streams.scan_to_table(log.read_stream(spark, topic, starting), f"{base}/rows", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows").select(*SCAN_COLUMNS)


TOPIC_SCAN_FROM_OFFSETS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM activity_log
WHERE topic = 'app_start' AND "offset" >= 10 * ("partition" + 1)
"""


def topic_resume(
    spark: SparkSession, tables: str, topic: str = "app_start", group_id: str = "dau_live"
) -> DataFrame:
    """Stream a topic from the group's saved offsets; partitions without one start at latest."""
    log = archived_log(tables)
    commits = read_table(spark, tables, "offset_commits")
    starting = log.resume_offsets(spark, topic, load_offsets(commits, topic, group_id))
    base = run_dir(spark, "topic-resume")
    streams.scan_to_table(log.read_stream(spark, topic, starting), f"{base}/rows", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows").select(*SCAN_COLUMNS)


TOPIC_RESUME_SQL = """
WITH s AS (SELECT "partition", arg_max(next_offset, commit_seq) AS start_offset FROM offset_commits
           WHERE topic = 'app_start' AND group_id = 'dau_live' GROUP BY "partition")
SELECT key, value, topic, l."partition", "offset", "timestamp" FROM activity_log l
JOIN s ON s."partition" = l."partition" WHERE topic = 'app_start' AND "offset" >= s.start_offset
"""


# --- publishing -----------------------------------------------------------


def read_published(spark: SparkSession, sink: TopicLog, topic: str) -> DataFrame:
    return sink.read(spark, topic).select(*PUBLISHED_COLUMNS)


def topic_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every app_start value, unkeyed, to app_start_copy; return the topic read back."""
    sink = TopicLog("parquet", run_dir(spark, "publish") + "/log")
    values = read_log(spark, tables).where(F.col("topic") == "app_start").select("value")
    sink.publish(values, "app_start_copy")
    return read_published(spark, sink, "app_start_copy")


def topic_publish_keyed(spark: SparkSession, tables: str, partitions: int = 8) -> DataFrame:
    """Publish every app_page (key, value) to app_page_copy with 8 partitions; read it back."""
    sink = TopicLog("parquet", run_dir(spark, "publish-keyed") + "/log")
    rows = read_log(spark, tables).where(F.col("topic") == "app_page").select("key", "value")
    sink.publish(rows, "app_page_copy", partitions)
    return read_published(spark, sink, "app_page_copy")


def activity_json_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each daily table row as JSON keyed by mid to dau_out; read it back with partitions."""
    sink = TopicLog("parquet", run_dir(spark, "publish-daily") + "/log")
    daily = read_table(spark, tables, "daily_activity")
    cols = ["index_dt", "mid", "uid", "ar", "ch", "vc", "dt", "hour", "mi", "ts"]
    msgs = daily.select(F.col("mid").alias("key"), row_json(daily, cols).alias("value"))
    sink.publish(msgs, "dau_out")
    return read_published(spark, sink, "dau_out").select("topic", "key", "value", "partition")


def dimension_to_topic(spark: SparkSession, tables: str, dimension: DataFrame | None = None) -> DataFrame:
    """Publish each dimension row as JSON keyed by its area code to dim_areas; read it back.

    ``dimension`` is the result of the dimension query (for a database,
    ``sources.jdbc.read_query(spark, url, "SELECT * FROM areas")``); by
    default the stored areas table.
    """
    dim = dimension if dimension is not None else read_table(spark, tables, "areas")
    sink = TopicLog("parquet", run_dir(spark, "publish-dim") + "/log")
    msgs = dim.select(F.col("area_code").alias("key"), row_json(dim).alias("value"))
    sink.publish(msgs, "dim_areas")
    return read_published(spark, sink, "dim_areas").select("topic", "key", "value")


def rows_to_json_job(users: DataFrame) -> DataFrame:
    return rows_to_json(users, key="user_id")


def rows_to_json_table(spark: SparkSession, tables: str) -> DataFrame:
    """Each user row as a JSON object keyed by column name, nulls kept."""
    return rows_to_json_job(read_table(spark, tables, "user_info"))


# --- archiving and stream jobs --------------------------------------------


def topic_archive(spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Land both topics, one row per message, partitioned by topic and arrival day."""
    base = run_dir(spark, "archive")
    out = out or f"{base}/archive"
    stream = archived_log(tables).read_stream(spark, None, "earliest")
    streams.archive(stream, out, checkpoint or f"{base}/checkpoint")
    return spark.read.schema(streams.ARCHIVE_SCHEMA).parquet(out).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "arrival_dt"
    )


TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", strftime("timestamp", '%Y-%m-%d') AS arrival_dt
FROM activity_log
"""


def event_log_split(spark: SparkSession, tables: str) -> DataFrame:
    """Stream both topics into tables of starts, pages, errors and actions; return the rows of all four."""
    base = run_dir(spark, "event-split")
    streams.split_events(archived_log(tables).read_stream(spark, None, "earliest"), f"{base}/events", f"{base}/checkpoint")
    return read_split_events(spark, f"{base}/events")


def read_split_events(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the four event tables under ``path``, with their kind."""
    kinds = [
        spark.read.schema(streams.EVENT_ROW_SCHEMA).parquet(f"{path}/{kind}").withColumn("kind", F.lit(kind))
        for kind in streams.EVENT_KINDS
    ]
    return reduce(DataFrame.unionByName, kinds).select(
        "kind", "topic", "partition", "offset", "seq", "mid", "dt", "ts", "code", "item"
    )


EVENT_LOG_SPLIT_SQL = with_events(
    """
, m AS (SELECT DISTINCT v.topic, v."partition", v."offset", v.mid, v.dt, v.ts, d.j
        FROM valid_all v JOIN raw_log d USING (topic, "partition", "offset")),
a AS (SELECT *, unnest(range(json_array_length(j, '$.actions')::BIGINT))::INT AS seq FROM m WHERE json_type(j, '$.actions') = 'ARRAY'),
e AS (SELECT *, json_extract(j, '$.actions[' || seq || ']') AS x FROM a)
SELECT 'start' AS kind, topic, "partition", "offset", 0 AS seq, mid, dt, ts,
       json_extract_string(j, '$.start.entry') AS code, NULL AS item FROM m WHERE json_type(j, '$.start') = 'OBJECT'
UNION ALL
SELECT 'page', topic, "partition", "offset", 0, mid, dt, ts, json_extract_string(j, '$.page.page_id'),
       json_extract_string(j, '$.page.item') FROM m WHERE json_type(j, '$.page') = 'OBJECT'
UNION ALL
SELECT 'error', topic, "partition", "offset", 0, mid, dt, ts, json_extract_string(j, '$.err.error_code'), NULL
FROM m WHERE json_type(j, '$.err') = 'OBJECT'
UNION ALL
SELECT 'action', topic, "partition", "offset", seq, mid, dt, ts, json_extract_string(x, '$.action_id'),
       json_extract_string(x, '$.item') FROM e WHERE json_type(x) = 'OBJECT'
"""
)


def page_events_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Stream page events with their area and user into a table by event day, which needs no joins to query."""
    base = run_dir(spark, "pages-wide")
    stream = archived_log(tables).read_stream(spark, "app_page", "earliest")
    areas, users = read_table(spark, tables, "areas"), read_table(spark, tables, "user_info")
    streams.page_events_wide(stream, areas, users, base, f"{base}/checkpoint")
    return read_wide_pages(spark, base)


def read_wide_pages(spark: SparkSession, path: str) -> DataFrame:
    """The wide table of page events under ``path``."""
    return spark.read.schema(streams.WIDE_SCHEMA).parquet(f"{path}/pages").select(
        "partition", "offset", "mid", "uid", "dt", "ts", "page_id", "last_page_id", "item",
        "area_name", "region_name", "gender", "user_level",
    )


PAGE_EVENTS_WIDE_SQL = with_events(
    """
, m AS (SELECT DISTINCT v."partition", v."offset", v.mid, v.uid, v.ar, v.dt, v.ts,
               json_extract_string(d.j, '$.page.page_id') AS page_id,
               json_extract_string(d.j, '$.page.last_page_id') AS last_page_id, json_extract_string(d.j, '$.page.item') AS item
        FROM valid_all v JOIN raw_log d USING (topic, "partition", "offset") WHERE v.topic = 'app_page')
SELECT m."partition", m."offset", mid, uid, dt, ts, page_id, last_page_id, item, a.area_name, a.region_name, u.gender, u.user_level
FROM m LEFT JOIN areas a ON a.area_code = m.ar LEFT JOIN user_info u ON CAST(u.user_id AS VARCHAR) = m.uid
"""
)


def stream_first_seen_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each (dt, mid)'s first event to dau_first_seen as a keyed JSON record; read it back."""
    base = run_dir(spark, "first-seen-publish")
    sink = TopicLog("parquet", f"{base}/log")
    stream = archived_log(tables).read_stream(spark, "app_start", "earliest")
    streams.first_seen_publish(stream, sink, "dau_first_seen", f"{base}/checkpoint")
    return read_published(spark, sink, "dau_first_seen").select("topic", "key", "value")


def first_seen_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming dedup of (dt, mid) from earliest, checkpointed; return the rows emitted."""
    base = run_dir(spark, "first-seen-stream")
    stream = archived_log(tables).read_stream(spark, "app_start", "earliest")
    streams.first_seen_stream(stream, f"{base}/rows", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows").select("mid", "dt", "hour", "ts")


def first_seen_stream_bounded(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming first-seen with day state evicted 48 hours behind the watermark."""
    base = run_dir(spark, "first-seen-bounded")
    stream = archived_log(tables).read_stream(spark, "app_start", "earliest")
    streams.first_seen_stream_bounded(stream, f"{base}/rows", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows").select("mid", "dt", "hour", "ts")


def stream_dau_running_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running distinct devices per event day from the stream."""
    base = run_dir(spark, "dau-running")
    stream = archived_log(tables).read_stream(spark, "app_start", "earliest")
    streams.dau_running_count(stream, f"{base}/counts", f"{base}/checkpoint")
    return streams.running_count(spark, f"{base}/counts")


def stream_event_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Usable events per topic and event hour, emitted once the watermark closes the hour."""
    base = run_dir(spark, "event-counts")
    stream = archived_log(tables).read_stream(spark, None, "earliest")
    streams.event_counts_hourly(stream, f"{base}/counts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/counts")

