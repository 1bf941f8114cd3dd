"""Engagement jobs over the event payloads: page views, sessions, the purchase funnel, start entries and what they
lead to, products viewed together, start latency.

Each stored message counts once (copies collapse on (topic, partition,
offset)); payload fields are read as text in the same parse as the event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicepulse.functions.events import MS_PER_HOUR, event_date, valid_events
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import materialize, read_log

MESSAGE = ["topic", "partition", "offset"]


def _messages(log: DataFrame, topic: str, payload: str, fields: dict[str, str]) -> DataFrame:
    """Usable messages of ``topic`` once each, with text fields of one payload object."""
    kind = "struct<" + ",".join(f"{path}:string" for path in fields.values()) + ">"
    ev = valid_events(log, topic=topic, keep=("topic", "partition", "offset", "timestamp"), extra={payload: kind})
    cols = {name: F.col(payload)[path] for name, path in fields.items()}
    picked = ev.select(*MESSAGE, "dt", "mid", "vc", *[c.alias(n) for n, c in cols.items()])
    # Copies of a message are equal in every column.
    return picked.distinct()


def page_views_daily_job(log: DataFrame) -> DataFrame:
    views = _messages(log, "app_page", "page", {"page_id": "page_id"})
    return views.groupBy("dt", "page_id").agg(
        F.count("*").alias("views"), F.count_distinct("mid").alias("devices")
    )


def page_views_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Page views and distinct viewing devices per event day and page."""
    return page_views_daily_job(read_log(spark, tables))


PAGE_VIEWS_DAILY_SQL = with_events(
    """
, m AS (SELECT DISTINCT v.topic, v."partition", v."offset", v.dt, v.mid,
               json_extract_string(d.j, '$.page.page_id') AS page_id
        FROM valid_all v JOIN raw_log d USING (topic, "partition", "offset")
        WHERE v.topic = 'app_page')
SELECT dt, page_id, count(*) AS views, count(DISTINCT mid) AS devices FROM m GROUP BY dt, page_id
"""
)


def session_lengths_job(log: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions of page events per device and day, split where more than ``gap_ms`` pass without one.

    Events are first counted in spans of ``gap_ms``, within which nothing splits, so the windows hold a few dozen
    rows for a device and day however many events it sent.
    """
    events = valid_events(log, topic="app_page", keep=("partition", "offset")).select(
        "partition", "offset", "dt", "mid", "ts"
    )
    span = F.floor(F.col("ts") / F.lit(gap_ms)).alias("span")
    spans = events.distinct().groupBy("dt", "mid", span).agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count("*").alias("n")
    )
    by_time = Window.partitionBy("dt", "mid").orderBy("lo")
    starts = F.coalesce(F.col("lo") - F.lag("hi").over(by_time) > F.lit(gap_ms), F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(by_time).cast("int"))
    return numbered.groupBy("dt", "mid", "session").agg(
        F.min("lo").alias("start_ts"), F.sum("n").alias("events"), (F.max("hi") - F.min("lo")).alias("duration_ms")
    )


def session_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of each device and day, ended by 30 minutes without a page event, with event counts and durations."""
    return session_lengths_job(read_log(spark, tables))


SESSION_LENGTHS_SQL = with_events(
    """
, m AS (SELECT DISTINCT "partition", "offset", dt, mid, ts FROM valid_all WHERE topic = 'app_page'),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY dt, mid ORDER BY ts) > 1800000, true)::INT AS s FROM m),
n AS (SELECT *, CAST(sum(s) OVER (PARTITION BY dt, mid ORDER BY ts) AS INT) AS session FROM g)
SELECT dt, mid, session, min(ts) AS start_ts, count(*) AS events, max(ts) - min(ts) AS duration_ms
FROM n GROUP BY dt, mid, session
"""
)

FUNNEL = ("good_detail", "cart", "trade", "payment")


def purchase_funnel_job(log: DataFrame, pages: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Devices per day that saw each of ``pages`` later than the one before it."""
    views = valid_events(log, topic="app_page", keep=(), extra={"page": "struct<page_id:string>"})
    step = F.array_position(F.lit(list(pages)), F.col("page.page_id")).cast("int")
    views = views.select("dt", "mid", "ts", F.when(step > 0, step).alias("step"))
    # Views of other pages are kept as one row a day, which says that the day has events.
    listed = F.col("step").isNotNull()
    views = materialize(
        views.select("dt", "step", F.when(listed, F.col("mid")).alias("mid"), F.when(listed, F.col("ts")).alias("ts")).distinct()
    )
    reached = views.where("step = 1").groupBy("dt", "mid").agg(F.min("ts").alias("at"))
    counts = reached.groupBy("dt").agg(F.count("*").alias("n")).withColumn("step", F.lit(1))
    for number in range(2, len(pages) + 1):
        later = views.where(F.col("step") == number).join(reached, ["dt", "mid"]).where("ts > at")
        reached = later.groupBy("dt", "mid").agg(F.min("ts").alias("at"))
        counts = counts.unionByName(reached.groupBy("dt").agg(F.count("*").alias("n")).withColumn("step", F.lit(number)))
    steps = F.posexplode(F.lit(list(pages))).alias("place", "page_id")
    grid = views.select("dt").distinct().select("dt", steps).withColumn("step", F.col("place") + 1)
    return grid.join(counts, ["dt", "step"], "left").select(
        "dt", "step", "page_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("devices")
    )


def purchase_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Devices per day that went from a product page through cart and checkout to payment."""
    return purchase_funnel_job(read_log(spark, tables))


PURCHASE_FUNNEL_SQL = with_events(
    """
, m AS (SELECT v.dt, v.mid, v.ts, json_extract_string(d.j, '$.page.page_id') AS page_id
        FROM valid_all v JOIN raw_log d USING (topic, "partition", "offset") WHERE v.topic = 'app_page'),
s1 AS (SELECT dt, mid, min(ts) AS at FROM m WHERE page_id = 'good_detail' GROUP BY dt, mid),
s2 AS (SELECT dt, mid, min(ts) AS at FROM m JOIN s1 USING (dt, mid) WHERE page_id = 'cart' AND ts > s1.at GROUP BY dt, mid),
s3 AS (SELECT dt, mid, min(ts) AS at FROM m JOIN s2 USING (dt, mid) WHERE page_id = 'trade' AND ts > s2.at GROUP BY dt, mid),
s4 AS (SELECT dt, mid, min(ts) AS at FROM m JOIN s3 USING (dt, mid) WHERE page_id = 'payment' AND ts > s3.at GROUP BY dt, mid),
r AS (SELECT 1 AS step, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3 UNION ALL SELECT 4, * FROM s4),
p AS (SELECT * FROM (VALUES (1, 'good_detail'), (2, 'cart'), (3, 'trade'), (4, 'payment')) t(step, page_id))
SELECT d.dt, p.step, p.page_id, (SELECT count(*) FROM r WHERE r.dt = d.dt AND r.step = p.step) AS devices
FROM (SELECT DISTINCT dt FROM m) d, p
"""
)


def start_entry_mix_job(log: DataFrame) -> DataFrame:
    starts = _messages(log, "app_start", "start", {"entry": "entry"})
    return starts.groupBy("dt", "entry").agg(
        F.count("*").alias("starts"), F.count_distinct("mid").alias("devices")
    )


def start_entry_mix(spark: SparkSession, tables: str) -> DataFrame:
    """App starts and distinct devices per event day and how the app was opened."""
    return start_entry_mix_job(read_log(spark, tables))


START_ENTRY_MIX_SQL = with_events(
    """
, m AS (SELECT DISTINCT v.topic, v."partition", v."offset", v.dt, v.mid,
               json_extract_string(d.j, '$.start.entry') AS entry
        FROM valid_start v JOIN raw_log d USING (topic, "partition", "offset"))
SELECT dt, entry, count(*) AS starts, count(DISTINCT mid) AS devices FROM m GROUP BY dt, entry
"""
)


def loading_time_quantiles_job(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    starts = _messages(log, "app_start", "start", {"loading_time": "loading_time"})
    ms = F.col("loading_time").try_cast("bigint")
    timed = starts.where(ms.isNotNull()).withColumn("loading_ms", ms)
    q = F.percentile_approx("loading_ms", [0.5, 0.9, 0.99], accuracy)
    out = timed.groupBy("dt", "vc").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select(
        "dt", "vc", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def loading_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate percentiles of app start loading time per event day and app version."""
    return loading_time_quantiles_job(read_log(spark, tables))


def entry_conversion_job(log: DataFrame, goal: str = "payment") -> DataFrame:
    """App starts by how the app was opened, with those followed by page views and by a view of ``goal``.

    A page view belongs to the device's latest start. Messages are put in order within spans of an hour, however many
    a device sends; views before the first start of a span then go to the last start of the spans before.
    """
    kinds = {"start": "struct<entry:string>", "page": "struct<page_id:string>"}
    order = ("timestamp", "partition", "offset")
    events = valid_events(log.where(F.col("topic").isin("app_start", "app_page")), None, keep=("topic", *order), extra=kinds)
    is_page = F.col("topic") == "app_page"
    # How far a start leads: 0 nowhere, 1 to a page view, 2 to the goal.
    reached = F.when(is_page, F.when(F.col("page.page_id") == goal, 2).otherwise(1)).otherwise(0)
    span = F.floor(F.col("ts") / F.lit(MS_PER_HOUR)).alias("span")
    events = events.select("mid", span, "ts", is_page.alias("is_page"), *order, F.col("start.entry").alias("entry"), reached.alias("reached"))
    # Starts come before the views of the same time; of several starts at one time the first counts.
    by_time = Window.partitionBy("mid", "span").orderBy("ts", "is_page", *order)
    counts = ~F.col("is_page") & ~F.lag("ts").over(by_time).eqNullSafe(F.col("ts"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = events.withColumn("begun", F.when(counts, F.struct(F.col("ts").alias("at"), "entry")))
    begun = begun.withColumn("begun", F.last("begun", True).over(so_far))
    starts = materialize(begun.groupBy("mid", "span", "begun.at", "begun.entry").agg(F.max("reached").alias("reached")))

    opened = F.col("at").isNotNull()
    spans = starts.groupBy("mid", "span").agg(
        F.max(F.when(opened, F.struct("at", "entry"))).alias("last"), F.max(F.when(~opened, F.col("reached"))).alias("reached")
    )
    before = Window.partitionBy("mid").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("mid", F.last("last", True).over(before).alias("begun"), "reached").where("reached IS NOT NULL")
    columns = ["mid", "at", "entry", "reached"]
    whole = starts.select(*columns).union(carried.select("mid", "begun.*", "reached")).where(opened)
    whole = whole.groupBy("mid", "at", "entry").agg(F.max("reached").alias("reached"))
    return whole.groupBy(event_date(F.col("at")).alias("dt"), "entry").agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("reached") >= 1).alias("viewing_starts"),
        F.count_if(F.col("reached") == 2).alias("paying_starts"),
    )


def entry_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """App starts per day and way of opening the app, and how many lead to page views and to payment."""
    return entry_conversion_job(read_log(spark, tables))


ENTRY_CONVERSION_SQL = with_events(
    """
, m AS (SELECT DISTINCT v.topic, v."partition", v."offset", v."timestamp", v.dt, v.mid, v.ts,
               json_extract_string(d.j, '$.start.entry') AS entry, json_extract_string(d.j, '$.page.page_id') AS page_id
        FROM valid_all v JOIN raw_log d USING (topic, "partition", "offset")),
s AS (SELECT dt, mid, ts, entry FROM m WHERE topic = 'app_start'
      QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY "timestamp", "partition", "offset") = 1),
p AS (SELECT mid, ts, coalesce(page_id = 'payment', false) AS pays FROM m WHERE topic = 'app_page'),
r AS (SELECT s.mid, s.ts, bool_or(p.pays) AS pays FROM p ASOF JOIN s ON p.mid = s.mid AND p.ts >= s.ts GROUP BY s.mid, s.ts)
SELECT s.dt, s.entry, count(*) AS starts, count(r.mid) AS viewing_starts, count(*) FILTER (WHERE r.pays) AS paying_starts
FROM s LEFT JOIN r ON r.mid = s.mid AND r.ts = s.ts GROUP BY s.dt, s.entry
"""
)


def item_recommendations_job(log: DataFrame, top: int = 10, block: int = 1000) -> DataFrame:
    """The ``top`` other items that share most devices with each item, by the Jaccard likeness of their viewers.

    The items of one device are paired in blocks of about ``block``, so a device that has viewed a large part of the
    catalogue is worked on by many tasks.
    """
    views = valid_events(log, "app_page", keep=(), extra={"page": "struct<page_id:string,item:string>"})
    views = views.where((F.col("page.page_id") == "good_detail") & (F.col("page.item") != ""))
    views = materialize(views.select("mid", F.col("page.item").alias("item")).distinct())
    blocks = views.groupBy("mid").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = views.join(blocks, "mid").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")))
    facing = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = placed.select("mid", F.col("own").alias("a"), facing.alias("b"), F.col("item").alias("item"))
    right = placed.select("mid", facing.alias("a"), F.col("own").alias("b"), F.col("item").alias("other_item"))
    both = left.join(right, ["mid", "a", "b"]).where("item < other_item").groupBy("item", "other_item").agg(F.count("*").alias("devices"))

    viewers = views.groupBy("item").agg(F.count("*").alias("n"))
    others = viewers.select(F.col("item").alias("other_item"), F.col("n").alias("other_n"))
    scored = both.join(viewers, "item").join(others, "other_item").select(
        F.explode(F.array(F.struct("item", "other_item"), F.struct(F.col("other_item").alias("item"), F.col("item").alias("other_item")))).alias("pair"),
        "devices",
        (F.col("devices") / (F.col("n") + F.col("other_n") - F.col("devices"))).alias("score"),
    ).select("pair.*", "devices", "score")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "other_item"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("item", "rank", "other_item", "devices", "score")


def item_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """For each product the ten that were viewed most by the same devices."""
    return item_recommendations_job(read_log(spark, tables))


ITEM_RECOMMENDATIONS_SQL = with_events(
    """
, v AS (SELECT DISTINCT v.mid, json_extract_string(d.j, '$.page.item') AS item
        FROM valid_all v JOIN raw_log d USING (topic, "partition", "offset")
        WHERE v.topic = 'app_page' AND json_extract_string(d.j, '$.page.page_id') = 'good_detail'
              AND json_extract_string(d.j, '$.page.item') <> ''),
n AS (SELECT item, count(*) AS n FROM v GROUP BY item),
b AS (SELECT x.item, y.item AS other_item, count(*) AS devices FROM v x JOIN v y ON x.mid = y.mid AND x.item <> y.item GROUP BY ALL)
SELECT b.item, CAST(row_number() OVER (PARTITION BY b.item ORDER BY devices / (n.n + o.n - devices) DESC, other_item) AS INT) AS rank,
       other_item, devices, devices / (n.n + o.n - devices) AS score
FROM b JOIN n ON n.item = b.item JOIN n o ON o.item = b.other_item QUALIFY rank <= 10
"""
)
