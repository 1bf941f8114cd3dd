"""Jobs about single devices over time: the history of their state, and who is likely to return.

One device may send a large share of all messages. Its messages are therefore put in order within spans of an hour,
and what passes from one span to the next is worked out over one row for each span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicepulse.functions.events import MS_PER_DAY, MS_PER_HOUR, valid_events
from devicepulse.operators.dedup import ARRIVAL_ORDER, first_per_key
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import materialize, read_log

STATE = ("uid", "ar", "ch", "vc")


def device_history_job(log: DataFrame, fields: tuple[str, ...] = STATE) -> DataFrame:
    """Periods in which a device's ``fields`` stayed the same, from event time to event time."""
    span = F.floor(F.col("ts") / F.lit(MS_PER_HOUR)).alias("span")
    events = valid_events(log, keep=ARRIVAL_ORDER).select("mid", span, "ts", *ARRIVAL_ORDER, F.struct(*fields).alias("state"))
    # The windows below all work within these parts, so this is the only exchange of the events.
    points = first_per_key(events.repartition("mid", "span"), ["mid", "span", "ts"], ARRIVAL_ORDER, ["state"], last=True)
    by_time = Window.partitionBy("mid", "span").orderBy("ts")
    changes = points.withColumn("before", F.lag("state").over(by_time)).where(~F.col("before").eqNullSafe(F.col("state")))
    runs = materialize(changes.drop("before").withColumn("next", F.lead("ts").over(by_time)))

    spans = runs.groupBy("mid", "span").agg(
        F.min(F.struct("ts", "state", "next")).alias("first"), F.max(F.struct("ts", "state")).alias("last")
    )
    forward = Window.partitionBy("mid").orderBy("span")
    backward = Window.partitionBy("mid").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.coalesce(F.lag("last.state").over(forward).eqNullSafe(F.col("first.state")), F.lit(False))
    edges = (
        spans.withColumn("goes_on", goes_on)
        .withColumn("change", F.when(F.col("goes_on"), F.col("first.next")).otherwise(F.col("first.ts")))
        .select("mid", "span", "goes_on", F.col("first.ts").alias("opens"), F.last("change", True).over(backward).alias("later"))
    )
    joined = runs.join(edges, ["mid", "span"]).where(~(F.col("goes_on") & (F.col("ts") == F.col("opens"))))
    return joined.select(
        "mid",
        F.col("ts").alias("valid_from"),
        F.coalesce("next", "later").alias("valid_to"),
        *[F.col(f"state.{name}").alias(name) for name in fields],
    )


def device_history(spark: SparkSession, tables: str) -> DataFrame:
    """User, area, channel and version of each device with the period they held, to join events with the state of their time."""
    return device_history_job(read_log(spark, tables))


DEVICE_HISTORY_SQL = with_events(
    """
, p AS (SELECT DISTINCT mid, ts, uid, ar, ch, vc, "timestamp", "partition", "offset" FROM valid_start
        QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
c AS (SELECT * FROM p WINDOW w AS (PARTITION BY mid ORDER BY ts)
      QUALIFY row_number() OVER w = 1 OR lag(uid) OVER w IS DISTINCT FROM uid OR lag(ar) OVER w IS DISTINCT FROM ar
              OR lag(ch) OVER w IS DISTINCT FROM ch OR lag(vc) OVER w IS DISTINCT FROM vc)
SELECT mid, ts AS valid_from, lead(ts) OVER (PARTITION BY mid ORDER BY ts) AS valid_to, uid, ar, ch, vc FROM c
"""
)


def device_return_scores_job(log: DataFrame, as_of: str = "2024-03-23", weeks: int = 2) -> DataFrame:
    """How likely each device of the week before ``as_of`` is to be active in the week from then on.

    Devices are alike if they were active on as many days of a week and were last seen as many days before its end.
    The probability is the share of such devices that returned in each of the ``weeks`` before, drawn towards the
    share of all devices with as many days where there are few. Only what had arrived at ``as_of`` is used, and each
    earlier week is judged by what had arrived at its end.
    """
    end = (dt.date.fromisoformat(as_of) - dt.date(1970, 1, 1)).days
    midnight = lambda day: F.timestamp_millis(day.cast("bigint") * F.lit(MS_PER_DAY))
    known = log.where(F.col("timestamp") < midnight(F.lit(end)))
    day = F.floor(F.col("ts") / F.lit(MS_PER_DAY)).cast("int").alias("day")
    active = valid_events(known, keep=("timestamp",)).select("mid", day, "timestamp")
    active = active.where(F.col("day").between(end - 7 * (weeks + 1), end - 1))
    active = active.groupBy("mid", "day").agg(F.min("timestamp").alias("arrived"))

    # Week 0 is the one before ``as_of``. A day counts for its own week, and as a return for the week before.
    week = F.floor((F.lit(end - 1) - F.col("day")) / 7).cast("int")
    ends = F.lit(end) - 7 * F.col("week")
    roles = F.explode(F.array(F.struct(week.alias("week"), F.lit(False).alias("later")), F.struct((week + 1).alias("week"), F.lit(True).alias("later"))))
    placed = active.select("mid", "day", "arrived", roles.alias("role")).select("mid", "day", "arrived", "role.*")
    own = ~F.col("later") & (F.col("arrived") < midnight(ends))
    devices = (
        placed.where(F.col("week") <= weeks)
        .groupBy("mid", "week")
        .agg(F.count_if(own).alias("days"), F.min(F.when(own, ends - F.col("day"))).alias("since"), F.max("later").alias("returned"))
        .where("days > 0")
    )

    # One row for each number of days and each last day: 49 at most.
    kinds = log.sparkSession.range(49).select((F.col("id") % 7 + 1).alias("days"), F.floor(F.col("id") / 7 + 1).cast("int").alias("since"))
    past = devices.where("week > 0").groupBy("days", "since").agg(F.count("*").alias("n"), F.count_if("returned").alias("back"))
    past = kinds.join(past, ["days", "since"], "left").fillna(0, ["n", "back"])

    def total(name: str, *by: str):
        return F.sum(name).over(Window.partitionBy(*by))

    overall = (total("back") + 1) / (total("n") + 2)
    by_days = (total("back", "days") + 10 * overall) / (total("n", "days") + 10)
    shares = past.select("days", "since", ((F.col("back") + 10 * by_days) / (F.col("n") + 10)).alias("return_probability"))
    return devices.where("week = 0").join(F.broadcast(shares), ["days", "since"]).select("mid", "return_probability")


def device_return_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each recently active device returns within a week, to notify those about to be lost."""
    return device_return_scores_job(read_log(spark, tables))
