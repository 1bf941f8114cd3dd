"""Activity metrics over (day, device) pairs.

All metrics start from distinct (dt, mid) pairs, which Spark reduces
partially on the map side; a device that carries a third of all events is
therefore a single pair per day and map task before any shuffle.
Calendar tables (one row per day) are the only data handled in a single
task; they are bounded by the span of days, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from devicepulse.session import materialize


def as_date(dt: Column) -> Column:
    """'yyyy-MM-dd' text to a date; malformed text becomes null instead of failing."""
    return F.try_to_date(dt, "yyyy-MM-dd")


def date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def daily_counts(pairs: DataFrame, name: str = "dau") -> DataFrame:
    """Distinct devices per day from (dt, mid) rows (duplicates allowed)."""
    return pairs.groupBy("dt").agg(F.count_distinct("mid").alias(name))


def distinct_by_dimension(events: DataFrame, dim: str, name: str = "dau") -> DataFrame:
    """Distinct devices per (dt, dim); a device counts once in every value it reported."""
    return events.groupBy("dt", dim).agg(F.count_distinct("mid").alias(name))


def calendar(days: DataFrame, dt: str = "dt") -> DataFrame:
    """Every calendar day from the smallest to the largest ``dt`` of ``days``, as 'yyyy-MM-dd'.

    One aggregate row feeds ``sequence``; the result has one row per day of
    the span.
    """
    span = days.select(as_date(F.col(dt)).alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(date_text(F.col("d")).alias("dt"))


def rolling_distinct(pairs: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Distinct devices over trailing windows of days, for each calendar day of the span.

    For a device, each active day d opens a run that lasts until the earlier
    of d + width - 1 and its next active day - 1; runs of one device never
    overlap, so the number of devices active in the window ending on T is
    the number of runs covering T. Runs become +1/-1 deltas per day, summed
    over the calendar. Work grows with device-days, not with device-days x
    width, and no device's history is gathered beyond its own active days.
    """
    days = pairs.select(as_date(F.col("dt")).alias("d"), "mid").where(F.col("d").isNotNull()).distinct()
    nxt = F.lead("d").over(Window.partitionBy("mid").orderBy("d"))
    # Every width and the calendar read the runs: build them once.
    runs = materialize(days.withColumn("next_d", nxt))
    deltas = []
    for name, width in widths.items():
        end = F.date_add("d", width)  # exclusive end of the window reach
        stop = F.when(F.col("next_d").isNotNull() & (F.col("next_d") < end), F.col("next_d")).otherwise(end)
        deltas.append(
            runs.select(
                F.lit(name).alias("metric"),
                F.explode(
                    F.array(
                        F.struct(F.col("d").alias("day"), F.lit(1).alias("delta")),
                        F.struct(stop.alias("day"), F.lit(-1).alias("delta")),
                    )
                ).alias("e"),
            ).select("metric", "e.day", "e.delta")
        )
    allin = deltas[0]
    for extra in deltas[1:]:
        allin = allin.unionByName(extra)
    per_day = allin.groupBy("day").pivot("metric", list(widths)).agg(F.sum("delta"))
    cal = calendar(runs.select(date_text(F.col("d")).alias("dt"))).select(as_date(F.col("dt")).alias("day"))
    joined = cal.join(per_day, "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        date_text(F.col("day")).alias("dt"),
        *[F.coalesce(F.sum(F.coalesce(F.col(n), F.lit(0))).over(running), F.lit(0)).cast("bigint").alias(n)
          for n in widths],
    )
