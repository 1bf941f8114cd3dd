"""Mergeable distinct-count sketches over days.

Per-day HLL sketches (Apache DataSketches, built into Spark) are small,
fixed-size binaries: a day of any size becomes one row of a few kilobytes.
Windows over days merge the stored sketches instead of rescanning events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicepulse.operators.metrics import as_date, calendar, date_text

# log2 of the HLL register count: 2^14 registers give a relative standard
# error of about 0.8%.
LG_K = 14


def daily_sketches(pairs: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """One HLL sketch of distinct ``mid`` per ``dt``. Hashed, since a sketch leaves out empty strings."""
    return pairs.groupBy("dt").agg(F.hll_sketch_agg(F.xxhash64("mid"), lg_k).alias("sketch"))


def estimate(sketch_col: str = "sketch"):
    return F.coalesce(F.hll_sketch_estimate(F.col(sketch_col)), F.lit(0)).cast("bigint")


def window_estimates(sketches: DataFrame, widths: dict[str, int], span: DataFrame) -> DataFrame:
    """Distinct estimates over trailing windows of days, for each calendar day of ``span``.

    Each day's sketch is sent to the days whose window covers it (at most
    the widest window), then merged per day: the fan-out is days x width
    sketch rows, independent of the event volume.
    """
    widest = max(widths.values())
    fan = sketches.select(
        as_date(F.col("dt")).alias("d"),
        "sketch",
        F.explode(F.sequence(F.lit(0), F.lit(widest - 1))).alias("back"),
    ).select(F.date_add("d", F.col("back")).alias("day"), "back", "sketch")
    merged = fan.groupBy("day").agg(
        *[
            F.hll_union_agg(F.when(F.col("back") < F.lit(w), F.col("sketch")), True).alias(name)
            for name, w in widths.items()
        ]
    )
    cal = calendar(span).select(as_date(F.col("dt")).alias("day"))
    out = cal.join(merged, "day", "left")
    return out.select(date_text(F.col("day")).alias("dt"), *[estimate(name).alias(name) for name in widths])
