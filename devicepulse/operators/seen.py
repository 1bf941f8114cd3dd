"""The pairs of event day and device that earlier batches recorded, as a table with a folder for each day.

A batch looks up only the folders of its own days. With a lifetime, a day is forgotten as a whole that long after
its first pair was stored; later pairs do not extend it. Each life of a day has a folder of its own, named by the
time it began, so a forgotten day costs no reading, and its folder may be removed at any time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.operators.quarantine import read_if_exists

SEEN_SCHEMA = "mid string, dt string, born bigint"
KEYS = ["dt", "mid"]


@dataclass
class Memory:
    """How long a day's pairs are kept, and the time that counts as now (by default the clock).

    Without a lifetime they are kept for good. Days that were stored so have no birth; once a lifetime is set,
    they count as forgotten.
    """

    lifetime: dt.timedelta | None = None
    now: dt.datetime | None = None

    def now_ms(self) -> int:
        return int((self.now or dt.datetime.now(dt.timezone.utc)).timestamp() * 1000)


def seen_pairs(spark: SparkSession, path: str, days: list[str], memory: Memory) -> DataFrame | None:
    """Stored pairs of ``days`` that are not forgotten; None before anything is stored."""
    stored = read_if_exists(spark, path, SEEN_SCHEMA)
    if stored is None:
        return None
    stored = stored.where(F.col("dt").isin(days))
    if memory.lifetime:
        stored = stored.where(F.col("born") > memory.now_ms() - memory.lifetime // dt.timedelta(milliseconds=1))
    return stored


def remember(pairs: DataFrame, path: str, seen: DataFrame | None, memory: Memory) -> None:
    """Store new pairs beside those that ``seen_pairs`` gave."""
    born = F.lit(0)
    if memory.lifetime:
        # Names of folders only: one value for each live day.
        lives = {} if seen is None else {r.dt: r.born for r in seen.groupBy("dt").agg(F.max("born").alias("born")).collect()}
        born = F.lit(memory.now_ms())
        if lives:
            known = F.create_map(*[F.lit(x) for item in lives.items() for x in item])
            born = F.coalesce(F.try_element_at(known, F.col("dt")), born)
    pairs.select("mid", "dt", born.cast("bigint").alias("born")).write.mode("append").partitionBy("dt", "born").parquet(path)


def start_from(daily: DataFrame, path: str) -> None:
    """Begin the table with the pairs that a daily table holds."""
    remember(daily.select(*KEYS).distinct(), path, None, Memory())
