"""Approximate activity metrics for dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.functions.events import valid_events
from devicepulse.operators.sketches import daily_sketches, estimate, window_estimates
from devicepulse.session import materialize, read_log


def _start_events(spark: SparkSession, tables: str) -> DataFrame:
    return valid_events(read_log(spark, tables))


def dau_approx_job(events: DataFrame) -> DataFrame:
    return daily_sketches(events.select("dt", "mid")).select("dt", estimate().alias("dau_est"))


def dau_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct devices per day from per-day HLL sketches."""
    return dau_approx_job(_start_events(spark, tables))


def rolling_active_devices_approx_job(events: DataFrame) -> DataFrame:
    sketches = daily_sketches(events.select("dt", "mid"))
    return window_estimates(sketches, {"wau_est": 7, "mau_est": 30}, sketches)


def rolling_active_devices_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated 7- and 30-day distinct devices, merging per-day sketches."""
    return rolling_active_devices_approx_job(_start_events(spark, tables))


def heavy_devices_job(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices with more than ``share`` of a day's usable messages, both topics.

    Counts per (dt, mid) come from one partial aggregation, so they are
    exact; the day totals are one row per day.
    """
    ev = valid_events(log, topic=None)
    msgs = ev.select("topic", "partition", "offset", "dt", "mid").distinct()
    # Counts are read twice (totals and the filter): built once.
    counts = materialize(msgs.groupBy("dt", "mid").agg(F.count("*").alias("events_est")))
    totals = counts.groupBy("dt").agg(F.sum("events_est").alias("n"))
    return (
        counts.join(totals, "dt")
        .where(F.col("events_est") > F.lit(share) * F.col("n"))
        .select("dt", "mid", "events_est")
    )


def heavy_devices_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Devices carrying more than 1% of a day's events."""
    return heavy_devices_job(read_log(spark, tables))
