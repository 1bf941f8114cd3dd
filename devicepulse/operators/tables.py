"""Replay-safe table sinks on plain Parquet folders partitioned by day.

* ``upsert``       -- a repeated key replaces the whole stored row; last write wins.
* ``write_daily``  -- route activity records to one folder per day.
* ``keep_earliest`` -- repair days in which a key stands more than once.
* ``replace_event_days`` -- put new rows in the place of all rows of some event days.
* ``compact_days`` -- write a table anew with few files for each day.

Only the days present in a batch are read and rewritten (dynamic partition
overwrite); other days' files are never touched, and an empty batch writes
nothing. The list of a batch's days is the only thing collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.operators.dedup import first_per_key
from devicepulse.operators.quarantine import read_if_exists
from devicepulse.session import materialize

DAILY_SCHEMA = (
    "mid string, uid string, ar string, ch string, vc string, dt string, hour string, "
    "mi string, ts bigint, index_dt string"
)
DAILY_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hour", "mi", "ts", "index_dt"]


def batch_days(df: DataFrame, column: str) -> list[str]:
    """Distinct values of the partition column in a batch (one per day)."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def read_daily(spark, path: str, schema: str = DAILY_SCHEMA) -> DataFrame:
    """The daily table with its declared schema (``index_dt`` stays text)."""
    return spark.read.schema(schema).parquet(path)


def upsert(
    batch: DataFrame,
    path: str,
    keys: Sequence[str] = ("index_dt", "mid"),
    order_by: Sequence[str] = ("ts",),
    partition_by: str = "index_dt",
    schema: str = DAILY_SCHEMA,
) -> None:
    """Write ``batch`` so that each key keeps one whole row: the last by ``order_by``, stored or new.

    The stored row wins a tie with a new one, so that no repeated batch changes it. Without ``order_by``, the batch
    has one row for each key, and it always replaces the stored one.

    Stored rows of other keys stay; days not in the batch are not rewritten.
    Writing any earlier batch again, or an empty batch, changes nothing.
    """
    keys = list(keys)
    columns = batch.columns
    latest = batch
    if order_by:
        latest = first_per_key(batch, keys, order_by, [c for c in columns if c not in keys], last=True)
    latest = latest.select(*columns)
    days = batch_days(latest, partition_by)
    if not days:
        return
    spark = batch.sparkSession
    stored = read_if_exists(spark, path, schema)
    if stored is None:
        merged = latest
    else:
        touched = stored.where(F.col(partition_by).isin(days))
        # The last by ``order_by`` is kept, and among equals the last by ``_place``.
        old, new = (1, 0) if order_by else (0, 1)
        both = touched.withColumn("_place", F.lit(old)).unionByName(latest.withColumn("_place", F.lit(new)))
        rest = [c for c in columns if c not in keys]
        merged = first_per_key(both, keys, [*order_by, "_place"], rest, last=True).select(*columns)
    # Rows stay spread over the tasks of the merge, so a large day is
    # written in parallel rather than by one task.
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).parquet(path)


def keep_earliest(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = ("index_dt", "mid"),
    order_by: Sequence[str] = ("ts",),
    partition_by: str = "index_dt",
    schema: str = DAILY_SCHEMA,
) -> list[str]:
    """Repair a daily table in place: keep the first whole row of each key; return the days rewritten.

    Only days that hold a repeated key are rewritten.
    """
    keys = list(keys)
    stored = spark.read.schema(schema).parquet(path)
    repeated = stored.groupBy(*keys).count().where("count > 1")
    days = [r[0] for r in repeated.select(partition_by).distinct().collect()]
    if days:
        day = F.col(partition_by)
        touched = stored.where(day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days)))
        first = first_per_key(touched, keys, order_by, [c for c in stored.columns if c not in keys])
        first.select(*stored.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_by
        ).parquet(path)
    return days


def replace_event_days(
    rows: DataFrame, path: str, first_dt: str, last_dt: str, partition_by: str = "index_dt", schema: str = DAILY_SCHEMA
) -> None:
    """Replace every stored row whose ``dt`` lies in the range by ``rows``, whatever folder it is filed in.

    Only folders that hold such rows, or get new ones, are rewritten; their rows of other event days stay.
    An interrupted repair is mended by running it again from the log.
    """
    spark = rows.sparkSession
    stored = spark.read.schema(schema).parquet(path)
    inside = F.coalesce(F.col("dt").between(first_dt, last_dt), F.lit(False))
    rows = materialize(rows.select(*stored.columns))
    days = batch_days(stored.where(inside).select(partition_by).union(rows.select(partition_by)), partition_by)
    # Read before the folders are overwritten.
    after = materialize(stored.where(F.col(partition_by).isin(days) & ~inside).unionByName(rows))
    after.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    # A folder that gets no row is not overwritten by that.
    for day in sorted(set(days) - set(batch_days(after, partition_by))):
        after.limit(0).drop(partition_by).write.mode("overwrite").parquet(f"{path}/{partition_by}={day}")


def compact_days(
    spark: SparkSession, path: str, out: str, partition_by: str = "index_dt", schema: str = DAILY_SCHEMA
) -> None:
    """Write every row of the table at ``path`` to the new folder ``out``, with few files for each day.

    Small days share a task; a day above the advisory partition size is split over several. The old files are
    left alone, so an interrupted run loses nothing: start it again with another folder, and let readers and
    writers change to ``out`` once it is complete.
    """
    rows = spark.read.schema(schema).parquet(path)
    rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(out)


def route_daily(records: DataFrame, processing_date: str | None = None) -> DataFrame:
    """Add ``index_dt``: the record's event day, or one given processing date for all."""
    index = F.col("dt") if processing_date is None else F.lit(processing_date)
    return records.withColumn("index_dt", index)


def write_daily(records: DataFrame, path: str, processing_date: str | None = None) -> None:
    """File activity records under one folder per day; a repeated device keeps its latest record."""
    upsert(route_daily(records, processing_date), path, ("index_dt", "mid"), ("ts",))
