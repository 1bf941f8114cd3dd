"""First-per-key, distinct sets and anti-filters.

First-per-key is ``row_number() == 1`` over the key, which Spark plans with
a partial ``WindowGroupLimit`` before the shuffle: each map task keeps only
its first row per key, so a hot key (one device holding a third of a day's
rows) is cut to one row per map task before it is sent anywhere, and the
final window sees at most one row per key from each task. Copies of a
message have equal values, so any of them is the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("timestamp", "partition", "offset")
EVENT_TIME_ORDER = ("ts", "partition", "offset")
# Bytes of keys that are broadcast.
SMALL_KEYS = 32 << 20
# Messages that one task compares as whole rows.
TASK_MESSAGES = 1 << 20


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ARRIVAL_ORDER,
    columns: Sequence[str] | None = None,
    last: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or, with ``last``, largest) ``order_by``.

    Returns ``keys`` plus ``columns`` (default: every other column). Rows
    tied on the whole ordering are interchangeable only if they are copies;
    add a unique column to ``order_by`` otherwise.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order = [F.col(c).desc_nulls_last() if last else F.col(c).asc_nulls_first() for c in order_by]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).select(*keys, *columns)


def few_keys(df: DataFrame, keys: Sequence[str] = ("dt", "mid"), limit: int = SMALL_KEYS) -> bool:
    """Whether the keys of ``df`` take so few bytes that every executor can hold them."""
    size = sum((F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)) for k in keys), F.lit(16 * len(keys)))
    return (df.agg(F.sum(size)).first()[0] or 0) <= limit


def drop_seen(df: DataFrame, seen: DataFrame, keys: Sequence[str] = ("dt", "mid"), few: bool | None = None) -> DataFrame:
    """Rows of ``df`` whose ``keys`` do not occur in ``seen`` (exact match).

    ``df`` should be stored, or cheap to read again. If its keys are few, they are sent to where ``seen`` is read and
    looked up there, so ``seen`` is not shuffled, however large it is. Otherwise both are shuffled on the keys.
    ``few`` is the answer of ``few_keys``, where the caller has it already.
    """
    keys = list(keys)
    seen = seen.select(*keys)
    if few_keys(df, keys) if few is None else few:
        # At most as many keys as ``df`` has.
        seen = F.broadcast(seen.join(F.broadcast(df.select(*keys)), keys, "left_semi").distinct())
    return df.join(seen, on=keys, how="left_anti")


def active_set(
    events: DataFrame, stored: DataFrame | None = None, keys: Sequence[str] = ("dt", "mid")
) -> DataFrame:
    """Union of the distinct day/device pairs of ``events`` and of a stored set."""
    keys = list(keys)
    pairs = events.select(*keys)
    if stored is not None:
        pairs = pairs.unionByName(stored.select(*keys))
    return pairs.distinct()


def dedup_messages(
    log: DataFrame, keys: Sequence[str] = ("topic", "partition", "offset"), count: int | None = None
) -> DataFrame:
    """One row per stored message: collapses archived copies, keeps producer retries.

    Copies share every value, so the kept row is exactly the message. With ``count``, the number of rows of ``log``,
    more tasks share a larger log, so that none gets much more than ``TASK_MESSAGES``.
    """
    if count is not None:
        least = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        log = log.repartition(max(least, -(-count // TASK_MESSAGES)), *keys)
    return log.dropDuplicates(list(keys))
