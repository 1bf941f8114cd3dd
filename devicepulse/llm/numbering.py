"""Number the rows of a table in order, without gathering a group or the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicepulse.session import materialize

#: ``monotonically_increasing_id`` holds the partition above so many bits, and the row's place in it below.
PLACE_BITS = 33


def numbered(rows: DataFrame, order: list[Column], group: str, number: str, size: str) -> DataFrame:
    """Add ``number``, the row's place by ``order`` among those with the same ``group``, and ``size``, how many they are.

    Numbers start from 0. A group may be of any size and has a value, not null. Rows that tie on ``order`` are
    numbered in any order. ``rows`` should be stored, as the sort reads them twice. The columns ``_at``, ``_part``,
    ``_first`` and ``_before`` are used inside.
    """
    keys = ["_part", group]
    ordered = rows.orderBy(group, *order)
    # Stored, so that every later reading finds the same partitions.
    placed = materialize(ordered.withColumn("_at", F.monotonically_increasing_id())).withColumn(
        "_part", F.shiftright("_at", PLACE_BITS)
    )
    runs = placed.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns(
        {"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), size: F.sum("_n").over(whole)}
    ).drop("_n")
    # A run is what one partition holds of one group, so no key of this join is frequent.
    return placed.join(runs, keys).withColumn(number, F.col("_at") - F.col("_first") + F.col("_before")).drop(
        "_at", "_part", "_first", "_before"
    )
