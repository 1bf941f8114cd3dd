"""Database reads through Spark's JDBC source.

``read_query`` runs one SQL statement and returns every row with the names
and types the database reports. ``read_partitioned`` splits a table read on
a numeric column into parallel ranges: Spark's range partitioning sends
rows below the lower bound to the first range, rows above the upper bound
to the last, and null keys to the first, so the result is exactly the rows
of one plain read whatever the bounds are.

Connection settings are passed per call (``url`` plus ``user``,
``password``, ``driver`` and other JDBC options); nothing is read from
global configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, sql: str, **options: str) -> DataFrame:
    """Every row of ``sql`` (no bind parameters) as a DataFrame, in one JDBC partition."""
    return spark.read.format("jdbc").option("url", url).option("query", sql).options(**options).load()


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    ranges: int,
    fetch_size: int = 10000,
    **options: str,
) -> DataFrame:
    """All rows of ``table`` read in ``ranges`` parallel ranges of the numeric ``column``.

    ``table`` may also be a parenthesised subquery with an alias, which is how
    a query is read in parallel (the ``query`` option cannot be combined with
    range partitioning).
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(ranges))
        .option("fetchsize", str(fetch_size))
        .options(**options)
        .load()
    )
