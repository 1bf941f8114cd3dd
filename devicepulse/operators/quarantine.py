"""Quarantine of messages that cannot be used, keyed on their log coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from devicepulse.functions.events import decode_log, utc_day_of_timestamp

REJECT_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value", "reject_reason"]
REJECT_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, key string, value string, "
    "reject_reason string, topic string, arrival_dt string"
)
MESSAGE_KEY = ["topic", "partition", "offset"]


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        # A folder holding no data files yet reads as nothing written.
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def rejects_of(log: DataFrame) -> DataFrame:
    """Rejected messages with their reason, one row per (topic, partition, offset)."""
    decoded = decode_log(log, keep=("topic", "partition", "offset", "timestamp", "key", "value"))
    bad = decoded.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
    return bad.dropDuplicates(MESSAGE_KEY)


def write_rejects(log: DataFrame, path: str) -> None:
    """Append the log's rejected messages to the quarantine table at ``path``."""
    append_rejects(rejects_of(log), path)


def append_rejects(bad: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Append rejected rows (``REJECT_COLUMNS``) to the quarantine table at ``path``, by topic and UTC arrival day.

    Idempotent on (topic, partition, offset): messages already quarantined
    are not written again, so a replayed batch adds nothing. Copies of a message
    share its arrival time, so the check reads only the batch's arrival days; ``days``
    has them where the caller knows them.
    """
    spark = bad.sparkSession
    arrival = utc_day_of_timestamp(F.col("timestamp"))
    bad = bad.select(*REJECT_COLUMNS, arrival.alias("arrival_dt")).dropDuplicates(MESSAGE_KEY)
    existing = read_if_exists(spark, path, REJECT_SCHEMA)
    if existing is not None:
        if days is None:
            days = [r[0] for r in bad.select("arrival_dt").distinct().collect()]
        bad = bad.join(existing.where(F.col("arrival_dt").isin(days)).select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    bad.write.mode("append").partitionBy("topic", "arrival_dt").parquet(path)
