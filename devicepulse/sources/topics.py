"""Topics: a partitioned log of string messages, read and written as DataFrames.

Two backends share one row shape, that of Spark's Kafka source:
``key, value, topic, partition, offset, timestamp, timestampType``.

* ``kafka``   -- a live cluster through Spark's Kafka connector (the
  ``spark-sql-kafka`` package must be on the classpath).
* ``parquet`` -- an archived topic: a Parquet file or folder of files with
  those columns. Publishing appends files; a stream picks up new files.

Positions are per (topic, partition) offsets. A start position is given
per partition; on the Parquet backend it becomes a filter against a literal
map, so it costs no join and no shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.operators.offsets import from_offsets, log_end, offsets_map
from devicepulse.operators.quarantine import read_if_exists

LOG_SCHEMA = (
    "key string, value string, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
SCAN_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
# Kafka's startingOffsets codes for a partition without a saved offset.
LATEST = -1
EARLIEST = -2


@dataclass
class TopicLog:
    """Where a topic lives: ``backend`` is 'parquet' (with ``path``) or 'kafka' (with ``options``).

    ``partitions`` is the number of the topic's partitions, where known. Then a reader whose partitions all have a
    saved offset starts without looking for others in the log.
    """

    backend: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)
    partitions: int | None = None

    # --- reading ------------------------------------------------------------

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """All stored messages (of one topic, if given) as a batch DataFrame."""
        if self.backend == "kafka":
            reader = spark.read.format("kafka").options(**self.options)
            if topic:
                reader = reader.option("subscribe", topic)
            return _kafka_rows(reader.option("startingOffsets", "earliest").load())
        df = spark.read.schema(LOG_SCHEMA).parquet(self.path).select(*LOG_COLUMNS)
        return df.where(F.col("topic") == F.lit(topic)) if topic else df

    def read_stream(
        self,
        spark: SparkSession,
        topic: str | None,
        starting: dict[int, int] | str = "earliest",
        max_files_per_trigger: int | None = None,
        group_id: str | None = None,
    ) -> DataFrame:
        """The topic as a stream, starting per partition at ``starting`` (inclusive).

        ``starting`` is 'earliest', 'latest' or a map from partition to
        offset. For Kafka a map must name every partition; use ``LATEST`` or
        ``EARLIEST`` for partitions without a saved offset. On the Parquet
        backend 'latest' is the end at the time of the call: a job that is
        restarted from its checkpoint must pass the map it took at its first
        start (``plans.pipeline.dau_stream_job`` saves it beside the
        checkpoint), or rows stored while it was stopped would be skipped.
        """
        if self.backend == "kafka":
            reader = spark.readStream.format("kafka").options(**self.options)
            reader = reader.option("subscribe", topic) if topic else reader
            if group_id:
                reader = reader.option("groupIdPrefix", group_id)
            if isinstance(starting, dict):
                reader = reader.option("startingOffsets", json.dumps({topic: {str(p): o for p, o in starting.items()}}))
            else:
                reader = reader.option("startingOffsets", starting)
            return _kafka_rows(reader.load())
        reader = spark.readStream.schema(LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(_stream_path(self.path)).select(*LOG_COLUMNS)
        if topic:
            stream = stream.where(F.col("topic") == F.lit(topic))
        if isinstance(starting, dict):
            return from_offsets(stream, starting)
        if starting == "latest":
            # Partitions created after the start are read from their beginning.
            return from_offsets(stream, self.end_offsets(spark, topic), default_start=0)
        return stream

    def end_offsets(self, spark: SparkSession, topic: str, without: Iterable[int] = ()) -> dict[int, int]:
        """Largest stored offset + 1 of each partition not in ``without``: one value per partition, to the driver."""
        known = sorted(without)
        if self.partitions is not None and set(known) >= set(range(self.partitions)):
            return {}
        return offsets_map(log_end(self.read(spark, topic).where(~F.col("partition").isin(known))), "log_end")

    def resume_offsets(self, spark: SparkSession, topic: str, saved: DataFrame) -> dict[int, int]:
        """Where a consumer group goes on: its saved offsets (``next_offset``), and the log end of other partitions."""
        known = offsets_map(saved, "next_offset")
        if self.backend == "kafka":
            return {p: LATEST for p in range(self.partitions or 0)} | known
        return self.end_offsets(spark, topic, known) | known

    # --- writing ------------------------------------------------------------

    def publish(
        self, messages: DataFrame, topic: str, partitions: int = 8, batch_key: str | None = None
    ) -> None:
        """Append ``messages`` (``value`` and optionally ``key``) to ``topic``.

        Kafka assigns partitions and offsets itself. On the Parquet backend a
        keyed message goes to ``pmod(xxhash64(key), partitions)``, so equal
        keys share a partition; unkeyed messages are spread round-robin.
        Offsets follow those of earlier publishes and are distinct, with gaps.

        Each publish lands in its own folder ``publish_batch=<batch_key>``
        (a fresh key by default); publishing again under the same key
        replaces that folder, which makes a replayed stream batch idempotent.
        """
        has_key = "key" in messages.columns
        key = F.col("key").cast("string") if has_key else F.lit(None).cast("string")
        rows = messages.select(key.alias("key"), F.col("value").cast("string").alias("value"))
        if self.backend == "kafka":
            rows.withColumn("topic", F.lit(topic)).write.format("kafka").options(**self.options).save()
            return
        batch_key = batch_key or uuid.uuid4().hex
        by_key = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))
        spread = F.pmod(F.col("seq"), F.lit(partitions))
        rows.withColumn("seq", F.monotonically_increasing_id()).select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            F.when(F.col("key").isNotNull(), by_key).otherwise(spread).cast("int").alias("partition"),
            (F.col("seq") + F.lit(self._free_offset(messages.sparkSession, topic, batch_key))).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/publish_batch={batch_key}")

    def _free_offset(self, spark: SparkSession, topic: str, batch_key: str) -> int:
        """An offset above all that other publishes gave to messages of ``topic``."""
        stored = read_if_exists(spark, self.path, f"{LOG_SCHEMA}, publish_batch string")
        if stored is None:
            return 0
        others = stored.where((F.col("topic") == topic) & ~F.col("publish_batch").eqNullSafe(F.lit(batch_key)))
        last = others.agg(F.max("offset")).first()[0]
        return 0 if last is None else last + 1


def _kafka_rows(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def _stream_path(path: str) -> str:
    """The file stream source needs a folder or a glob: a single file becomes a one-file glob."""
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path
