"""Daily-active-device processing on Spark DataFrames and Structured Streaming.

The package turns an archived or live topic of JSON app events into daily
activity tables: it decodes and validates the events, derives event day and
hour, keeps the first event per device and day, writes replay-safe daily
tables, tracks consumer offsets, and computes the activity metrics built on
top of them.

Layout:

* ``functions`` -- column expressions: JSON decoding, event time, row JSON.
* ``sources``   -- topic logs (Parquet archive or Kafka), tables, JDBC.
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, offsets,
  upserts, metrics, sketches, identity graphs).
* ``streaming`` -- Structured Streaming jobs with checkpointed state.
* ``plans``     -- named jobs over the activity tables, one function per job.
"""

__version__ = "0.1.0"
