"""Draw the texts of a corpus that resemble a target, by importance resampling on hashed word runs.

Each run of one to three words falls into a bucket by its CRC-32. A bucket's gain is the log ratio of its share in
the target to its share in the corpus; a text's weight is the sum over its runs. With Gumbel noise added, the
highest scores are a draw without replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicepulse.llm.benchmark_overlap import WORD
from devicepulse.llm.checksums import crc32_spans
from devicepulse.llm.numbering import numbered
from devicepulse.llm.textblocks import LOWER, flat, map_slices, slices, spans, with_key
from devicepulse.session import materialize

BUCKETS = 10_000
LONGEST = 3
#: Scores are whole numbers of this part of one.
UNIT = 1000


def run_buckets(column: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run: the row and the bucket of every run of so many words in a column of texts."""
    data, offsets = flat(column)
    data = LOWER[data]
    inside = WORD[data]
    starts, ends, first = spans(inside, offsets)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    # Words joined by one space. Where the next text follows a word at once there is none, and no run goes on.
    keep = inside.copy()
    keep[ends[ends < len(data)]] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    joined = np.where(inside, data, np.uint8(0x20))[keep]
    starts, ends = place[starts], place[ends]
    for more in range(min(LONGEST, len(row))):
        same = np.flatnonzero(row[: len(row) - more] == row[more:])
        yield row[same], crc32_spans(joined, starts[same], ends[same + more]) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Each task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                for _, bucket in run_buckets(part.column(0), buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used.astype(np.int32), "n": total[used]})

    rows = texts.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for r in rows:
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the corpus, in whole units."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))
    return np.array([math.floor(UNIT * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in whole units, from a hash of the key; a null key counts as an empty one."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(hashed, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-F.log(-F.log(uniform)) * float(UNIT))


def weigh(rows: DataFrame, gains: np.ndarray, keys: list[str], text: str = "text") -> DataFrame:
    """For each row its ``keys``, ``n_words``, ``n_features`` (its word runs) and ``weight``, the sum of their gains."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, words = batch.num_rows, None
        runs, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for row, bucket in run_buckets(batch.column(len(keys)), len(gains)):
            count = np.bincount(row, minlength=n)
            words = count if words is None else words
            runs += count
            # Sums of whole numbers below 2^53 are exact in doubles.
            weight += np.bincount(row, gains[bucket], n).astype(np.int64)
        made = [runs if words is None else words, runs, weight]
        return pa.record_batch([*batch.columns[: len(keys)], *map(pa.array, made)], [*keys, "n_words", "n_features", "weight"])

    picked = rows.select(*[F.col(f"`{c}`") for c in keys], F.col(f"`{text}`"))
    return map_slices(picked, work, with_key(rows, keys, "n_words long, n_features long, weight long"), text)


def resample(
    corpus: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every text of ``corpus`` by its likeness to those of ``target`` and draw ``percent`` of them.

    Only texts of ``least_words`` words or more are counted and drawn. Returns for each row the key, ``n_features``,
    ``weight``, ``score`` and ``rank``: 1 for the highest score, null if not drawn. Equal scores go by the smaller
    key, null first; rows equal in both are ranked in any order. A null text has no words and weight 0, as has every
    text if the target and the corpus are both empty. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(corpus, text), bucket_counts(target, text))
    weighed = weigh(corpus, gains, [key], text).withColumn("score", F.col("weight") + noise(F.col(f"`{key}`"), seed))
    scored = materialize(weighed.withColumn("row", F.monotonically_increasing_id()))
    long_enough = F.col("n_words") >= least_words
    # A score that a little more than the drawn texts reach: only those are sorted.
    reach = 1 - percent / 100 - 0.001
    total, bound = scored.where(long_enough).agg(F.count("*"), F.percentile_approx("score", max(reach, 0.0), 10_000)).first()
    drawn = total * percent // 100
    columns = [F.col(f"`{key}`"), "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = long_enough & (F.col("score") >= bound)
    order = [F.desc("score"), F.col(f"`{key}`").asc_nulls_first(), F.col("row")]
    ranked = numbered(scored.where(high).withColumn("all", F.lit(0)), order, "all", "before", "size")
    rank = F.when(F.col("before") < drawn, F.col("before") + 1)
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~high).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
