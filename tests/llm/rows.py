"""Small made-up corpora for the tests: repeats, odd texts, repeated rows and clashing column names."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

WORDS = "the of and und der die la que un é漢 x9 tion ment heit ción".split()


def texts(n: int, seed: int) -> list[tuple[int, str | None]]:
    """Texts built from a few words, runs of one word and pieces of earlier texts, with a few nulls and blanks."""
    rnd = random.Random(seed)
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "a" * 3000), (5, "a b " * 600)]
    for i in range(6, n):
        words: list[str] = []
        while len(words) < rnd.randrange(1, 90):
            old = (rnd.choice(rows)[1] or "").split()
            cut = rnd.randrange(len(old) + 1)
            words += rnd.choice([[rnd.choice(WORDS)] * rnd.randrange(1, 9), old[cut : cut + 30], [rnd.choice(WORDS)], [rnd.choice(WORDS)]])
        rows.append((i, rnd.choice([" ", "\n", "  "]).join(words)))
    return rows


def table(spark, rows, parts: int = 5):
    """The rows over a few partitions, with columns whose names the operators use inside."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    return df.select("*", *[F.lit("mine").alias(c) for c in ("id", "row", "part", "code", "words", "score", "kept")])
