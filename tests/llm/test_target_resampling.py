from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from devicepulse.llm.checksums import crc32_spans
from devicepulse.llm.target_resampling import resample
from llm.rows import table, texts


def test_checksums_match_zlib():
    rnd = random.Random(1)
    data = rnd.randbytes(200_000)
    cuts = [sorted(rnd.sample(range(len(data)), 2)) for _ in range(50)]
    cuts += [(a, a + n) for a in range(0, 9000, 450) for n in (1, 2, 63, 64, 65, 127, 128, 129, 4096)]
    starts, ends = np.array(cuts).T
    got = crc32_spans(np.frombuffer(data, np.uint8), starts, ends)
    assert got.tolist() == [zlib.crc32(data[a:b]) for a, b in cuts]


def runs(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode()
    w = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(w), [zlib.crc32(b" ".join(w[i : i + k])) % 10000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]


def expected(rows, target, percent):
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(runs(text)[1])
    for text in target:
        t.update(runs(text)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out, long = {}, []
    for key, text in rows:
        n, found = runs(text)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(found), weight, score, None]
        if n >= 20:
            long.append((-score, key))
    for rank, (_, key) in enumerate(sorted(long)[: len(long) * percent // 100], 1):
        out[key][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_draw_matches_brute_force(spark):
    rows = texts(300, 11) + [(1000, "Ü" * 900 + " x " * 40)]
    target = [t for _, t in texts(20, 12)]
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 40, 100):
        got = resample(table(spark, rows), goal, percent).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows, target, percent)


def test_repeated_rows_and_empty_tables(spark):
    goal = spark.createDataFrame([("the of and",)], "text string")
    got = resample(table(spark, [(7, "the of " * 20)] * 50 + [(None, "x " * 30)] * 2), goal, 50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 27))
    assert resample(table(spark, []), goal).count() == 0
    assert resample(table(spark, rows := texts(30, 2)), goal.limit(0)).count() == len(rows)
