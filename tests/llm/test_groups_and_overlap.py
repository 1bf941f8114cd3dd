from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from devicepulse.llm.benchmark_overlap import benchmark_hits
from devicepulse.llm.simhash_groups import fingerprints, forest, near_groups
from devicepulse.llm.spot_signatures import edited_likeness, likeness, spot_chains
from llm.rows import table, texts
from pyspark.sql import functions as F


def roots(keys, linked):
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in keys:
        for b in keys:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in keys}


def test_simhash_groups_match_brute_force(spark):
    rows = texts(150, 3)
    codes = {}
    for key, text in rows:
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        codes[key] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    want = roots(list(codes), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 4)
    got = near_groups(fingerprints(table(spark, rows))).collect()
    assert {r.doc_id: (r.code % 2**64, r.component_id) for r in got} == {k: (codes[k], want[k]) for k in codes}


def test_large_files_are_joined_whole():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 3, dtype=np.uint64)
    codes = np.unique(np.concatenate([b ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) for b in base]))
    child, parent = forest(codes, 4)
    assert len(child) == len(codes) - 3
    assert len(set(child.tolist())) == len(child)
    one = forest(codes[:1], 4)
    assert len(one[0]) == 0


def test_benchmark_hits_match_brute_force(spark):
    rows = texts(120, 5)
    items = [(str(k), t) for k, t in texts(30, 6)] + [("short", "the of"), ("cut", " ".join((rows[40][1] or "").split()[:14]))]
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows = defaultdict(set)
    for key, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(key)
    got = benchmark_hits(table(spark, rows), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(got) == len(rows)
    texts_of = dict(rows)
    for r in got:
        w, hit, found = words(texts_of[r.doc_id]), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if keys := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= keys
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))


def test_edited_texts_stay_alike(spark):
    rows = [(k, t) for k, t in texts(60, 8)]
    got = {r.doc_id: r for r in edited_likeness(table(spark, rows)).collect()}
    keys = sorted(got, reverse=True)
    text = {k: t or "" for k, t in rows}
    for key, after in zip(keys, keys[1:] + keys[:1], strict=True):
        n = len(text[key]) // 3
        assert got[key].edited == text[key][: len(text[key]) - n] + text[after][:n]
        assert 0 <= got[key].near_next <= 1
        if got[key].edited == text[key]:
            assert got[key].near_edited == 1 and got[key].fingerprint == got[key].edited_fingerprint


def plain_chains(text, common):
    """The chains of a text as word triples, by a plain loop."""
    words = re.findall(r"[^\W_]+", (text or "").lower()) or [""]
    content, spots, after = [], [], True
    for w in words:
        if w in common:
            after = True
        else:
            spots += [len(content)] if after else []
            content.append(w)
            after = False
    if not content or (len(words) - len(content)) * 20 < len(words):
        content, spots = words, range(len(words))
    return {tuple(content[i : i + 3]) for i in spots}


def test_chains_and_likeness_match_a_plain_loop(spark):
    common = ["the", "of", "and", "la", "une"]
    rows = [(k, t) for k, t in texts(90, 21)] + [(200, "of the house green door opens"), (201, "the house green door opens of the")]
    df = table(spark, rows).withColumn("chains", spot_chains(F.col("text"), common)).select("doc_id", "text", "chains")
    got = {r.doc_id: r for r in df.collect()}
    want = {k: plain_chains(t, common) for k, t in rows}
    assert {k: len(r.chains) for k, r in got.items()} == {k: len(v) for k, v in want.items()}
    assert got[200].chains == got[201].chains
    other = df.toDF("other", "text2", "chains2").where("other % 10 = 0")
    for r in df.join(other).select("doc_id", "other", likeness(F.col("chains"), F.col("chains2")).alias("like")).collect():
        a, b = want[r.doc_id], want[r.other]
        assert abs(r.like - len(a & b) / len(a | b)) < 1e-12


def test_texts_in_any_language_are_fingerprinted_whole(spark):
    """Made-up words stand for languages; one text alone has its own, and all open alike."""
    rnd = random.Random(3)
    prose = lambda name: " ".join(f"{name}{rnd.randrange(5 if k % 2 else 2000)}" for k in range(120))
    rows = [(i, f"same three words {prose('ka')}") for i in range(300)] + [(i, f"same three words {prose(f'zu{i}x')}") for i in (300, 301)]
    got = {r.doc_id: r for r in edited_likeness(table(spark, rows)).collect()}
    assert min(len(r.fingerprint.split(",")) for r in got.values()) > 30
    assert got[301].near_next < 0.1 and got[299].near_next < 0.1
    assert 0.3 < got[301].near_edited < 1 and 0.3 < got[299].near_edited < 1


def test_empty_tables(spark):
    empty = table(spark, [])
    assert near_groups(fingerprints(empty)).count() == 0
    assert edited_likeness(empty).count() == 0
    assert benchmark_hits(empty, spark.createDataFrame([], "item_id string, text string")).count() == 0
