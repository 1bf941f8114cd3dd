from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from devicepulse.llm.manifest import folded, leaf_digest, manifest, proof_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, arity):
    """The top digest and each node's siblings, as (before, after) level by level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), arity)
        for a in runs:
            for k in range(a, min(a + arity, len(nodes))):
                for i in under[k]:
                    paths[i].append(("".join(nodes[a:k]), "".join(nodes[k + 1 : a + arity])))
        under = [sum(under[a : a + arity], []) for a in runs]
        nodes = [sha("".join(nodes[a : a + arity])) for a in runs]
    return nodes[0], paths


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_proofs_match_a_plain_tree(spark, arity):
    sizes = {None: 9, "": 2, "en": 70, "Z": 8, "ä": 1}
    rows = [(k * 31 % 101, name, sha(f"{name}{k}")) for name, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "key long, kind string, leaf string").withColumns({c: F.lit("mine") for c in ("tree", "place", "size", "node")})
    out = manifest(df, "leaf", "key", "kind", arity)
    out = out.select("key", "kind", "leaf", "tree", "subroot", "root", "path", proof_digest(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("top"))
    got = {(r.kind, r.key): r for r in out.collect()}
    assert len(got) == len(rows)
    names = sorted(sizes, key=lambda v: (v is not None, (v or "").encode()))
    trees = {v: climb([leaf for _, name, leaf in sorted(rows, key=lambda r: r[0]) if name == v], arity) for v in names}
    root, crown = climb([trees[v][0] for v in names], arity)
    for name, above in zip(names, crown, strict=True):
        for key, path in zip(sorted(k for k, v, _ in rows if v == name), trees[name][1], strict=True):
            r = got[name, key]
            assert (r.subroot, r.root, r.top, r.tree) == (trees[name][0], root, root, "mine")
            assert [tuple(level) for level in r.path] == path + above
            assert r.proof == sha("".join(b + a for b, a in path + above))


def test_leaves_state_lengths_and_nulls(spark):
    df = spark.createDataFrame([(12, "Ü", None), (None, "", "x")], "a long, b string, c string")
    got = [r[0] for r in df.select(leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("2:122:Ü-"), sha("-0:1:x")]


def test_repeated_rows_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, None, sha("a"))] * 20 + [(1, None, sha("b"))] * 3, "key long, kind string, leaf string")
    got = manifest(df, "leaf", "key", "kind").withColumn("top", folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 23 and {r.top for r in got} == {got[0].root}
    assert manifest(df.limit(0), "leaf", "key", "kind").count() == 0
