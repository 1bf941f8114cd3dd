"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

Rows are leaves, in order of their key within their group. Runs of ``arity`` neighbours are digested to a
parent, level by level, until each group has one digest, its subroot. The subroots, in order of their groups,
are digested in the same way to the root.

At each level the first node of every run asks for its siblings by their computed places, in one equijoin,
and emits the parent. A parent keeps the digests of its run, from which the proofs of the rows below are
joined on the way back down. So a proof costs a few joins on places, and no task holds a group.

All digests are lower-case hexadecimal SHA-256 of the concatenated inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicepulse.llm.numbering import numbered
from devicepulse.session import materialize

#: For each level from the leaf up, the digests of its run that stand before and after it.
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings along a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def sibling_places(place: Column, arity: int) -> list[Column]:
    """Places of the siblings of a run's first node."""
    if arity == 2:
        return [place.bitwiseXOR(F.lit(1))]
    return [place + F.lit(slot) for slot in range(1, arity)]


def parents_of(nodes: DataFrame, arity: int) -> DataFrame:
    """One level up: ``tree``, ``place``, ``size``, ``node`` and the ``run`` of digests under each parent.

    ``nodes`` has ``tree``, ``place`` (from 0), ``size`` (nodes of the tree at this level) and ``node``.
    """
    first = nodes.where(F.col("place") % arity == 0)
    asked = first.select("tree", "place", F.explode(F.array(*sibling_places(F.col("place"), arity))).alias("sibling"), "size")
    siblings = nodes.select("tree", F.col("place").alias("sibling"), F.col("node").alias("digest"))
    found = asked.where(F.col("sibling") < F.col("size")).join(siblings, ["tree", "sibling"])
    own = first.select("tree", "place", F.col("place").alias("sibling"), "size", F.col("node").alias("digest"))
    runs = (
        found.select(own.columns)
        .unionByName(own)
        .groupBy("tree", "place", "size")
        .agg(F.array_sort(F.collect_list(F.struct("sibling", "digest")))["digest"].alias("run"))
    )
    return runs.select(
        "tree",
        F.floor(F.col("place") / arity).alias("place"),
        F.ceil(F.col("size") / arity).alias("size"),
        digest(F.array_join("run", "")).alias("node"),
        "run",
    )


def levels_of(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The leaves, their parents, and so on, until every tree has one node. A finished tree stays at its level."""
    levels = [leaves]
    while not (open_trees := levels[-1].where("size > 1")).isEmpty():
        levels.append(materialize(parents_of(open_trees, arity)))
    return levels


def tops_of(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree, as ``tree`` and ``node``."""
    return reduce(DataFrame.union, [nodes.where("size = 1").select("tree", "node") for nodes in levels])


def with_paths(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The lowest level with the ``path`` from each node up.

    ``tops`` has, for each ``tree``, the path on from its last node, and columns that all nodes of the tree get.
    """
    more = [c for c in tops.columns if c not in ("tree", "path")]
    slot = (F.col("place") % arity).cast("int")
    own = F.struct(
        F.array_join(F.slice("_run", F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice("_run", slot + 2, F.lit(arity)), "").alias("after"),
    )
    above = None
    for nodes in reversed(levels):
        known = nodes.where("size = 1").join(tops, "tree")
        if above is not None:
            parents = above.select("tree", F.col("place").alias("_up"), F.col("run").alias("_run"), F.col("path").alias("_path"), *more)
            below = nodes.where("size > 1").withColumn("_up", F.floor(F.col("place") / arity)).join(parents, ["tree", "_up"])
            known = known.unionByName(below.withColumn("path", F.concat(F.array(own), "_path")).drop("_up", "_run", "_path"))
        above = known
    return above


def manifest(rows: DataFrame, leaf: str, key: str, group: str, arity: int = 8) -> DataFrame:
    """Digest all rows to one root, and give each its ``subroot``, ``root`` and ``path`` to the root.

    ``rows`` has the leaves' digests in the column ``leaf``; its other columns are kept, so leave long texts out.
    Groups are ordered as bytes, with null first. Rows with a null key come first in their group; rows that
    repeat a key are ordered by their digest. An empty table gives an empty result. A column of ``rows`` named
    ``subroot``, ``root`` or ``path`` stands beside the new one.
    """
    name = F.col(f"`{group}`").cast("string")
    leaves = materialize(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
            F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
            F.col(f"`{key}`").alias("key"),
            F.col(f"`{leaf}`").alias("node"),
        )
    )
    leaves = numbered(leaves, [F.col("key").asc_nulls_first(), F.col("node")], "tree", "place", "size")
    levels = levels_of(materialize(leaves.drop("key")), arity)

    subroots = tops_of([nodes.select("tree", "size", "node") for nodes in levels]).withColumnsRenamed({"tree": "of", "node": "subroot"})
    forest = numbered(materialize(subroots.withColumn("tree", F.lit(""))), [F.col("of")], "tree", "place", "size")
    forest = levels_of(materialize(forest.withColumn("node", F.col("subroot"))), arity)
    root = tops_of(forest).select(F.lit("").alias("tree"), F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    crown = with_paths(forest, root, arity).select(F.col("of").alias("tree"), "subroot", "root", "path")
    return with_paths(levels, materialize(crown), arity).select("row.*", "subroot", "root", "path")
