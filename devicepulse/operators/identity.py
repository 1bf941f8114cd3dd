"""Connected components of a graph, and identities over devices and users.

``connected`` turns any set of links into stars: every node ends up linked to the
smallest node of its component. Each round does two steps. In the first, every node
passes its larger neighbours on to its smallest one; in the second, it passes on its
smaller neighbours and itself. Chains shorten by a constant factor in a round, so the
rounds grow with the logarithm of a component's length.

A round reduces neighbours to a minimum with map-side aggregation and joins it back,
so a node with very many links is never gathered in one task. The links are
checkpointed after each round, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicepulse.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached. Links may repeat, point
    either way or join a node to itself; links with a null end are left out.
    """
    shared_dir(links.sparkSession)  # fails early when no shared checkpoint folder is configured
    real = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = real.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = (
        real.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        # Larger neighbours move to the smallest node around.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        moved = (
            both.join(least, "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        # Smaller neighbours, and the node itself, move to the smallest of them.
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        stars = (
            moved.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where(F.col("a") != F.col("b"))
            .distinct()
            .checkpoint()
        )
        # One row per round tells whether any link has changed.
        now = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if now == before:
            break
        before = now
    return nodes.join(stars, nodes["node"] == stars["a"], "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def components(edges: DataFrame) -> DataFrame:
    """``(mid, identity)`` for every device of ``edges`` (columns mid, uid)."""
    first = edges.groupBy("uid").agg(F.min("mid").alias("b"))
    links = edges.join(first, "uid").select(F.col("mid").alias("a"), "b").distinct()
    return connected(links).select(F.col("node").alias("mid"), F.col("component").alias("identity"))


def identity_groups(edges: DataFrame) -> DataFrame:
    """Per linked device: its identity (smallest mid of its component), devices and users."""
    shared_dir(edges.sparkSession)
    links = edges.select("mid", "uid").distinct().checkpoint()
    ids = components(links)
    devices = ids.groupBy("identity").agg(F.count("*").alias("devices"))
    users = (
        links.join(ids, "mid")
        .select("identity", "uid")
        .distinct()
        .groupBy("identity")
        .agg(F.count("*").alias("users"))
    )
    return ids.join(devices, "identity").join(users, "identity").select("mid", "identity", "devices", "users")
