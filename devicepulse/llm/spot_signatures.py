"""Fingerprint texts by spot signatures, compare fingerprints, and find texts with like ones.

A spot is a content word that follows a common word, or that opens the text. With the
next two content words it forms a chain; a text's fingerprint is the set of its
chains. Navigation, lists and other text without common words leave few spots, so the
running prose decides. Everything is built from SQL functions.

The common words are those that stand in most texts of the corpus, whatever its languages.
A text that has hardly any of them, such as one in a rare language, has a spot at every word.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicepulse.session import materialize

#: So many words count as common.
COMMON_WORDS = 200
#: A text with less than one common word in so many has a spot at every word.
SPARSE = 20
SPOT = "\x01"


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; a text without any has one empty word."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")


def common_words(texts: DataFrame, text: str = "text", limit: int = COMMON_WORDS) -> list[str]:
    """The words that stand in most texts; of equally frequent ones the first in order."""
    words = texts.select(F.explode(F.array_distinct(words_of(F.col(text)))).alias("word")).where("word != ''")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit)
    return sorted(r.word for r in top.collect())


def spot_chains(text: Column, common: list[str], chain: int = 3) -> Column:
    """The set of a text's chains, as sorted 64-bit hashes of content words. A text without words has one empty chain."""

    def marked(words: Column) -> Column:
        # Common words become marks on the next content word; those at the end stand alone and go.
        marks = F.transform(words, lambda w: F.when(w.isin(common), SPOT).otherwise(w)) if common else words
        joined = F.concat(F.lit(SPOT), F.replace(F.array_join(marks, " "), F.lit(SPOT + " "), F.lit(SPOT)))
        content = F.filter(F.split(joined, " "), lambda w: F.ltrim(w, F.lit(SPOT)) != "")
        every = F.transform(words, lambda w: F.concat(F.lit(SPOT), w))
        sparse = lambda c: (F.size(c) == 0) | ((F.size(words) - F.size(c)) * SPARSE < F.size(words))
        return once(content, lambda c: F.when(sparse(c), every).otherwise(c))

    return F.array_sort(F.array_distinct(chains_of(once(words_of(text), marked), chain)))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is evaluated once, however often it is named."""
    return F.element_at(F.transform(F.array(value), use), 1)


def chains_of(content: Column, chain: int) -> Column:
    """Hashes of the chains that start at marked words, without the marks; ``content`` is evaluated once."""

    def hashed(words: Column) -> Column:
        def chain_at(bare: Column) -> Column:
            follows = lambda i: [F.get(bare, i + F.lit(k)) for k in range(chain)]
            return F.transform(words, lambda w, i: F.when(w.startswith(SPOT), F.xxhash64(*follows(i))))

        return once(F.transform(words, lambda w: F.ltrim(w, F.lit(SPOT))), chain_at)

    return F.array_compact(once(content, hashed))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def printed(chains: Column) -> Column:
    """A fingerprint as text: the hashes in order, in hexadecimal."""
    return F.array_join(F.transform(chains, F.hex), ",")


def edited_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text", share: int = 3) -> DataFrame:
    """How alike each text stays to itself when its end is overwritten, and how alike it is to the next text.

    Of every text the last ``1/share`` of its characters is replaced by as many (or all) from the
    start of the next text in descending order of the key; after the last comes the first.

    Returns for each row the key, ``n_chars``, ``edited`` (the edited text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text counts as empty. Of rows
    that repeat a key each has the next as neighbour; null keys come last. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    common = common_words(rows)
    # Neighbours meet in ranges of keys; the first text of a range follows the last one of the range above.
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx("id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0]
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    place = F.when(F.col("id").isNull(), -1).otherwise(F.size(F.filter(cuts, lambda c: c <= F.col("id"))))
    rows = rows.withColumn("range", place)
    # One row for each range: few enough to broadcast, whatever the number of texts.
    firsts = rows.groupBy("range").agg(F.max("id").alias("first")).withColumnRenamed("range", "of")
    tops = (
        rows.join(F.broadcast(firsts), (F.col("range") == F.col("of")) & F.col("id").eqNullSafe(F.col("first")))
        .groupBy("range")
        .agg(F.max("text").alias("top"))
    )
    order, everything = Window.orderBy(F.desc("range")), Window.partitionBy()
    follows = tops.select(
        "range", F.coalesce(F.lead("range").over(order), F.max("range").over(everything)).alias("below")
    )
    edges = follows.join(tops.withColumnRenamed("range", "below"), "below").select(
        "range", "top", spot_chains(F.col("top"), common).alias("top_chains")
    )
    down = Window.partitionBy("range").orderBy(F.desc_nulls_last("id"))
    paired = (
        rows.repartition("range")
        .withColumn("chains", spot_chains(F.col("text"), common))
        .withColumns({"next": F.lead("text").over(down), "next_chains": F.lead("chains").over(down)})
        .join(edges, "range", "left")
    )
    following = F.coalesce("next", "top")
    n = F.length("text")
    edited = F.concat(F.left("text", n - F.floor(n / share)), F.left(following, F.floor(n / share).cast("int")))
    made = paired.select(
        "id", n.cast("long").alias("n_chars"), edited.alias("edited"), "chains", F.coalesce("next_chains", "top_chains").alias("next_chains")
    ).withColumn("edited_chains", spot_chains(F.col("edited"), common))
    return made.select(
        F.col("id").alias(key),
        "n_chars",
        "edited",
        printed(F.col("chains")).alias("fingerprint"),
        printed(F.col("edited_chains")).alias("edited_fingerprint"),
        likeness(F.col("chains"), F.col("edited_chains")).alias("near_edited"),
        likeness(F.col("chains"), F.col("next_chains")).alias("near_next"),
    )


def signature_classes(docs: DataFrame, common: list[str] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, its ``chains`` and ``class_id``, the smallest key of the rows with the same chains.

    A null text counts as empty. ``common`` defaults to the common words of the texts.
    """
    texts = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    common = common_words(texts) if common is None else common
    signed = materialize(texts.select(key, spot_chains(F.col("text"), common).alias("chains")))
    # Copies are merged before they are exchanged.
    classes = signed.groupBy("chains").agg(F.min(key).alias("class_id"))
    return signed.join(classes, "chains").select(key, "chains", "class_id")


def near_classes(classes: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs of different classes whose chains have a Jaccard likeness of ``least`` or more.

    ``classes`` is the result of ``signature_classes``; classes without an id are left out. Returns ``class_id``,
    ``other_id`` (the class with more chains, or of equally many the larger id) and ``likeness``.

    Like sets have like lengths, so lengths are divided into ranges of which only neighbours are compared. Like sets
    also share one of their rarest chains; where these stand in both bounds what the sets can have in common, and
    only pairs that can still reach ``least`` have their whole sets compared.
    """
    sets = materialize(classes.where("class_id IS NOT NULL").groupBy("class_id").agg(F.first("chains").alias("chains")))
    size = F.size("chains").alias("size")
    chains = sets.select("class_id", size, F.explode("chains").alias("chain"))
    counts = chains.groupBy("chain").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("class_id").orderBy("n", "chain")
    # A little is taken off, so that rounding never makes a needed number larger.
    needed = lambda x: F.ceil(x - F.lit(1e-9))
    placed = chains.join(counts, "chain").withColumn("place", F.row_number().over(rarest))
    placed = placed.where((F.col("place") <= F.col("size") - needed(least * F.col("size")) + 1) & (F.col("n") > 1))
    range_ = F.floor(F.log(F.col("size")) / F.lit(-math.log(least)) + F.lit(1e-9)) if least < 1 else F.col("size").cast("long")
    placed = materialize(placed.select("chain", "class_id", "size", "place", range_.alias("range")))

    few = placed.select("chain", F.explode(F.array("range", F.col("range") + 1)).alias("range"), "class_id", "size", "place")
    many = placed.select("chain", "range", *[F.col(c).alias(f"other_{c}") for c in ("size", "place")], F.col("class_id").alias("other_id"))
    ordered = F.struct("size", "class_id") < F.struct(F.col("other_size").alias("size"), F.col("other_id").alias("class_id"))
    reachable = 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = reachable >= needed((F.col("size") + F.col("other_size")) * F.lit(least / (1 + least)))
    pairs = few.join(many, ["chain", "range"]).where(ordered & enough).select("class_id", "other_id").distinct()

    others = sets.select(F.col("class_id").alias("other_id"), F.col("chains").alias("other_chains"))
    compared = pairs.join(sets, "class_id").join(others, "other_id")
    alike = compared.select("class_id", "other_id", likeness(F.col("chains"), F.col("other_chains")).alias("likeness"))
    return alike.where(F.col("likeness") >= least)
