"""Turn raw documents into a clean, encoded corpus.

Each stage works on what the stage before it kept. ``run`` writes every stage's result to the
shared folder and reads it again, so a restart or a lost executor repeats one stage only.

A null or empty text has no language and goes in the first stage. Where no row has a language to learn from, or
there is no column ``lang``, that stage keeps everything. Repeated rows are kept side by side. The stages that
remove documents by id treat rows that share one as one document, and leave in those without one. Extra columns
pass through all stages but the last. Empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.llm.benchmark_overlap import benchmark_hits
from devicepulse.llm.language_id import identify, learn_dictionaries
from devicepulse.llm.piece_encoding import encode_pieces
from devicepulse.llm.queries import tokenizer_file
from devicepulse.llm.repeated_passages import remove_repeats
from devicepulse.llm.simhash_groups import fingerprints, near_groups
from devicepulse.session import read_table, run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear; the labelled ones teach the languages."""
    dictionaries = learn_dictionaries(docs) if "lang" in docs.columns else {}
    if not dictionaries:
        return docs
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    named = identify(rows, dictionaries, key="row")
    return named.where(~F.col("rejected")).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_groups(fingerprints(docs, shingle=4), bits=4)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words that stand earlier; documents of which nothing is left go."""
    cut = remove_repeats(docs, width=20, own_spaces=True, whole_rows=True)
    cut = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    new = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(F.col("row.n_chars"))}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    found = hits.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents, with the text that the ids decode to."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
