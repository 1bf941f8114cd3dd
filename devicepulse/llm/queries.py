"""The corpus operators over a folder of tables, each with its production settings.

Every function takes a session and the folder, reads whole tables, and returns one row
for each document or page. Long results (texts, encodings) are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.llm.benchmark_overlap import benchmark_hits
from devicepulse.llm.language_id import fold, identify, learn_dictionaries
from devicepulse.llm.personal_data import KINDS, personal_spans, printed_spans
from devicepulse.llm.piece_encoding import encode_pieces
from devicepulse.llm.recurrent_scores import score_texts
from devicepulse.llm.repeated_bytes import remove_repeated_bytes
from devicepulse.llm.repeated_passages import remove_repeats
from devicepulse.llm.simhash_groups import fingerprints, near_groups
from devicepulse.llm.spot_signatures import edited_likeness
from devicepulse.llm.target_resampling import resample
from devicepulse.llm.token_counts import count_tokens
from devicepulse.llm.web_archive import archive_pages
from devicepulse.session import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_words_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the passages of 20 words that an earlier document, or an earlier place, already has."""
    out = remove_repeats(read_table(spark, tables, "documents"), width=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def edit_robustness(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of documents, and how alike they stay to themselves after an edit and to their neighbour."""
    out = edited_likeness(read_table(spark, tables, "documents"))
    digest = F.sha2("edited", 256).alias("edited_sha256")
    return out.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of documents by word counts and by a recurrent model; a fifth of them is held out."""
    return score_texts(read_table(spark, tables, "documents"), fold("doc_id") == 1)


def repeated_bytes_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the strings of 100 bytes that an earlier document, or an earlier place, already has."""
    out = remove_repeated_bytes(read_table(spark, tables, "documents"), width=100)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of documents by the lower-case vocabulary, and which exceed a context of 2048."""
    return count_tokens(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints of documents over 4-word shingles, and groups linked by 4 or fewer differing bits."""
    out = near_groups(fingerprints(read_table(spark, tables, "documents"), shingle=4), bits=4)
    code = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return out.select("doc_id", code.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of documents that stand in 10-word windows of benchmark items, and the items that occur."""
    out = benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), window=10)
    return out.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages written to WARC archives, equal payloads as revisits, and read back."""
    return archive_pages(read_table(spark, tables, "pages"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of documents, learned from labelled ones; a fifth of them is held out."""
    docs = read_table(spark, tables, "documents")
    dictionaries = learn_dictionaries(docs.where(fold("doc_id") != 0))
    out = identify(docs, dictionaries)
    return out.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score", "rejected")


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Documents encoded with the 32k piece model and decoded again."""
    out = encode_pieces(read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return out.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def target_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents weighed by their likeness to the benchmark texts, and a twentieth of them drawn by weight."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), percent=5)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses, card and phone numbers in documents: counts and places by strict rules, and all places found."""
    out = personal_spans(read_table(spark, tables, "documents"))
    found = F.transform("base", lambda s: s["kind"])
    counts = [F.size(found) - F.size(F.array_remove(found, k)) for k in range(len(KINDS))]
    return out.select(
        "doc_id",
        *[n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, KINDS, strict=True)],
        F.sha2(printed_spans(F.col("base")), 256).alias("base_sha256"),
        printed_spans(F.col("spans")).alias("spans"),
    )
