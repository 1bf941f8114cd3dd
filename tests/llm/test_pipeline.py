"""Each stage of the corpus pipeline on small made-up documents, with the rows that it must give."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

OWN = {"en": "the house with green doors stands there on hill", "de": "das grüne haus steht schön zwischen hohen bäumen"}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rnd, n, words=None):
    return " ".join(rnd.choice(words) if words else f"w{rnd.randrange(10**6)}" for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(k, t, lang, "s", None if t is None else len(t)) for k, t, lang in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    item = prose(random.Random(9), 30)
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, item


def test_documents_without_a_clear_language_go(spark):
    rnd = random.Random(1)
    rows = [(i, prose(rnd, 40, OWN[k].split()), k) for i in range(100) for k in [("en", "de")[i % 2]]]
    odd = [(200, None, "en"), (201, "", "de"), (202, "12 + 3", None), (203, prose(rnd, 40, OWN["de"].split()), None), (None, rows[0][1], "en"), rows[0]]
    docs = documents(spark, rows + odd)
    got = pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, docs.where("doc_id is null or doc_id < 100 or doc_id = 203").collect()))
    for unlabelled in (docs.withColumn("lang", F.lit(None).cast("string")), docs.drop("lang"), docs.limit(0)):
        assert pipeline.known_language(spark, unlabelled, "").count() == unlabelled.count()


def test_one_of_each_group_of_near_copies_stays(spark):
    rnd = random.Random(2)
    first, second = prose(rnd, 400), prose(rnd, 400)
    rows = [(5, first, "en"), (7, first + " end", "en"), (3, first, "en"), (9, second, "en"), (None, first, "en"), (9, first, "en")]
    got = pipeline.one_of_near_copies(spark, documents(spark, rows), "").collect()
    # Both rows with id 9 go, as one of them is a near copy.
    assert sorted((r.doc_id or 0, r.text == first) for r in got) == [(0, True), (3, True)]


def test_repeated_passages_are_cut(spark):
    rnd = random.Random(3)
    shared, own = prose(rnd, 25), prose(rnd, 10)
    rows = [(1, f"{own}\n{shared}", "en"), (2, f"{shared} and  more", "en"), (3, shared, "en"), (4, "short", None), (5, None, "en")]
    got = {r.doc_id: r for r in pipeline.without_repeats(spark, documents(spark, rows), "").collect()}
    assert {k: r.text and r.text.strip() for k, r in got.items()} == {1: rows[0][1], 2: "and  more", 4: "short", 5: None}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got.values())


def test_documents_with_benchmark_passages_go(spark, folder):
    path, item = folder
    words = item.split()
    rows = [(1, f"see {' '.join(words[3:13])} there", "en"), (2, f"see {' '.join(words[3:12])} there", "en"), (3, None, "en"), (4, item.upper(), "en")]
    got = pipeline.without_benchmarks(spark, documents(spark, rows), path).collect()
    assert sorted(r.doc_id for r in got) == [2, 3]


def test_documents_are_encoded(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "The house, 12 doors."
    got = {r.doc_id: r for r in pipeline.encoded(spark, documents(spark, [(1, text, "en"), (2, None, "en")]), "").collect()}
    assert got[1].ids == " ".join(map(str, [*model.encode(text), model.eos_id()])) and got[1].decoded == text
    assert got[2].n_tokens == 1 and got[2].decoded == ""


def test_stages_run_in_turn(spark, folder):
    rnd = random.Random(4)
    rows = [(i, prose(rnd, 60, OWN["en"].split()) + " " + prose(rnd, 60), "en") for i in range(30)]
    rows += [(50 + i, text, lang) for i, (_, text, lang) in enumerate(rows[:5])]
    for name, some in (("all", rows), ("none", [])):
        tables = f"{folder[0]}/{name}"
        documents(spark, some).write.parquet(f"{tables}/documents.parquet")
        spark.read.parquet(f"{folder[0]}/benchmark.parquet").write.parquet(f"{tables}/benchmark.parquet")
        assert sorted(r.doc_id for r in pipeline.run(spark, tables).collect()) == [k for k, _, _ in some[:30]]
