from __future__ import annotations

import hashlib
import math
import os
import random
import time
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from devicepulse.llm.language_id import identify, learn_dictionaries
from devicepulse.llm.piece_encoding import PieceModel, encode_pieces
from devicepulse.llm.recurrent_scores import score_texts
from devicepulse.llm.token_counts import MergeTable, count_tokens
from devicepulse.llm.web_archive import LoserTree, archive_pages, url_key
from llm.rows import table, texts

FOLDER = os.environ["TOKENIZER_DIR"]
SIGNS = [*"  \t\n abcdeéЖ漢▁😀́\x00\x1c\x85\xa0ΣİßslLre'0189.,!", "<s>", "</s>", "<|endoftext|>", "the", "   ", "▁▁", "ﬁ"]


@pytest.fixture(scope="module")
def odd_rows():
    """Random strings of signs that tokenizers treat specially; made up for the test."""
    rnd = random.Random(2)
    return texts(40, 9) + [(100 + i, "".join(rnd.choices(SIGNS, k=rnd.randrange(40)))) for i in range(1500)]


def test_pieces_equal_the_library(spark, odd_rows):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    text = dict(odd_rows)
    got = encode_pieces(table(spark, odd_rows), path).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        ids = [*model.encode(text[r.doc_id] or ""), model.eos_id()]
        assert (r.ids, r.n_tokens, r.decoded) == (" ".join(map(str, ids)), len(ids), model.decode(ids))


def test_token_counts_equal_the_library(spark, odd_rows):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    text = dict(odd_rows)
    for r in count_tokens(table(spark, odd_rows), path, limit=9).collect():
        n = len(model.encode(text[r.doc_id] or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 9, len((text[r.doc_id] or "").encode()))


def test_long_words_equal_the_library():
    """Random runs of letters, and runs of few different ones, longer than what is merged together."""
    rnd = random.Random(3)
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    model, ours = Tokenizer.from_file(path), MergeTable(path)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "a", "éЖetaonis", "then"):
        for n in (257, 1000, 5000):
            word = "".join(rnd.choices(letters, k=n))
            assert ours.count_texts([word, f"the {word} of"]) == [len(model.encode(t, add_special_tokens=False).ids) for t in (word, f"the {word} of")]


def test_long_words_take_time_in_proportion():
    ours = MergeTable(os.path.join(FOLDER, "word_bpe_49k.json"))
    took = []
    for n in (20_000, 80_000):
        word = "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz", k=n))
        start = time.process_time()
        ours.count_texts([word])
        took.append(time.process_time() - start)
    assert took[1] < 10 * took[0]


def test_encoder_forgets_between_texts_only():
    """Texts that decode to something else, in a memory that is always full."""
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, ours = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel(path)
    for text in ("▁ a ▁b \x00c", "x ▁ y", "\x00c ▁b"):
        ours.kept = 1 << 40
        assert ours.round_trip(text)[1] == library.decode(library.encode(text))


def test_languages(spark):
    rnd = random.Random(4)
    own = {"en": "the house with green doors stands there".split(), "de": "das grüne haus steht schön zwischen bäumen".split()}
    rows = [(i, " ".join(rnd.choices(own[k], k=12)), k) for i in range(200) for k in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 3", "de"), (902, "das haus", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify(docs, learn_dictionaries(docs.where("doc_id < 100 or doc_id > 800"))).collect()}
    assert sum(got[i].lang_pred == k for i, _, k in rows) >= 198
    assert all(got[i].lang_pred == "und" and got[i].rejected for i in (900, 901))
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}


def test_long_texts_keep_their_language(spark):
    rnd = random.Random(5)
    own = {"en": "the house with green doors stands there".split(), "de": "das grüne haus steht schön zwischen bäumen".split()}
    rows = [(i, " ".join(rnd.choices(own[k], k=n)), k) for i, (k, n) in enumerate([("en", 12), ("de", 12)] * 50 + [("en", 900_000), ("de", 900_000)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify(docs, learn_dictionaries(docs.where("doc_id < 100"))).where("doc_id >= 100").collect()
    assert {(r.doc_id, r.lang_pred, r.rejected) for r in got} == {(100, "en", False), (101, "de", False)}


def test_language_model_counts_and_gain(spark):
    rnd = random.Random(7)
    rows = [(0, None), (1, "")]
    for i in range(2, 400):
        own = [f"{'ab'[i % 2]}{k}" for k in range(300)]
        rows.append((i, " ".join(rnd.choices(own, k=rnd.randrange(5, 900)))))
    got = score_texts(table(spark, rows, 1), F.col("doc_id") % 5 == 1, share=1).collect()
    words = lambda t: [*(t or "").lower().split(), None]
    seen = Counter(w for k, t in rows if k % 5 != 1 for w in words(t))
    total, text = sum(seen.values()), dict(rows)
    for r in got:
        w = words(text[r.doc_id])
        base = sum(math.log10((seen[x] + 0.5) / (total + 0.5 * (len(seen) + 1))) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in seen for x in w), total)
        assert math.isclose(r.base_score, base)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_the_network_learns_from_small_corpora(spark):
    """Whichever text is the only one to learn from, it reaches the network."""
    text = "tick tock " * 4000
    for key in range(1, 5):
        rows = table(spark, [(key, text), (100, text)], 1)
        held = score_texts(rows, F.col("doc_id") == 100).where("held_out").first()
        assert held.score > 0.9 * held.base_score


def test_archives_round_trip(spark):
    same = "<p>same</p>" * 100
    pages = [(1, "http://www.b.example/x?b=2&a=1", same), (2, "http://a.example", None), (3, None, same), (4, "http://a.example:81/", "WARC/1.1\r\n\r\n"), (9, "http://b.example/X?a=1&b=2", same), (10, "[", "é")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in archive_pages(df).collect()}
    for key, _, html in pages:
        data = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {k: r.refers_to for k, r in got.items()} == {1: 9, 2: None, 3: 9, 4: None, 9: None, 10: None}
    assert got[1].url_key == got[9].url_key == "example,b)/x?a=1&b=2"
    assert archive_pages(df.limit(0)).count() == 0
    assert url_key("http://a.example:80/") == "example,a)/"


def test_pages_without_an_id_are_archived(spark):
    same, other = "<p>same</p>" * 100, "<p>other</p>" * 100
    pages = [(None, "http://a.example", same), (7, "http://a.example", same), (None, "http://a.example", other), (None, "http://a.example", other), (0, "http://a.example", "")]
    got = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()
    found = Counter((r.page_id, r.payload_bytes, r.refers_to) for r in got)
    assert found == {(None, len(same), 7): 1, (7, len(same), None): 1, (None, len(other), None): 2, (0, 0, None): 1}


@pytest.mark.parametrize("sizes", [[], [0], [5], [3, 0, 4], [1, 2, 3, 4, 5, 6, 7]])
def test_loser_tree_merges(sizes):
    rnd = random.Random(1)
    runs = [sorted(rnd.choices(range(9), k=n)) for n in sizes]
    assert list(LoserTree([iter(r) for r in runs], lambda x: x)) == sorted(x for r in runs for x in r)


def test_empty_tables(spark):
    empty = table(spark, [])
    assert score_texts(empty, F.lit(False)).count() == 0
    assert encode_pieces(empty, os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
    assert count_tokens(empty, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0


def test_any_page_id_is_archived(spark):
    same = "x" * 2000
    pages = [(10**15, "http://a.example/", same), (-1, "http://a.example/", same), (10**12, "http://b.example/", "short")]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        10**15: ("response", None),
        -1: ("revisit", 10**15),
        10**12: ("response", None),
    }
