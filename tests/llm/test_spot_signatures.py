"""The likeness of edited texts and the search for like texts, against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from devicepulse.llm.spot_signatures import edited_likeness, near_classes, signature_classes
from llm.rows import table, texts
from llm.test_groups_and_overlap import plain_chains

COMMON = ["the", "of", "and"]


def chains(text):
    return plain_chains(text, COMMON)


def alike(a, b):
    return len(a & b) / len(a | b)


def near_copies(n):
    """Made-up texts, many of them earlier ones with a few words changed, beside odd texts and exact copies."""
    rnd = random.Random(n)
    rows = texts(20, 3)
    for i in range(20, n):
        words = [w for _ in range(rnd.randrange(1, 60)) for w in (rnd.choice([*COMMON, "x"]), f"w{rnd.randrange(400)}")]
        if i > 60 and rnd.random() < 0.8:
            words = rnd.choice(rows[20:])[1].split()
            for _ in range(min(len(words), rnd.randrange(4))):
                words[rnd.randrange(len(words))] = f"w{rnd.randrange(400)}"
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_search_finds_all_like_texts(spark, least):
    rows = near_copies(250)
    sets = {key: frozenset(chains(text)) for key, text in rows}
    first = {}
    for key, found in sets.items():
        first.setdefault(found, key)
    classes = signature_classes(table(spark, rows), COMMON)
    assert {r.doc_id: r.class_id for r in classes.collect()} == {key: first[found] for key, found in sets.items()}
    want = {frozenset((first[a], first[b])): round(alike(a, b), 9) for a, b in combinations(first, 2) if alike(a, b) >= least}
    got = near_classes(classes, least).collect()
    assert len(got) == len(want) and (least == 1 or len(want) > 20)
    assert {frozenset((r.class_id, r.other_id)): round(r.likeness, 9) for r in got} == want


def test_likeness_of_edited_texts(spark, monkeypatch):
    monkeypatch.setattr("devicepulse.llm.spot_signatures.common_words", lambda rows: COMMON)
    rows = near_copies(80)
    got = {r.doc_id: r for r in edited_likeness(table(spark, rows)).collect()}
    for (key, text), (_, below) in zip(rows, [rows[-1], *rows[:-1]], strict=True):
        text, below = text or "", below or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + below[:cut]
        assert got[key].edited == edited
        assert got[key].near_edited == pytest.approx(alike(chains(text), chains(edited)))
        assert got[key].near_next == pytest.approx(alike(chains(text), chains(below)))


def test_odd_tables(spark):
    assert near_classes(signature_classes(table(spark, []), COMMON)).count() == 0
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, None), (6, "")]
    got = signature_classes(table(spark, rows), COMMON)
    assert sorted((r.doc_id or 0, r.class_id) for r in got.collect()) == [(0, 5), (0, 6), (5, 5), (5, 5), (6, 6)]
    assert near_classes(got).count() == 0
