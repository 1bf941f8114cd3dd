from __future__ import annotations

import random
import re

from devicepulse.llm.personal_data import KINDS, personal_spans, printed_spans
from llm.rows import table, texts
from pyspark.sql import functions as F

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if passes(kind, m.group())
    )


def with_check_digit(rnd, n):
    head = "".join(rnd.choice("0123456789") for _ in range(n - 1))
    return next(head + d for d in "0123456789" if luhn(head + d))


def made_up(rnd):
    """Made-up addresses and numbers, right and wrong ones."""
    d = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    return rnd.choice(
        [
            lambda: f"ab.{d(2)}@mail{d(1)}.example.com",
            lambda: ".".join(str(rnd.randrange(300)) for _ in range(rnd.randrange(3, 10))),
            lambda: with_check_digit(rnd, rnd.randrange(12, 21)),
            lambda: " ".join(with_check_digit(rnd, 16)[i : i + 4] for i in range(0, 16, 4)),
            lambda: f"+1 ({d(3)}) {d(3)}-{d(4)}",
            lambda: f"+{d(rnd.randrange(1, 20))}",
            lambda: "".join(rnd.choice("09.+-() @a😀é") for _ in range(rnd.randrange(40))),
        ]
    )()


def test_base_spans_match_plain_patterns(spark):
    rnd = random.Random(4)
    rows = texts(60, 9)
    rows += [(100 + i, "".join(made_up(rnd) + rnd.choice([" ", "", "x", " und ", "😀"]) for _ in range(rnd.randrange(9)))) for i in range(600)]
    rows += [(900, "1 " * 9000), (901, "a.a" * 9000), (902, "12.12.12.12 " * 900), (903, "+1" + "-" * 9000), (904, "a@a.a@a.a-%a@a.aa@b" * 300)]
    got = personal_spans(table(spark, rows)).select("doc_id", printed_spans(F.col("base")), "base", "spans").collect()
    assert {r[0]: r[1] for r in got} == {k: plain_spans(t) for k, t in rows}
    for r in got:
        assert set(r["base"]) <= set(r["spans"])
        assert r["spans"] == sorted(set(r["spans"]))


def test_spans_like_accepted_ones_are_added(spark):
    """Made-up cards: alone, side by side, and inside a longer name."""
    rnd = random.Random(5)
    card = lambda: with_check_digit(rnd, 16)
    mail = lambda i: f"{'ción' if i % 9 == 0 else 'person'}.{i}@mail.example.com"
    rows = [(i, f"sent to {card()}{' ' + card() if i % 4 == 0 else ''} and then write to {mail(i)} or {rnd.randrange(10**7)} on") for i in range(400)]
    rows += [(1000, "from 4000000000000002 4000000000000010 on"), (1001, "key a4000000000000002b"), (1002, "ción.5@mail.example.com")]
    rows += [(1003 + i, f"part {rnd.randrange(10**7)} of 12") for i in range(50)]
    got = {r[0]: r[1] for r in personal_spans(table(spark, rows)).select("doc_id", printed_spans(F.col("spans"))).collect()}
    assert got[1000] == "card:5:21,card:22:38"
    assert got[1001] == plain_spans(rows[401][1])
    assert got[1002] == "email:0:23,email:3:23"
    assert not any(got[1003 + i] for i in range(50))


def test_few_examples_add_nothing(spark):
    rows = [(1, "a 4000000000000002 b"), (2, "a 4000000000000003 b"), (3, None)]
    got = personal_spans(table(spark, rows)).collect()
    assert all(r["base"] == r["spans"] for r in got) and len(got) == 3 and len(KINDS) == 4
    assert personal_spans(table(spark, [])).count() == 0
