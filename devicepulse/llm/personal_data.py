"""Find e-mail and IP addresses, card and phone numbers in texts, by rules and by boosted trees.

Strict rules give the base spans. Wider patterns then propose further spans, which may overlap: addresses with
letters beyond ASCII or a spelled-out "at", numbers that stand side by side, numbers that fail a rule. Boosted trees
judge them by their form and their surroundings. They learn, from all texts, to tell which spans a strict rule
accepts, without seeing what the rule checks, so a span that looks like the accepted ones is likely of their kind.

Form and surroundings are coded as one small number. The trees learn from counts of each code, and what they select
is a table over all codes. Everything that touches texts is built from SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicepulse.llm.spot_signatures import once
from devicepulse.session import materialize

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

#: Each pattern finds what its plain form does, without trying every start within a run of letters or digits.
LOCAL = r"A-Za-z0-9._%+-"
PATTERNS = (
    rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
#: Stretches that hold every number of the patterns above.
NUMBERS = r"\+?[0-9][0-9 ().+-]*+"
#: Addresses as people write them.
WIDE_EMAIL = (
    r"(?<![\p{L}\p{M}\p{N}._%+'-])[\p{L}\p{M}\p{N}._%+'-]++ ?(?:@|[(\[]at[)\]]) ?"
    r"[\p{L}\p{M}\p{N}-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\p{L}\p{M}\p{N}-]++)*+"
)
#: A number by itself, however many others stand beside it.
LONE_NUMBER = r"(?<![0-9.()-])[0-9][0-9.()-]{5,}+"
#: Characters around a span that are looked at.
NEAR = 12
#: The prefix sums of long arrays are taken in blocks of this many.
BLOCK = 256

#: Codes of each feature: kind, digits, groups of digits, sign before, sign after, what precedes.
LEVELS = (4, 9, 5, 4, 3, 3)
DIGIT_STEPS = (5, 7, 9, 11, 13, 16, 17, 20)


def sums_before(n: Column) -> Column:
    """For each element of an array of whole numbers the sum of those before it."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def of_blocks(blocks: Column) -> Column:
        sums = F.transform(blocks, total)
        return once(
            sums,
            lambda s: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: once(
                        total(F.slice(s, F.lit(1), i)),
                        lambda base: F.transform(block, lambda _, j: base + total(F.slice(block, F.lit(1), j))),
                    ),
                )
            ),
        )

    cut = F.transform(F.sequence(F.lit(1), F.size(n), F.lit(BLOCK)), lambda a: F.slice(n, a, F.lit(BLOCK)))
    return F.when(F.size(n) == 0, F.array().cast("array<int>")).otherwise(once(cut, of_blocks))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``start`` (characters from 0), ``text``, and what is ``before`` and ``after``."""

    def of(parts: Column) -> Column:
        gaps, hits = parts["gaps"], parts["hits"]
        steps = F.transform(hits, lambda hit, i: F.length(F.get(gaps, i)) + F.length(hit))
        return once(
            sums_before(steps),
            lambda starts: F.transform(
                hits,
                lambda hit, i: F.struct(
                    (F.get(starts, i) + F.length(F.get(gaps, i))).alias("start"),
                    hit.alias("text"),
                    F.right(F.get(gaps, i), F.lit(NEAR)).alias("before"),
                    F.left(F.get(gaps, i + 1), F.lit(NEAR)).alias("after"),
                ),
            ),
        )

    return once(
        F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")), of
    )


def within(stretches: Column, pattern: str) -> Column:
    """Matches in each of several stretches of a text, placed in the text."""

    def placed(stretch: Column) -> Column:
        return once(
            matches(stretch["text"], pattern),
            lambda found: F.transform(
                found,
                lambda m, i: F.struct(
                    (stretch["start"] + m["start"]).alias("start"),
                    m["text"].alias("text"),
                    F.when(i == 0, F.concat(stretch["before"], m["before"])).otherwise(m["before"]).alias("before"),
                    F.when(i == F.size(found) - 1, F.concat(m["after"], stretch["after"])).otherwise(m["after"]).alias("after"),
                ),
            ),
        )

    return F.flatten(F.transform(stretches, placed))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.try_cast("int"))),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def accepted(kind: int, text: Column) -> Column:
    """Whether a match of a kind's pattern passes the kind's check."""
    if kind == EMAIL:
        return F.lit(True)
    if kind == IP:
        return text.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    least, most = (13, 19) if kind == CARD else (9, 15)
    right = F.length(digits_of(text)).between(least, most)
    return right & luhn(digits_of(text)) if kind == CARD else right


def level(value: Column, steps: Iterable[int]) -> Column:
    return sum((F.when(value >= s, 1).otherwise(0) for s in steps), F.lit(0))


def proposed(kind: int, found: Column) -> Column:
    """Matches as proposals: the span, the code of its form and surroundings, and whether a strict rule accepts it."""

    def one(m: Column) -> Column:
        text, left, right = m["text"], F.right(m["before"], F.lit(1)), F.left(m["after"], F.lit(1))
        word = r"[\p{L}\p{N}_]"
        before = F.when(left.rlike(word), 3).when(left.rlike(r"[=:#/]"), 2).when(left.rlike(r"\S"), 1).otherwise(0)
        after = F.when(right.rlike(word), 2).when(right.rlike(r"\S"), 1).otherwise(0)
        near = F.when(m["before"].rlike("[0-9]"), 2).when(m["before"].rlike(r"\p{L}|^\s*$"), 0).otherwise(1)
        groups = F.size(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)))
        code = F.lit(kind)
        values = (level(F.length(digits_of(text)), DIGIT_STEPS), level(groups, (2, 3, 4, 5)), before, after, near)
        for value, size in zip(values, LEVELS[1:], strict=True):
            code = code * size + value
        whole = text.rlike(f"^(?:{PATTERNS[kind]})$") & accepted(kind, text)
        return F.struct(
            F.lit(kind).alias("kind"),
            m["start"].alias("start"),
            (m["start"] + F.length(text)).alias("end"),
            code.alias("code"),
            (whole & ~left.rlike(word) & ~right.rlike(word)).alias("strict"),
        )

    return F.transform(found, one)


def certain(kind: int, found: Column) -> Column:
    """Spans of the matches that pass their kind's check."""
    passed = F.filter(found, lambda m: accepted(kind, m["text"]))
    end = lambda m: m["start"] + F.length(m["text"])
    return F.transform(passed, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), end(m).alias("end")))


def spans_of(text: Column) -> Column:
    """``base``: spans by the strict rules, by kind and start; ``wide``: the proposals."""

    def of(parts: Column) -> Column:
        numbers = parts["numbers"]
        found = {EMAIL: parts["emails"]} | {k: within(numbers, PATTERNS[k]) for k in (IP, CARD, PHONE)}
        base = [certain(k, hits) for k, hits in found.items()]
        lone = within(numbers, LONE_NUMBER)
        wide = [proposed(EMAIL, parts["wide_emails"]), *[proposed(k, found[k]) for k in (IP, CARD, PHONE)]]
        wide += [proposed(CARD, lone), proposed(PHONE, lone)]
        return F.struct(F.concat(*base).alias("base"), F.concat(*wide).alias("wide"))

    none = F.array().cast("array<struct<start:int,text:string,before:string,after:string>>")
    at = text.rlike(r"@|[(\[]at[)\]]")
    parts = F.struct(
        F.when(text.rlike("[0-9]"), matches(text, NUMBERS)).otherwise(none).alias("numbers"),
        F.when(text.contains("@"), matches(text, PATTERNS[EMAIL])).otherwise(none).alias("emails"),
        F.when(at, matches(text, WIDE_EMAIL)).otherwise(none).alias("wide_emails"),
    )
    return once(parts, of)


# --- boosted trees over codes -----------------------------------------------


def features(code: int) -> tuple[int, ...]:
    out = []
    for size in reversed(LEVELS):
        code, value = divmod(code, size)
        out.append(value)
    return tuple(reversed(out))


def best_split(rows: list[tuple[tuple[int, ...], float, float]], smooth: float) -> tuple[float, int, int]:
    """The gain, feature and highest value on the left of the split that fits gradients best."""
    worth = lambda g, h: g * g / (h + smooth)
    all_g, all_h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = (0.0, -1, 0)
    for f, size in enumerate(LEVELS):
        g, h = [0.0] * size, [0.0] * size
        for x, a, b in rows:
            g[x[f]] += a
            h[x[f]] += b
        left_g = left_h = 0.0
        for value in range(size - 1):
            left_g, left_h = left_g + g[value], left_h + h[value]
            gain = worth(left_g, left_h) + worth(all_g - left_g, all_h - left_h) - worth(all_g, all_h)
            best = max(best, (gain, f, value))
    return best


def grow(rows: list, depth: int, smooth: float) -> Callable[[tuple[int, ...]], float]:
    """A tree fitted to gradients."""
    gain, f, value = best_split(rows, smooth) if depth else (0.0, -1, 0)
    if gain <= 1e-9:
        step = sum(r[1] for r in rows) / (sum(r[2] for r in rows) + smooth)
        return lambda x: step
    low = grow([r for r in rows if r[0][f] <= value], depth - 1, smooth)
    high = grow([r for r in rows if r[0][f] > value], depth - 1, smooth)
    return lambda x: low(x) if x[f] <= value else high(x)


def boost(counts: dict[int, tuple[int, int]], rounds: int = 40, depth: int = 3, pace: float = 0.3, smooth: float = 1.0) -> Callable[[int], float]:
    """Learn how likely a proposal with a given code is accepted; ``counts``: accepted and all, by code."""
    seen = [(features(c), yes, n) for c, (yes, n) in counts.items()]
    trees: list[Callable[[tuple[int, ...]], float]] = []
    margins = [-2.0] * len(seen)
    for _ in range(rounds):
        chance = [1 / (1 + math.exp(-m)) for m in margins]
        rows = [(x, yes - n * p, n * p * (1 - p)) for (x, yes, n), p in zip(seen, chance, strict=True)]
        trees.append(tree := grow(rows, depth, smooth))
        margins = [m + pace * tree(x) for m, (x, _, _) in zip(margins, seen, strict=True)]
    return lambda code: 1 / (1 + math.exp(2.0 - pace * sum(t(features(code)) for t in trees)))


def selected_codes(counts: list[tuple[int, bool, int, int]], doubt: int = 5, share: float = 0.5) -> str:
    """For each code a 1 if proposals with it are redacted, else a 0.

    ``counts``: code, whether held out, accepted, all. The trees learn from the rest, with ``doubt`` rejected
    proposals added to each code, so a few examples select nothing. A rule accepts only part of the true spans of its
    kind (one in ten random numbers passes the check of cards). How large that part is shows in the held-out
    accepted spans: the threshold of a kind is ``share`` of the rate at which spans like them are accepted.
    """
    learned = {c: (yes, n + doubt) for c, held, yes, n in counts if not held}
    if not learned:
        return "0" * math.prod(LEVELS)
    likely = boost(learned)
    rate = [[0.0, 0] for _ in KINDS]
    for code, held, yes, n in counts:
        if held and yes:
            total = rate[features(code)[0]]
            total[0] += yes * yes / n
            total[1] += yes
    bounds = [share * a / b if b else 2.0 for a, b in rate]
    return "".join("01"[likely(c) >= bounds[features(c)[0]]] for c in range(math.prod(LEVELS)))


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns for each row the key, ``base`` and ``spans``: arrays of ``kind`` (its place in KINDS), ``start`` and
    ``end`` in characters, end exclusive, in that order. ``base`` has what the strict rules find, ``spans`` also what
    the trees select. A null text has none. Repeated rows are treated alike; other columns are not read.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = materialize(
        docs.select(F.col(f"`{key}`"), spans_of(body).alias("found"), (F.pmod(F.xxhash64(body), F.lit(5)) == 0).alias("held"))
    )
    counts = (
        found.select("held", F.explode("found.wide").alias("one"))
        .groupBy(F.col("one.code").alias("code"), "held")
        .agg(F.count_if("one.strict").alias("yes"), F.count("*").alias("n"))
    )
    # One row for each code at most.
    table = selected_codes([(r.code, r.held, r.yes, r.n) for r in counts.collect()])
    chosen = F.filter("found.wide", lambda c: F.substring(F.lit(table), c["code"] + 1, F.lit(1)) == "1")
    plain = F.transform(chosen, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    spans = once(
        F.array_sort(F.concat("found.base", plain)),
        lambda s: F.filter(s, lambda x, i: (i == 0) | (x != F.get(s, i - 1))),
    )
    return found.select(F.col(f"`{key}`"), F.col("found.base").alias("base"), spans.alias("spans"))


def printed_spans(spans: Column) -> Column:
    """Spans as text: kind, start and end, joined by commas."""
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")
