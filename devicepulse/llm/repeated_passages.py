"""Remove passages of words that an earlier text already has, by recompression.

Every text is rewritten in rounds. A round first names each run of one symbol, then
names pairs: symbols are split into left and right ones, and a left one joins the right
one after it. Names are hashes of what they stand for, so equal passages get equal
symbols in every text and no round needs a table of names.

At the edges of a passage a symbol may reach outside. There the symbols that could do so are
taken off and noted, and the rest is the same wherever the passage stands. What was taken
off and what is left name the window. The longest symbol left inside (of equal ones the
least) decides which task compares a window; neighbouring windows mostly share it.

Each task first settles repeats among its own texts, so a passage with very many copies
reaches the comparing task once from each.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicepulse.llm.textblocks import BYTE_VALUE, HASHED_BYTES, SLICE_BYTES, SPACE, flat, map_slices, mix, slices, span_hashes, spans, with_key

ROUNDS = 2
#: Bytes of a window's name that are compared, beside the task it falls to.
NAME_BYTES = 7
_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def take_off(note: np.ndarray, symbol: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    return mix((note + symbol) * _A + np.asarray(count).astype(np.uint64) * _B + np.uint64(1))


def window_names(word: np.ndarray, text: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Name each window of ``width`` words that starts at ``at``.

    ``word`` holds the hashes of all words and ``text`` the text each is in. Returns for
    each window the name of its longest inner symbol and the name of the whole window.
    """
    symbol, size = word, np.ones(len(word), np.int64)
    low, high = at.copy(), at + width - 1  # first and last symbol of each window
    front, back = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    open_ = np.arange(len(at))  # windows with symbols left
    for step in range(ROUNDS):
        # Runs. The outer ones may go on outside the window.
        head = np.flatnonzero(np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (text[1:] != text[:-1])]))
        count = np.diff(np.append(head, len(symbol)))
        run = np.repeat(np.arange(len(head)), count)
        first, last = run[low], run[high]
        lone = first == last
        front[open_] = take_off(front[open_], symbol[low], np.where(lone, high, head[first] + count[first] - 1) - low + 1)
        back[open_] = np.where(lone, back[open_], take_off(back[open_], symbol[high], high - head[last] + 1))
        low, high = first + 1, last - 1
        symbol, text = symbol[head], text[head]
        size = size[head] * count
        symbol = np.where(count > 1, mix(symbol * _A + count.astype(np.uint64)), symbol)
        # Pairs. A right symbol in front may belong to a left one outside, and the other way round.
        right = mix(symbol ^ _B >> np.uint64(step)) & np.uint64(1) == 1
        left_open = low <= high
        open_, low, high = open_[left_open], low[left_open], high[left_open]
        off = right[low]
        front[open_[off]] = take_off(front[open_[off]], symbol[low[off]], 0)
        low = low + off
        off = ~right[high] & (low <= high)
        back[open_[off]] = take_off(back[open_[off]], symbol[high[off]], 0)
        high = high - off
        joins = ~right[:-1] & right[1:] & (text[1:] == text[:-1])
        starts = np.concatenate([[True], ~joins])
        place = np.cumsum(starts) - 1
        head = np.flatnonzero(starts)
        pair = np.append(joins, False)[head]
        after = np.minimum(head + 1, len(symbol) - 1)
        size = size[head] + np.where(pair, size[after], 0)
        symbol = np.where(pair, mix(symbol[head] * _A + symbol[after] * _B), symbol[head])
        text = text[head]
        left_open = low <= high
        open_, low, high = open_[left_open], place[low[left_open]], place[high[left_open]]
    whole = mix(front * _A + back * _B)
    inner = whole.copy()
    if len(open_):
        whole[open_] = mix(whole[open_] + span_hashes(symbol, low, high + 1))
        # Longest symbol first, then the least name: the minimum over each window's symbols.
        rank = (np.uint64(63) - np.minimum(size, 63).astype(np.uint64) << np.uint64(58)) | symbol >> np.uint64(6)
        levels = [rank]
        while 1 << len(levels) <= int((high - low).max()) + 1:
            half = 1 << len(levels) - 1
            longer = levels[-1].copy()
            longer[:-half] = np.minimum(longer[:-half], levels[-1][half:])
            levels.append(longer)
        level = np.log2(high - low + 1).astype(np.int64)
        table = np.stack(levels)
        inner[open_] = np.minimum(table[level, low], table[level, high + 1 - (1 << level)])
    return inner, whole


def runs_of(*columns: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Heads and lengths of runs in which all columns stay equal and ``step`` rises by one."""
    if not len(step):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    same = step[1:] == step[:-1] + 1
    for c in columns:
        same &= c[1:] == c[:-1]
    head = np.flatnonzero(np.concatenate([[True], ~same]))
    return head, np.diff(np.append(head, len(step)))


def repeats(name: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which entries have a name that also stands at an earlier place."""
    order = np.argsort(name)
    heads = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]]))
    least = np.minimum.reduceat(place[order], heads)
    out = np.empty(len(name), bool)
    out[order] = place[order] > np.repeat(least, np.diff(np.append(heads, len(name))))
    return out


def blob(x: np.ndarray, kind: type) -> bytes:
    return np.ascontiguousarray(x, kind).tobytes()


def window_blocks(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Named windows of all texts (columns ``id`` and ``text``), packed for the tasks that compare them.

    A row goes to one of ``parts`` and holds runs of neighbouring windows: their text, first word, count and
    names. Windows that repeat an earlier one of the same slice come as runs without names.
    """

    def named(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Name of the longest inner symbol, name, row and first word of each window."""
        data, offsets = flat(batch.column(1))
        starts, ends, first = spans(~SPACE[data], offsets)
        text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        room = first[1:][text] - np.arange(len(starts))
        at = np.flatnonzero(room >= width)
        if not len(at):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64), at, at
        inner, name = window_names(span_hashes(BYTE_VALUE[data], starts, ends), text, at, width)
        return inner, name, text[at], at - first[:-1][text[at]]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        # No text needs another for its names, so they are made a few texts at a time.
        blocks, row = [], 0
        for block in slices(batch, limit=HASHED_BYTES):
            inner, name, of, word = named(block)
            blocks.append((inner, name, of + row, word))
            row += block.num_rows
        inner, name, of, word = (np.concatenate(c) for c in zip(*blocks, strict=True))
        del blocks
        if not len(name):
            return None
        ids = batch.column(0).to_numpy()
        rank = np.unique(ids, return_inverse=True)[1]
        again = repeats(name, rank[of] << 32 | word)
        rows: list[tuple] = []
        known = np.flatnonzero(again)
        head, count = runs_of(of[known], step=word[known])
        if len(head):
            k = known[head]
            rows.append((int(ids[of[k[0]]] % parts), blob(ids[of[k]], np.int64), blob(word[k], np.int32), blob(count, np.int32), None))
        new = np.flatnonzero(~again)
        part = (inner[new] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        new, part = new[order], part[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        names = name.view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES]
        for a, b in zip(cuts, cuts[1:], strict=False):
            k = new[a:b]
            head, count = runs_of(of[k], step=word[k])
            h = k[head]
            rows.append((int(part[a]), blob(ids[of[h]], np.int64), blob(word[h], np.int32), blob(count, np.int32), names[k].tobytes()))
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
            names=["part", "ids", "words", "counts", "names"],
        )

    return map_slices(docs, work, "part int, ids binary, words binary, counts binary, names binary", limit=SLICE_BYTES)


def settle(group: pa.Table, parts: int, pick=repeats) -> pa.Table:
    """Runs of entries that ``pick`` takes by name and place, packed by the part their text is in.

    By default these are the windows that also start earlier. Runs without names are passed on.
    """
    ids, words, counts, names = ([x or b"" for x in group[c].to_pylist()] for c in ("ids", "words", "counts", "names"))
    named = [i for i, n in enumerate(names) if n]
    read = lambda column, kind, rows: np.frombuffer(b"".join([column[i] for i in rows]), kind)
    lone = [i for i, n in enumerate(names) if not n]
    out = [(read(ids, np.int64, lone), read(words, np.int32, lone), read(counts, np.int32, lone))]
    if named:
        of, word, count = read(ids, np.int64, named), read(words, np.int32, named), read(counts, np.int32, named)
        packed = read(names, np.uint8, named).reshape(-1, NAME_BYTES)
        name = np.zeros((len(packed), 8), np.uint8)
        name[:, :NAME_BYTES] = packed
        run = np.repeat(np.arange(len(of)), count)
        word = word[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        rank = np.unique(of, return_inverse=True)[1][run]
        found = np.flatnonzero(pick(name.view(np.uint64).ravel(), rank << 32 | word))
        head, count = runs_of(rank[found], step=word[found])
        k = found[head]
        out.append((of[run[k]], word[k], count))
    return packed_runs(*(np.concatenate(c) for c in zip(*out, strict=True)), parts)


RUNS = "part int, ids binary, starts binary, counts binary"


def packed_runs(of: np.ndarray, start: np.ndarray, count: np.ndarray, parts: int) -> pa.Table:
    """Runs of elements (text, first element, count), one row for each part of texts."""
    part = of % parts
    order = np.lexsort((start, of, part))
    of, start, count, part = of[order], start[order], count[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    rows = [(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.table(
        {
            "part": pa.array([int(part[a]) for a, _ in rows], pa.int32()),
            "ids": pa.array([blob(of[a:b], np.int64) for a, b in rows], pa.binary()),
            "starts": pa.array([blob(start[a:b], np.int32) for a, b in rows], pa.binary()),
            "counts": pa.array([blob(count[a:b], np.int32) for a, b in rows], pa.binary()),
        }
    )


def covered(runs: pa.Table, ids: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Which elements stand in a removed window. ``first``: where each text's elements begin, and the end of all."""
    read = lambda c, kind: np.frombuffer(b"".join(runs[c].to_pylist()), kind)
    of, start, count = read("ids", np.int64), read("starts", np.int32), read("counts", np.int32)
    turn = np.zeros(first[-1] + 1, np.int64)
    order = np.argsort(of, kind="stable")
    a, b = np.searchsorted(of[order], ids), np.searchsorted(of[order], ids, "right")
    text = np.repeat(np.arange(len(ids)), b - a)
    k = order[np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a) + np.arange(len(text))]
    begin = first[:-1][text] + start[k]
    np.add.at(turn, begin, 1)
    np.add.at(turn, begin + count[k] + width - 1, -1)
    return np.cumsum(turn)[:-1] > 0


def remove_repeats(
    docs: DataFrame,
    width: int = 20,
    own_spaces: bool = False,
    whole_rows: bool = False,
    key: str = "doc_id",
    text: str = "text",
    parts: int | None = None,
) -> DataFrame:
    """Remove each word that stands in a window of ``width`` words which also starts earlier.

    Earlier means in a text with a smaller key (a whole number), or earlier in the same text. Windows are
    judged on the texts as given. Words are what stands between ASCII white space.

    Returns for each row the key, ``n_words``, ``n_removed`` and ``kept``: the words left, joined by
    one space; with ``own_spaces``, the text without the removed words and the white space after them.
    A null text has no words and an empty ``kept``. Rows that repeat a key are versions of one text: none is
    earlier than another, and each is cut where any is. Null keys count as the smallest.
    With ``whole_rows``, a column ``row`` holds each input row as a struct instead of the key alone.
    ``parts`` is the number of groups that words are compared and texts are cut in.
    """
    parts = parts or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    id_ = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(id_.alias("id"), F.col(text).alias("text"))
    repeated = (
        window_blocks(rows, width, parts)
        .groupBy("part")
        .applyInArrow(lambda group: settle(group, parts), RUNS)
    )

    def cut(_, texts: pa.Table, runs: pa.Table) -> pa.Table:
        data, offsets = flat(texts["text"])
        starts, ends, first = spans(~SPACE[data], offsets)
        gone = covered(runs, texts["id"].to_numpy(), first, width)
        removed = np.concatenate([[0], np.cumsum(gone)])
        n_removed = removed[first[1:]] - removed[first[:-1]]
        keep = (~gone).tolist()
        raw, kept = data.tobytes(), []
        for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist(), strict=False)):
            whole = raw[offsets[i] : offsets[i + 1]]
            if not own_spaces:
                words = whole.split()
                kept.append(b" ".join(compress(words, keep[a:b]) if n_removed[i] else words))
            elif n_removed[i]:
                upto = [*starts[a + 1 : b].tolist(), int(offsets[i + 1])]
                kept.append(b"".join(raw[x:y] for x, y, k in zip(starts[a:b].tolist(), upto, keep[a:b], strict=True) if k))
            else:
                kept.append(whole)
        return pa.table(
            {"row": texts["row"], "n_words": np.diff(first), "n_removed": n_removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())}
        )

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]) if whole_rows else F.col(key)
    dealt = docs.select(id_.alias("id"), F.col(text).alias("text"), row.alias("row"))
    dealt = dealt.withColumn("part", F.pmod("id", F.lit(parts)).cast("int"))
    out = (
        dealt.groupBy("part")
        .cogroup(repeated.groupBy("part"))
        .applyInArrow(cut, with_key(dealt, ["row"], "n_words long, n_removed long, kept string"))
    )
    return out if whole_rows else out.withColumnRenamed("row", key)
