"""Remove byte strings that an earlier text already has, by merging Burrows-Wheeler transforms.

Only places that can repeat are sorted. Each window of ``width`` bytes is filed under its
least gram, so equal windows meet under equal grams. A first pass over all texts finds the
grams that stand more than once; a second sends the stretches of text around those to
the tasks that compare them. Equal stretches are settled by their first copy.

A task sorts the suffixes of each shard of stretches once. It then merges the shards'
transforms: starting from an interleave that knows nothing, each round orders all
suffixes by one more byte, reading only the byte before each suffix. Suffixes that
already differ from all others drop out. After ``width`` rounds the suffixes still held
together are the repeated intervals, with ``width`` bytes in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicepulse.llm.repeated_passages import NAME_BYTES, RUNS, blob, covered, packed_runs, repeats, settle
from devicepulse.llm.textblocks import SLICE_BYTES, flat, map_slices, mix, powers, span_hashes

GRAM = 16
#: Bytes of stretches whose suffixes are sorted together.
SHARD_BYTES = 1 << 16
#: Bytes of stretches whose shards are merged together; stretches under one gram are never parted.
MERGE_BYTES = 1 << 18
_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def eights(data: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` places on as one number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(max(0, n - len(data)) + 8, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded.view(np.uint8)[:8].view(np.uint64), (n,), (1,)).copy()


def filed_windows(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows under one least gram: text, first byte, count, and the gram's hash."""
    n = len(data)
    size = np.diff(offsets)
    words = eights(data, n + 8)
    gram = mix(words[:n] * _A ^ words[8:] * _B)
    # The least hash, of equal ones the first, over the grams of each window.
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    grams, span = width - GRAM + 1, 1
    while 2 * span <= grams:
        np.minimum(least[:-span], least[span:], out=least[:-span])
        span *= 2
    if span < grams:
        least[: span - grams] = np.minimum(least[: span - grams], least[grams - span :])
    at = np.flatnonzero(np.repeat(offsets[1:], size) - np.arange(n) >= width)
    if not len(at):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, gram[:0]
    place = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    head = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    text = np.searchsorted(offsets, at[head], "right") - 1
    return text, at[head] - offsets[text], np.diff(np.append(head, len(at))), gram[place[head]]


def several(name: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which entries share their name with another."""
    order = np.argsort(name)
    heads = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]]))
    count = np.diff(np.append(heads, len(name)))
    out = np.empty(len(name), bool)
    out[order] = np.repeat(count > 1, count)
    return out


def gram_blocks(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Least grams of all texts, packed for the tasks that count them; each slice names a gram once."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        text, start, _, gram = filed_windows(*flat(batch.column(1)), width)
        if not len(text):
            return None
        ids = batch.column(0).to_numpy()
        rank = np.arange(len(gram))
        again, shared = repeats(gram, rank), several(gram, rank)
        rows = []

        def add(part: int, k: np.ndarray, names: bytes | None) -> None:
            rows.append((part, blob(ids[text[k]], np.int64), blob(start[k], np.int32), blob(np.ones(len(k)), np.int32), names))

        known = np.flatnonzero(shared)
        if len(known):
            add(int(ids[text[known[0]]] % parts), known, None)
        new = np.flatnonzero(~again)
        part = (gram[new] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        new, part = new[order], part[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        names = gram.view(np.uint8).reshape(-1, 8)[:, 8 - NAME_BYTES :]
        for a, b in zip(cuts, cuts[1:], strict=False):
            add(int(part[a]), new[a:b], names[new[a:b]].tobytes())
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
            names=["part", "ids", "words", "counts", "names"],
        )

    return map_slices(docs, work, "part int, ids binary, words binary, counts binary, names binary", limit=SLICE_BYTES)


STRETCHES = "part int, id long, start int, gram long, bytes binary"


def stretches(texts: pa.Table, runs: pa.Table, width: int, parts: int) -> pa.Table:
    """Stretches of text around grams that stand more than once.

    A stretch equal to an earlier one of the same call comes without its bytes, as settled.
    """
    read = lambda c, kind: np.frombuffer(b"".join(runs[c].to_pylist()), kind)
    of, start, count = read("ids", np.int64), read("starts", np.int32), read("counts", np.int32)
    of = np.repeat(of, count)
    start = np.repeat(start - np.cumsum(count) + count, count) + np.arange(len(of))
    texts = texts.filter(pc.is_in(texts["id"], pa.array(np.unique(of)))).sort_by("id")
    data, offsets = flat(texts["text"])
    text, first, count, gram = filed_windows(data, offsets, width)
    ids = texts["id"].to_numpy()
    if not len(text):
        return pa.table({"part": pa.array([], pa.int32()), "id": pa.array([], pa.int64()), "start": pa.array([], pa.int32()), "gram": pa.array([], pa.int64()), "bytes": pa.array([], pa.binary())})
    names, rank = np.unique(ids, return_inverse=True)
    wanted = np.searchsorted(names, of) << 32 | start
    k = np.flatnonzero(np.isin(rank[text] << 32 | first, wanted))
    text, first, count, gram = text[k], first[k], count[k], gram[k]
    begin = offsets[text] + first
    name = span_hashes(data.astype(np.uint64) + np.uint64(1), begin, begin + count + width - 1)
    again = repeats(name, rank[text] << 32 | first)
    raw = data.tobytes()
    # A settled stretch carries its count of windows as the gram, and goes straight to its text's part.
    part = np.where(again, ids[text] % parts, (gram % np.uint64(parts)).astype(np.int64))
    held = [None if g else raw[a:b] for g, a, b in zip(again.tolist(), begin.tolist(), (begin + count + width - 1).tolist(), strict=True)]
    return pa.table(
        {
            "part": pa.array(part, pa.int32()),
            "id": pa.array(ids[text]),
            "start": pa.array(first, pa.int32()),
            "gram": pa.array(np.where(again, count, gram.view(np.int64))),
            "bytes": pa.array(held, pa.binary()),
        }
    )


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a shard; ``left`` is the bytes from each place to its stretch's end.

    Compares 7 bytes first, then doubles the compared length. A stretch that ends comes first.
    """
    n, length = len(data), 7
    room = np.minimum(left, 7).astype(np.uint64)
    shift = np.uint64(8) * (np.uint64(8) - room)
    word = eights(data, n).byteswap() >> shift << shift | room
    while True:
        order = np.argsort(word)
        new = np.concatenate([[True], word[order][1:] != word[order][:-1]])
        if new.all() or length >= left.max():
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        later = np.where(left > length, rank[np.minimum(np.arange(n) + length, n - 1)], 0)
        word = rank << 32 | later
        length *= 2


def merged_intervals(pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in all pieces joined) whose next ``width`` bytes stand more than once, and their intervals."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(size)
    left = np.repeat(ends, size) - np.arange(len(data))
    shard = np.repeat((ends - 1) // SHARD_BYTES, size)
    cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    # Each shard's suffixes in order, one shard after the other; row: where a suffix stands there.
    suffix = np.concatenate([suffix_order(data[a:b], left[a:b]) + a for a, b in zip(cuts, cuts[1:], strict=False)])
    row = np.empty(len(data), np.int32)
    row[suffix] = np.arange(len(data))
    opens = left[suffix] == np.repeat(size, size)[suffix]
    before = np.where(opens, 0, data[suffix - 1])  # the transform
    behind = np.where(opens, -1, row[suffix - 1])  # the row of the suffix one byte longer
    # One interval holds all suffixes by their first 0 bytes; each round puts one more byte in front.
    byte, held, block = data[suffix], np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.int32)
    for _ in range(width):
        order = np.argsort(byte, kind="stable")
        byte, held, block = byte[order], held[order], block[order]
        new = np.ones(len(held) + 1, bool)
        new[1:-1] = (byte[1:] != byte[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(new[:-1], dtype=np.int32)
        alone = new[:-1] & new[1:]
        if alone.any():
            held, block = held[~alone], block[~alone]
        found = held, block
        longer = behind[held]
        on = longer >= 0
        byte, held, block = before[held[on]], longer[on], block[on]
    held, block = found
    return suffix[held], block


def settle_stretches(group: pa.Table, width: int, parts: int) -> pa.Table:
    """Runs of windows that start earlier elsewhere, packed by the part their text is in."""
    done = group.filter(pc.is_null(group["bytes"]))
    out = [(done["id"].to_numpy(), done["start"].to_numpy(), done["gram"].to_numpy())]
    group = group.filter(pc.is_valid(group["bytes"])).sort_by([("id", "ascending"), ("start", "ascending")])
    if len(group):
        ids, start, gram = group["id"].to_numpy(), group["start"].to_numpy(), group["gram"].to_numpy()
        size = pc.binary_length(group["bytes"]).to_numpy().astype(np.int64)
        kind = group["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
        place = np.unique(ids, return_inverse=True)[1] << 32 | start
        copy = repeats(kind, place)
        out.append((ids[copy], start[copy], size[copy] - width + 1))
        # Of different stretches, those under one gram can still share windows.
        k = np.flatnonzero(~copy)
        k = k[several(gram[k], k)]
        k = k[np.argsort(gram[k], kind="stable")]
        filed = np.concatenate([[0], np.cumsum(gram[k][1:] != gram[k][:-1])])[: len(k)]
        begun = np.concatenate([[0], np.cumsum(size[k])])[np.searchsorted(filed, filed)]
        cuts = np.flatnonzero(np.diff(begun // MERGE_BYTES, prepend=-1, append=-1)) if len(k) else k
        for a, b in zip(cuts, cuts[1:], strict=False):
            m = k[a:b]
            at, block = merged_intervals(group["bytes"].take(pa.array(m)).to_pylist(), width)
            if len(at):
                ends = np.cumsum(size[m])
                piece = np.searchsorted(ends, at, "right")
                begin = start[m][piece] + at - (ends[piece] - size[m][piece])
                later = repeats(block, (place[m][piece] >> 32) << 32 | begin)
                out.append((ids[m][piece][later], begin[later], np.ones(later.sum(), np.int64)))
    return packed_runs(*(np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)), parts)


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, key: str = "doc_id", text: str = "text", parts: int | None = None
) -> DataFrame:
    """Remove each byte that stands in a string of ``width`` bytes which also starts earlier.

    Earlier means in a text with a smaller key (a whole number), or earlier in the same text; strings may
    overlap, do not cross texts and are judged on the texts as given, as UTF-8.

    Returns for each row the key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the bytes left, as binary: a cut may fall within a character). A null text is empty. Rows that
    repeat a key are versions of one text: none is earlier than another. Null keys count as the smallest.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("id"), F.col(text).alias("text"))
    grams = gram_blocks(rows, width, parts).groupBy("part").applyInArrow(lambda g: settle(g, parts, several), RUNS)
    dealt = rows.withColumn("part", F.pmod("id", F.lit(parts)).cast("int")).groupBy("part")
    repeated = (
        dealt.cogroup(grams.groupBy("part"))
        .applyInArrow(lambda texts, runs: stretches(texts, runs, width, parts), STRETCHES)
        .groupBy("part")
        .applyInArrow(lambda g: settle_stretches(g, width, parts), RUNS)
    )

    def cut(texts: pa.Table, runs: pa.Table) -> pa.Table:
        data, offsets = flat(texts["text"])
        gone = covered(runs, texts["id"].to_numpy(), offsets, width)
        removed = np.concatenate([[0], np.cumsum(gone)])
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[heads] = gone[heads]
        spans = np.concatenate([[0], np.cumsum(opens)])
        left = offsets - removed[offsets]
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(left.astype(np.int64).tobytes()), pa.py_buffer(data[~gone].tobytes())]
        )
        return pa.table(
            {
                "id": texts["id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed[offsets]),
                "n_spans": np.diff(spans[offsets]),
                "kept": kept.cast(pa.binary()),
            }
        )

    out = dealt.cogroup(repeated.groupBy("part")).applyInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return out.select(F.when(F.col("id") != lowest, F.col("id")).alias(key), "n_bytes", "n_removed", "n_spans", "kept")
