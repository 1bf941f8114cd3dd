"""Find words of documents that stand in test items, by winnowed fingerprints.

Documents and items are cut into grams of a few words. Of the gram hashes in each
sliding window only the least is kept. A passage of ``window`` words that a document
shares with an item holds a whole sliding window, so both sides keep the same gram of
it. Kept grams are joined by their words, and each hit is extended to both sides.

A bit table of the items' grams, of fixed size, keeps most grams of clean documents out of the
join. It only saves work: the join decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicepulse.llm.textblocks import BYTE_VALUE, HASHED_BYTES, LOWER, flat, map_slices, span_hashes, spans, with_key
from devicepulse.session import shared_dir

#: Bits of the table of the items' grams; at most so many numbers reach the Spark driver.
TABLE_BITS = 22

#: Bytes of words: letters, digits and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

GRAMS = "n_words long, at long, gram string, before array<string>, after array<string>"


def window_least(x: np.ndarray, n: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over x[i : i + n] for each i; ``fill`` stands beyond the end."""
    out, width = np.concatenate([x, np.full(n, fill, x.dtype)]), 1
    while 2 * width <= n:
        out[:-width] = pick(out[:-width], out[width:])
        width *= 2
    if width < n:
        out[: len(x)] = pick(out[: len(x)], out[n - width : n - width + len(x)])
    return out[: len(x)]


def winnowed(hashes: np.ndarray, room: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Places of the grams that are least in some window; ``room``: words from each place to its text's end."""
    top = np.iinfo(np.uint64).max
    width = window - gram + 1
    least = window_least(np.where(room >= gram, hashes, top), width, np.minimum, top)
    least[room < window] = 0
    # A place is kept if its hash is the least of one of the windows that hold it.
    highest = window_least(least[::-1], width, np.maximum, 0)[::-1]
    return np.flatnonzero((hashes <= highest) & (room >= gram) & (highest > 0))


def kept_grams(
    rows: DataFrame, text: str, gram: int, window: int, lengths: list[int], table: np.ndarray | None, items: bool
) -> DataFrame:
    """Kept grams of each text with the words around them, and a row with only ``n_words`` for each document.

    ``lengths``: word counts of items shorter than a window. Such an item is a gram of its own,
    and documents keep all grams of those lengths.
    """
    keys = [c for c in rows.columns if c != text]
    reach = window - gram

    # A document's own row has a gram that no text holds, so that a join deals these rows out evenly.
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat(batch.column(batch.schema.get_field_index(text)))
        data = LOWER[data]
        starts, ends, first = spans(WORD[data], offsets)
        count = np.diff(first)
        word = span_hashes(BYTE_VALUE[data], starts, ends)
        row = np.repeat(np.arange(batch.num_rows), count)
        room = first[1:][row] - np.arange(len(word))
        found: list[tuple[int, int, int]] = []  # row, place, words
        for size in sorted({*lengths, gram}):
            place = np.arange(len(word))
            hashes = np.zeros(len(word), np.uint64)
            fits = room >= size
            hashes[fits] = span_hashes(word, place[fits], place[fits] + size)
            kept = []
            if size == gram:
                kept.append(winnowed(hashes, room, gram, window))
            if size in lengths:
                whole = fits if not items else fits & (count[row] == size)
                kept.append(np.flatnonzero(whole))
            at = np.unique(np.concatenate(kept))
            if table is not None:
                slot = hashes[at] >> np.uint64(64 - TABLE_BITS)
                at = at[table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
            found += zip(row[at].tolist(), at.tolist(), [size] * len(at), strict=True)
        raw = data.tobytes()
        begin, close = starts.tolist(), ends.tolist()
        bound = first.tolist()
        read = lambda a, b: [raw[begin[i] : close[i]].decode(errors="replace") for i in range(a, b)]
        out: list[tuple] = [] if items else [(r, n, None, f"\n{r}", None, None) for r, n in enumerate(count.tolist())]
        for r, i, size in found:
            before = read(max(bound[r], i - reach), i)[::-1]
            after = read(i + size, min(bound[r + 1], i + size + reach))
            out.append((r, None, i - bound[r], " ".join(read(i, i + size)), before, after))
        index = pa.array([x[0] for x in out], pa.int64())
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string())]
        names = ["n_words", "at", "gram", "before", "after"]
        return pa.RecordBatch.from_arrays(
            [batch.column(k).take(index) for k in keys]
            + [pa.array([x[j + 1] for x in out], kind) for j, kind in enumerate(kinds)],
            names=keys + names,
        )

    return map_slices(rows, work, with_key(rows, keys, GRAMS), text, HASHED_BYTES)


def agreement(left: str, right: str, most: int) -> Column:
    """How many first elements two arrays share, up to ``most``."""
    same = F.lit(0)
    for n in range(most, 0, -1):
        here = F.coalesce(F.get(left, F.lit(n - 1)) == F.get(right, F.lit(n - 1)), F.lit(False))
        same = F.when(here, same + 1).otherwise(0)
    return same


def gram_table(grams: DataFrame) -> np.ndarray:
    """Bit table of the grams of all items; the hashes are those of ``kept_grams``."""

    def slot(batches):
        for batch in batches:
            data, offsets = flat(batch.column(0))
            starts, ends, first = spans(data != 0x20, offsets)
            word = span_hashes(BYTE_VALUE[data], starts, ends)
            hashes = span_hashes(word, first[:-1], first[1:]) >> np.uint64(64 - TABLE_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(hashes).astype(np.int64))], names=["slot"])

    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    at = np.array([r.slot for r in grams.select("gram").mapInArrow(slot, "slot long").distinct().collect()], np.int64)
    np.bitwise_or.at(table, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return table


SPANS = "array<struct<start:bigint,end:bigint>>"


def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each row that overlap or touch; they come sorted by start. Also counts the words in them."""
    for batch in batches:
        key, n_words, spans_, items = batch.columns
        flat_, size = spans_.flatten(), pc.list_value_length(spans_).to_numpy(zero_copy_only=False)
        start, end = (flat_.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        row = np.repeat(np.arange(len(size)), size)
        # The furthest end so far; rows are set apart, so that one pass serves all.
        apart = row * (end.max(initial=0) + 1)
        furthest = np.maximum.accumulate(end + apart)
        opens = np.ones(len(row), bool)
        opens[1:] = (row[1:] != row[:-1]) | (start[1:] + apart[1:] > furthest[:-1])
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(row)) - 1 if len(first) else first
        start, end, row = start[first], (furthest - apart)[last], row[first]
        cuts = np.searchsorted(row, np.arange(len(size) + 1)).astype(np.int32)
        hits = pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"]))
        n_hit = np.bincount(row, end - start, len(size)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [key, n_words, hits, pa.array(n_hit), items], names=[*batch.schema.names[:2], "hits", "n_hit", "items"]
        )


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    gram: int = 5,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Words of each document that stand inside an occurrence of an item's window.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item.
    Words are runs of letters, digits and characters beyond ASCII, in lower case (A-Z).

    Returns one row for each document: the key, ``n_words``, ``hits`` (maximal spans
    of hit words, as structs of ``start`` and ``end``), ``n_hit`` (words in them) and
    ``items`` (the items that occur, sorted as strings). A null or empty text has no
    words. Items without words never occur, and equal items each count. Rows that repeat
    both key and text are one document; null keys are a key of their own. Other columns are not read.
    """
    shared_dir(docs.sparkSession)  # where checkpoints go
    tests = items.select(F.col(item_key).cast("string").alias("item"), F.col(text).alias("text"))
    tests = tests.where(F.col("item").isNotNull() & F.col("text").isNotNull())
    shorter = kept_grams(tests, "text", gram, window, list(range(1, window)), None, True)
    # Of an item shorter than a window only the whole counts; its length is that of its gram.
    whole = (F.size("before") == 0) & (F.size("after") == 0) & (F.size(F.split("gram", " ")) < window)
    tests_grams = shorter.select("item", "gram", "before", "after", whole.alias("whole")).checkpoint()
    lengths = [r.n for r in tests_grams.where("whole").select(F.size(F.split("gram", " ")).alias("n")).distinct().collect()]
    table = gram_table(tests_grams)
    source = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    grams = kept_grams(source, "text", gram, window, lengths, table, False)
    reach = window - gram
    t = tests_grams.select(
        "item", F.col("gram").alias("item_gram"), F.col("before").alias("item_before"), F.col("after").alias("item_after"), "whole"
    )
    joined = grams.join(t, F.col("gram") == F.col("item_gram"), "left")
    left = F.when(F.col("whole"), 0).otherwise(agreement("before", "item_before", reach))
    right = F.when(F.col("whole"), 0).otherwise(agreement("after", "item_after", reach))
    size = F.size(F.split("gram", " "))
    span = joined.select("doc", "version", "n_words", "at", "item", "whole", left.alias("l"), right.alias("r"), size.alias("size"))
    real = F.col("item").isNotNull() & (F.col("whole") | (F.col("l") + F.col("r") + F.col("size") >= window))
    hit = F.when(real, F.struct((F.col("at") - F.col("l")).alias("start"), (F.col("at") + F.col("size") + F.col("r")).alias("end")))
    by_doc = span.groupBy("doc", "version").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(hit)).alias("spans"),
        F.array_sort(F.collect_set(F.when(real, F.col("item")))).alias("items"),
    )
    out = by_doc.select(F.col("doc").alias(key), "n_words", "spans", "items")
    return out.mapInArrow(join_spans, with_key(out, [key, "n_words"], f"hits {SPANS}, n_hit long, items array<string>"))
