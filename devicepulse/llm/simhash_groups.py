"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints within ``bits`` of each other agree in whole on some of a few masked
parts, so each distinct fingerprint is filed once under each choice of parts. A file
is a hierarchical index: fingerprints sorted by Gray rank, whose shared leading bit
patterns are factored into upper nodes. A search compares patterns from the top,
adds up the differences, and drops a whole group once they pass the limit.

A file yields at most one link for each of its fingerprints, however many are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicepulse.llm.textblocks import map_slices, with_key
from devicepulse.operators.identity import connected
from devicepulse.session import shared_dir

#: Largest number of fingerprints searched in one piece; larger files are cut into tiles.
TILE = 200_000

#: For each byte, its eight bits in the eight bytes of a 64-bit counter.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Fingerprint of each run of hashes: the bits set in over half of them; 0 for an empty run."""
    size = np.diff(first)
    out = np.zeros(len(size), np.uint64)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    # A byte counts up to 255, so runs are added in blocks of 255 hashes.
    blocks = -(-size[full] // 255)
    start = np.repeat(first[:-1][full], blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    heads = np.cumsum(blocks) - blocks
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    for lane in range(8):
        counts = np.add.reduceat(SPREAD[lanes[:, lane]], start).view(np.uint8).reshape(-1, 8)
        total = np.add.reduceat(counts.astype(np.int64), heads, axis=0)
        set_bits = (2 * total > size[full][:, None]).astype(np.uint64)
        out[full] |= (set_bits << (np.arange(8, dtype=np.uint64) + np.uint64(8 * lane))).sum(axis=1, dtype=np.uint64)
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """SimHash of every text over shingles of words: the key and ``code``, 64 bits as a signed number."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashed: list[int] = []
        first = [0]
        xxh64 = xxhash.xxh64_intdigest
        for t in batch.column(1).to_pylist():
            words = t.encode().lower().split() if t else []
            if words:
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                starts = [0, *ends[:-1].tolist()]
                closes = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
                hashed += [xxh64(joined[a:b], 42) for a, b in zip(starts, closes, strict=False)]
            first.append(len(hashed))
        code = majority(np.array(hashed, np.uint64), np.array(first))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(code.view(np.int64))], names=[key, "code"])

    rows = docs.select(key, text)
    return map_slices(rows, work, with_key(rows, [key], "code long"), text)


def masks(bits: int, shared: int = 2) -> list[int]:
    """Masks of which two codes within ``bits`` of each other agree on at least one.

    The 64 bits are cut into ``bits + shared`` parts; each mask takes ``shared`` of them.
    """
    edges = np.linspace(0, 64, bits + shared + 1).round().astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(c) for c in combinations(parts, shared)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray order, where neighbours differ in one bit."""
    out = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        out ^= out >> np.uint64(shift)
    return out


class GrayIndex:
    """Distinct codes in Gray order, under nodes for their first 16, 32 and 48 bits."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes))
        self.codes = codes[self.order]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # patterns; first child of each node
        below = np.arange(len(codes) + 1)
        for shift in (48, 32, 16):
            pattern = self.codes >> np.uint64(shift)
            heads = np.flatnonzero(np.concatenate([[True], pattern[1:] != pattern[:-1]]))
            self.levels.append((pattern[heads], heads))
        self.levels.append((self.codes, below[:-1]))

    def near(self, code: np.uint64, bits: int) -> np.ndarray:
        """Places (in Gray order) of the codes within ``bits`` of ``code``."""
        lo, hi = np.array([0]), np.array([len(self.codes)])
        spent = np.array([0])
        for level, (pattern, heads) in enumerate(self.levels):
            a, b = np.searchsorted(heads, lo), np.searchsorted(heads, hi)
            count = b - a
            node = np.repeat(a - (np.cumsum(count) - count), count) + np.arange(count.sum())
            shift = np.uint64(48 - 16 * level)
            differ = np.bitwise_count((pattern[node] ^ (code >> shift)) & np.uint64(0xFFFF))
            spent = np.repeat(spent, count) + differ
            kept = spent <= bits
            node, spent = node[kept], spent[kept]
            lo = heads[node]
            hi = np.append(heads, len(self.codes))[node + 1]
        return lo


def forest(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every code to the others it can reach here, one for each code at most.

    The index is built anew over what is left once half of it has been reached, so
    that a group of near copies is not searched again for each of them.
    """
    root = np.full(len(codes), -1)
    index = GrayIndex(codes)
    place, seen = index.order, 0
    for start in range(len(codes)):
        if root[start] >= 0:
            continue
        root[start] = start
        queue = [start]
        while queue and len(place):
            near = place[index.near(codes[queue.pop()], bits)]
            fresh = near[root[near] < 0]
            root[fresh] = start
            queue.extend(fresh.tolist())
            seen += len(fresh) + 1
            if 2 * seen > len(place):
                place, seen = np.flatnonzero(root < 0), 0
                if len(place):
                    index = GrayIndex(codes[place])
                    place = place[index.order]
    child = np.flatnonzero(root != np.arange(len(root)))
    return child, root[child]


def links_of(group: np.ndarray, codes: np.ndarray, bits: int, small: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``group``: direct comparison in small runs, an index in large ones."""
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    size = np.diff(np.append(heads, len(group)))
    a, b = [], []
    little = np.repeat(size <= small, size)
    for step in range(1, small):
        left = np.flatnonzero(little[:-step] & (group[step:] == group[:-step])) if step < len(group) else np.zeros(0, int)
        near = left[np.bitwise_count(codes[left] ^ codes[left + step]) <= bits]
        a.append(near)
        b.append(near + step)
    for head, n in zip(heads[size > small].tolist(), size[size > small].tolist(), strict=True):
        x, y = forest(codes[head : head + n], bits)
        a.append(x + head)
        b.append(y + head)
    return np.concatenate(a), np.concatenate(b)


def near_groups(codes: DataFrame, bits: int = 4, key: str = "doc_id") -> DataFrame:
    """Documents linked, directly or through others, by codes that differ in ``bits`` or fewer.

    Takes the key and ``code`` of each document and returns both with ``component_id``, the smallest
    key in reach. Equal codes always link. A document with a null key keeps its row; its component
    is the smallest key that is not null, or null if there is none.
    """
    shared_dir(codes.sparkSession)
    codes = codes.select(key, "code").checkpoint()  # the texts are read once
    distinct = codes.groupBy("code").agg(F.min(key).alias("first")).checkpoint()
    filed = distinct.where(F.col("first").isNotNull()).select(
        "code",
        "first",
        F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks(bits)])).alias("mask", "part"),
    )
    # Files above TILE codes are cut into tiles; each pair of tiles is searched together.
    wide = filed.groupBy("mask", "part").count().where(F.col("count") > TILE)
    tiles = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1))
    tiled = (
        filed.join(wide, ["mask", "part"], "left")
        .select("code", "first", "mask", "part", F.pmod(F.xxhash64("code"), tiles).alias("tile"), tiles.alias("tiles"))
        .select("code", "first", "mask", "part", "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
        .select("code", "first", F.xxhash64("mask", "part", F.least("tile", "other"), F.greatest("tile", "other")).alias("file"))
    )
    dealt = tiled.repartition("file").sortWithinPartitions("file")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches, "file"):
            group = part["file"].to_numpy()
            first = part["first"].combine_chunks()
            a, b = links_of(group, part["code"].to_numpy().view(np.uint64), bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([first.take(pa.array(a)), first.take(pa.array(b))], names=["a", "b"])

    kind = codes.schema[key].dataType.simpleString()
    links = dealt.mapInArrow(search, f"a {kind}, b {kind}")
    joined = connected(links.distinct())
    roots = distinct.join(joined, distinct["first"] == joined["node"], "left").select(
        "code", F.coalesce("component", "first").alias("component_id")
    )
    return codes.select(key, "code").join(roots, "code").select(key, "code", "component_id")


def whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables of sorted rows in which no run of equal values of ``column`` is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        if not len(values):
            continue
        cut = int(np.searchsorted(values, values[-1]))
        if held and held[-1].column(column)[-1].as_py() == values[-1] and not cut:
            held.append(batch)
            continue
        if cut or held:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)
