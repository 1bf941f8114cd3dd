"""Count the tokens a byte-pair vocabulary with word ends gives for each text.

Texts are cut into pre-tokens as the vocabulary file says. Pre-tokens that a task
has not met before are merged together as one ragged array of symbols: in each
step every pre-token finds its pair of lowest rank and joins all places where that
pair stands, until no pair is left. The symbols that remain are its tokens.
A long pre-token has its ranks in a queue, with the places of each, so that a merge costs
only its neighbours and not the whole run.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from devicepulse.llm.textblocks import map_slices, with_key

#: A task forgets the counts of pre-tokens, and of the words between spaces, once they take about so many bytes.
KEPT_BYTES = 128 << 20
#: Pre-tokens of more bytes are merged by themselves.
LONG = 256
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class MergeTable:
    """Ranks of a vocabulary file of the ``tokenizers`` library, and counts of tokens by them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        end = model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pair = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pair, kind="stable")
        self.pair, self.rank = pair[order], order
        self.joined = np.array([vocab[a + b] for a, b in merges])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.known: dict[str, int] = {}
        self.chunks: dict[str, int] = {}
        self.kept = 0
        self.rank_of: dict[int, int] = {}

    def normal(self, text: str) -> str:
        """Composed characters in lower case; each capital alone, so a final sigma is like any other."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def split(self, text: str) -> tuple[int, list[str]]:
        """Number of special strings in a text, and the pre-tokens around them."""
        if self.special is None or "<|" not in text:
            return 0, self.words.findall(self.normal(text))
        around = self.special.split(text)
        return len(around) - 1, [w for part in around for w in self.words.findall(self.normal(part))]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        want = left << 32 | right
        at = np.searchsorted(self.pair, want)
        at[at == len(self.pair)] = 0
        return np.where(self.pair[at] == want, self.rank[at], NO_RANK)

    def count_long(self, data: bytes) -> int:
        """Tokens of one long word: the pair of lowest rank is joined at all its places, from left to right."""
        if not self.rank_of:
            self.rank_of = dict(zip(self.pair.tolist(), self.rank.tolist(), strict=True))
        values = self.inner[np.frombuffer(data, np.uint8)]
        values[-1] = self.last[data[-1]]
        first = self.ranks(values[:-1], values[1:])
        places: dict[int, list[int]] = {}
        for i in np.flatnonzero(first != NO_RANK).tolist():
            places.setdefault(int(first[i]), []).append(i)
        queue, symbol, n = list(places), values.tolist(), len(values)
        heapq.heapify(queue)
        after, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
        while queue:
            rank = heapq.heappop(queue)
            made = int(self.joined[rank])
            for i in sorted(places.pop(rank)):
                j = after[i]
                if symbol[i] < 0 or j == n or self.rank_of.get(symbol[i] << 32 | symbol[j]) != rank:
                    continue
                symbol[i], symbol[j], after[i], left = made, -1, after[j], left - 1
                if after[j] < n:
                    before[after[j]] = i
                for a, b in ((before[i], i), (i, after[i])):
                    if a >= 0 and b < n and (new := self.rank_of.get(symbol[a] << 32 | symbol[b])) is not None:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(queue, new)
                        places[new].append(a)
        return left

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; all but long words are merged together."""
        raw = [w.encode() for w in words]
        long = [i for i, w in enumerate(raw) if len(w) > LONG]
        if long:
            tokens = np.zeros(len(raw), np.int64)
            tokens[long] = [self.count_long(raw[i]) for i in long]
            short = np.setdiff1d(np.arange(len(raw)), long)
            tokens[short] = self.count([words[i] for i in short])
            return tokens
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        symbol = self.inner[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.cumsum(size) - 1
        symbol[ends] = self.last[np.frombuffer(b"".join(raw), np.uint8)[ends]]
        word = np.repeat(np.arange(len(raw)), size)
        tokens = np.zeros(len(raw), np.int64)
        while len(symbol):
            rank = np.full(len(symbol), NO_RANK)  # of the pair that starts at each symbol
            inside = np.flatnonzero(word[1:] == word[:-1])
            rank[inside] = self.ranks(symbol[inside], symbol[inside + 1])
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, heads)
            length = np.diff(heads, append=len(symbol))
            done = best == NO_RANK
            tokens[word[heads[done]]] = length[done]
            best = np.repeat(best, length)
            merge = (rank == best) & (best != NO_RANK)
            # Of overlapping places (a a a) the first, third and so on merge.
            place = np.flatnonzero(merge)
            chain = np.cumsum(np.diff(place, prepend=-2) != 1) - 1
            odd = (np.arange(len(place)) - np.searchsorted(chain, chain)) % 2 == 1
            place = place[~odd]
            symbol[place] = self.joined[rank[place]]
            keep = best != NO_RANK
            keep[place + 1] = False
            symbol, word = symbol[keep], word[keep]
        return tokens

    def count_texts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. No pre-token has a space, so words between spaces are counted once each."""
        if self.kept > KEPT_BYTES:
            self.chunks.clear()
            self.known.clear()
            self.kept = 0
        words = [t.split(" ") for t in texts]
        new = list(set().union(*words) - self.chunks.keys())
        cut = [self.split(w) for w in new]
        missing = list(set().union(*(parts for _, parts in cut)) - self.known.keys())
        if missing:
            self.known.update(zip(missing, self.count(missing).tolist(), strict=True))
        self.kept += sum(len(w) + 160 for w in missing) + sum(len(w) + 160 for w in new)
        known = self.known.__getitem__
        self.chunks.update(zip(new, [special + sum(map(known, parts)) for special, parts in cut], strict=True))
        return [sum(map(self.chunks.__getitem__, w)) for w in words]


_tables: dict[str, MergeTable] = {}


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of every text by a byte-pair vocabulary file.

    Returns one row for each input row: the key, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null or empty text has 0 tokens.
    Special strings inside a text count as one token each, as the library reads them.
    Repeated rows and null keys pass through; other columns of the input are not read.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if vocabulary not in _tables:
            _tables[vocabulary] = MergeTable(vocabulary)
        table = _tables[vocabulary]
        texts = [t or "" for t in batch.column(1).to_pylist()]
        n = np.array(table.count_texts(texts), np.int64)
        size = [len(t.encode()) for t in texts]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(n), pa.array(n > limit)],
            names=[key, "n_bytes", "n_tokens", "over_limit"],
        )

    rows = docs.select(key, text)
    return map_slices(rows, work, with_key(rows, [key], "n_bytes long, n_tokens long, over_limit boolean"), text)
