"""Encode texts with a merge-type SentencePiece model, and decode the ids again.

The encoder does not replay merges. A sequence of pieces is the model's answer
exactly when each two neighbours are what merging their joined text would give.
So it walks a word from left to right, takes the longest piece that an
Aho-Corasick automaton found at the position, and checks it against the piece
before. Where no piece fits, it steps back and marks the position as failed in a
bitfield, so that no position is tried twice.

Words repeat, so each task keeps the answers for words it has met; the memory is
emptied between texts once it takes about ``KEPT_BYTES``.
"""

from __future__ import annotations

import heapq

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from devicepulse.llm.textblocks import map_slices, with_key

MARK = "▁"
KEPT_BYTES = 96 << 20
KEPT_PAIRS = 200_000


class PieceModel:
    """Vocabulary of a merge-type model, with exact encoding and decoding."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.end, self.unknown = model.eos_id(), model.unk_id()
        # A space stands for the mark throughout, as in the texts themselves.
        self.piece = [model.id_to_piece(i).replace(MARK, " ") for i in range(model.get_piece_size())]
        self.byte_id = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = self.unknown not in self.byte_id
        self.byte_of = {i: b for b, i in enumerate(self.byte_id)} if self.has_bytes else {}
        self.hidden = {i for i in range(len(self.piece)) if model.is_control(i)}
        special = self.hidden | set(self.byte_of) | {self.unknown}
        self.score = {p: model.get_score(i) for i, p in enumerate(self.piece) if i not in special}
        self.id = {p: i for i, p in enumerate(self.piece) if i not in special}
        order = {s: r for r, s in enumerate(sorted(set(self.score.values()), reverse=True))}
        #: When merging forms a piece: 0 comes first. A single character is there from the start.
        self.rank = {p: order[s] for p, s in self.score.items()}
        #: Where no piece continues across a space or a line feed, parts between them are encoded alone.
        self.splits = not any(" " in p.lstrip(" ") or "\n" in p for p in self.id)
        #: The last merge that forms each piece.
        self.halves: dict[str, tuple[str, str]] = {}
        self.found = ahocorasick.Automaton()
        for p in self.id:
            if len(p) > 1 and self.merged(p) == [p]:  # others never come out of merging
                self.found.add_word(p, len(p))
        self.found.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, str] = {}
        self.changed: dict[str, str] = {}
        self.kept = 0

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored pair again and again."""
        part: list[str | None] = list(text)
        right = list(range(1, len(part) + 1))
        left = list(range(-1, len(part) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(part) and (s := self.score.get(p := part[a] + part[b])) is not None:
                heapq.heappush(queue, (-s, a, b, p))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        while queue:
            _, a, b, p = heapq.heappop(queue)
            if part[a] is None or part[b] is None or right[a] != b or part[a] + part[b] != p:
                continue
            self.halves.setdefault(p, (part[a], part[b]))
            part[a], part[b], right[a] = p, None, right[b]
            if right[a] < len(part):
                left[right[a]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in part if p is not None]

    def compatible(self, a: str, b: str) -> bool:
        """Whether merging the joined text of two pieces leaves just these two.

        Takes the merges of both pieces back, the latest first, and looks at each step
        whether the parts that meet would have merged across the border before.
        """
        if a[-1] == b[0] == " ":  # pieces of spaces alone share one score
            return self.merged(a + b) == [a, b]
        rank, halves, limit = self.rank, self.halves, len(self.rank)
        while True:
            across = rank.get(a + b)
            if across is not None and across < limit:
                return False
            made_a = rank[a] if len(a) > 1 else -1
            made_b = rank[b] if len(b) > 1 else -1
            if made_a > made_b:
                limit, a = made_a, halves[a][1]
            elif made_b >= 0:
                # Of equal merges the left one comes first, here the one across the border.
                limit, b = made_b + 1, halves[b][0]
            else:
                return True

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text, by backtracking over the longest matches."""
        n = len(text)
        longest = [1] * n
        for last, size in self.found.iter(text):
            longest[last + 1 - size] = size
        if not n or longest[0] == n:
            return [text] if n else []
        fits, known = self.fits, self.found
        failed = 0
        out: list[str] = []
        before, start, k = "", 0, longest[0]
        while start < n:
            while k:
                if not failed >> (start + k) & 1:
                    p = text[start : start + k]
                    if k == 1 or p in known:
                        if not before:
                            break
                        fit = fits.get((before, p))
                        if fit is None:
                            if len(fits) >= KEPT_PAIRS:
                                fits.clear()
                            fit = fits[before, p] = self.compatible(before, p)
                        if fit:
                            break
                k -= 1
            if k:
                out.append(p)
                before, start = p, start + k
                k = longest[start] if start < n else 0
            else:  # nothing fits here: go back and try a shorter piece there
                failed |= 1 << start
                k = len(out.pop())
                start -= k
                k -= 1
                before = out[-1] if out else ""
        return out

    def ids(self, pieces: list[str]) -> list[int]:
        out: list[int] = []
        for p in pieces:
            i = self.id.get(p)
            if i is not None:
                out.append(i)
            elif self.has_bytes:
                out.extend(self.byte_id[b] for b in p.encode())
            else:
                out.append(self.unknown)
        return out

    def parts(self, text: str) -> list[str]:
        """The text as the model reads it, cut where no piece can continue."""
        text = " " + text.replace(MARK, " ") if text else ""
        if not self.splits:
            return [text]
        out: list[str] = []
        for k, line in enumerate(text.split("\n")):
            if k:
                out.append("\n")
            first, *words = line.split(" ")
            if first:
                out.append(first)
            if "" not in words:
                out += [" " + w for w in words]
                continue
            spaces = ""
            for w in words:
                spaces += " "
                if w:
                    out.append(spaces + w)
                    spaces = ""
            if spaces:
                out.append(spaces)
        return out

    def learn(self, part: str) -> str:
        """Encode one part and keep its ids, as decimals each with a space before."""
        ids = self.ids(self.pieces(part))
        back = self.decode(ids, False)
        if back != part:
            self.changed[part] = back
        out = self.words[part] = "".join([f" {i}" for i in ids])
        self.kept += 230 + 2 * len(part) + len(out)  # two strings, their places, and wide characters
        return out

    def round_trip(self, text: str) -> tuple[str, str]:
        """Decimal ids of a text, each with a space before, and the text they decode to."""
        if self.kept > KEPT_BYTES:
            self.words.clear()
            self.changed.clear()
            self.kept = 0
        parts = self.parts(text)
        known, learn = self.words.get, self.learn
        ids = "".join([known(p) or learn(p) for p in parts])
        if self.changed:
            parts = [self.changed.get(p, p) for p in parts]
        return ids, "".join(parts)[1:]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin or end."""
        return [int(i) for i in self.round_trip(text)[0].split()]

    def decode(self, ids: list[int], opens: bool = True) -> str:
        """Text of ids; ``opens`` drops the space that encoding puts before a text."""
        if self.byte_of.keys().isdisjoint(ids) and self.hidden.isdisjoint(ids) and self.unknown not in ids:
            text = "".join([self.piece[i] for i in ids])
            return text[1:] if opens and text.startswith(" ") else text
        out: list[str] = []
        held = bytearray()
        for i in [*ids, -1]:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            if held:
                out.append(held.decode(errors="replace"))
                held.clear()
            if i >= 0 and i not in self.hidden:
                out.append(" ⁇ " if i == self.unknown else self.piece[i])
        text = "".join(out)
        return text[1:] if opens and text.startswith(" ") else text


_models: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once in each Python process."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, with an end id, and decode the ids again.

    Returns one row for each input row: the key, ``n_tokens``, ``ids`` (decimal ids
    joined by one space, the end id last) and ``decoded``. A null or empty text has
    only the end id and decodes to an empty text. Repeated rows and null keys pass
    through; other columns of the input are not read.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = piece_model(model)
        end = f" {coder.end}"
        ids, decoded = [], []
        for t in batch.column(1).to_pylist():
            encoded, back = coder.round_trip(t or "")
            ids.append((encoded + end)[1:])
            decoded.append(back)
        n = [x.count(" ") + 1 for x in ids]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            names=[key, "n_tokens", "ids", "decoded"],
        )

    rows = docs.select(key, text)
    return map_slices(rows, work, with_key(rows, [key], "n_tokens long, ids string, decoded string"), text)
