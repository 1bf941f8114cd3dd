"""Score texts with a gated recurrent language model trained on the corpus.

Word counts are exact and cover all texts that may be learned from. Texts are dealt into
parts; each part asks for the counts of its own words only, so no task holds the vocabulary.

The output is factored into classes: the network gives a word's class, then the word
within it. The most frequent words form classes of their own, in order of frequency. Rarer
words are classed by their first and last byte, and within such a class follow
their counts. Before training the model equals those counts, so training starts from them.

Tasks train copies of the network, by truncated backpropagation with the state carried
from window to window. After each round the copies are averaged, weighted by the tokens
they saw. Together the rounds cover every text that may be learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicepulse.llm.textblocks import BYTE_VALUE, LOWER, SPACE, flat, slices, span_hashes, spans
from devicepulse.session import shared_dir

UNITS, HEAD, CLASS_WORDS, RARE = 16, 1024, 32, 64
WINDOW = 16
#: In training, a longer text is learned as several side by side.
STREAM = 256
#: Bytes of text learned from at once. Larger slices take less time for each text, but the weights improve less often.
LEARNED = 1 << 19
#: Tokens whose texts are scored side by side. A long text takes as many steps alone as with others beside it.
SCORED = 3_000_000
CLASSES = HEAD // CLASS_WORDS + RARE
#: The token after each text's last word.
END = np.uint64(0x454E44 << 8)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and where each text's begin. The lowest bits of a hash hold the word's rare class."""
    data = LOWER[data]
    starts, ends, first = spans(~SPACE[data], offsets)
    edge = (data[starts].astype(np.uint64) * np.uint64(7) + data[ends - 1]) % np.uint64(RARE)
    word = span_hashes(BYTE_VALUE[data], starts, ends) & ~np.uint64(RARE - 1) | edge
    texts = np.arange(len(offsets) - 1)
    return np.insert(word, first[1:], END), first + np.append(texts, len(texts))


def tally(word: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and the sum of their weights."""
    order = np.argsort(word)
    heads = np.flatnonzero(np.concatenate([[True], word[order][1:] != word[order][:-1]]))
    return word[order][heads], np.add.reduceat(weight[order].astype(np.int64), heads)


class Network:
    """The model's weights, with the counts that fix its rare words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, rare_tokens: np.ndarray, rare_words: np.ndarray):
        """``words`` by falling count; the rest by class: tokens and distinct words."""
        self.place = np.argsort(words)
        self.sorted = words[self.place]
        self.rare_size = rare_tokens + 0.5 * (rare_words + 1)
        full = np.zeros(HEAD)
        full[: len(counts)] = counts
        head = (full + 1e-3).reshape(-1, CLASS_WORDS)
        rng = np.random.default_rng(1)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        mass = np.concatenate([head.sum(1), self.rare_size])
        self.w = {
            "input": small(HEAD + RARE, 3 * UNITS),
            "turn": small(UNITS, 3 * UNITS),
            "class": np.zeros((UNITS, CLASSES), np.float32),
            "class_bias": np.log(mass / mass.sum()).astype(np.float32),
            "word": np.zeros((HEAD // CLASS_WORDS, UNITS, CLASS_WORDS), np.float32),
            "word_bias": np.log(head / head.sum(1, keepdims=True)).astype(np.float32),
        }
        self.w["input"][:, :UNITS] += 1  # keep the state at first

    def ids(self, word: np.ndarray) -> np.ndarray:
        """Frequent words by rank, others by class after them."""
        at = np.minimum(np.searchsorted(self.sorted, word), max(0, len(self.sorted) - 1))
        known = self.sorted[at] == word if len(self.sorted) else np.zeros(len(word), bool)
        return np.where(known, self.place[at] if len(self.sorted) else 0, HEAD + (word & np.uint64(RARE - 1)).astype(np.int64))

    def advance(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """One token further, from the tokens' input weights: keep and reset gates, candidate, its recurrent part, new state."""
        turned = state @ self.w["turn"]
        gates = x[:, : 2 * UNITS] + turned[:, : 2 * UNITS]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        inner = turned[:, 2 * UNITS :]
        new = np.tanh(x[:, 2 * UNITS :] + reset * inner)
        return gates, new, inner, new + keep * (state - new)

    def output(self, state: np.ndarray, target: np.ndarray, grad: dict | None = None):
        """Log probability of each target (of a rare word, of its class), or with ``grad`` also the states' gradient."""
        rare = target >= HEAD
        group = np.where(rare, target - HEAD + HEAD // CLASS_WORDS, target // CLASS_WORDS)
        score, near = log_softmax(state @ self.w["class"] + self.w["class_bias"], group)
        back = None
        if grad is not None:
            grad["class"] += state.T @ near
            grad["class_bias"] += near.sum(0)
            back = near @ self.w["class"].T
        # Rows in order of their class, so that each class is one product and all share one softmax.
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(HEAD // CLASS_WORDS + 1)).tolist()
        order = order[: cuts[-1]]
        held = state[order]
        inner = np.empty((len(order), CLASS_WORDS), np.float32)
        some = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        for g, k in some:
            np.matmul(held[k], self.w["word"][g], out=inner[k])
            inner[k] += self.w["word_bias"][g]
        own, near = log_softmax(inner, target[order] % CLASS_WORDS)
        score[order] += own
        if grad is not None:
            pulled = np.empty_like(held)
            for g, k in some:
                grad["word"][g] += held[k].T @ near[k]
                grad["word_bias"][g] += near[k].sum(0)
                np.matmul(near[k], self.w["word"][g].T, out=pulled[k])
            back[order] += pulled
        return score, back

    def score(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Sum over each text of its tokens' log probabilities, the state carried through the whole text."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[:-1][order], size[order]
        total = np.zeros(len(size))
        state = np.zeros((len(size), UNITS), np.float32)
        states, targets, texts, held = [], [], [], 0
        last = int(size[0]) if len(size) else 0
        alive = np.searchsorted(-size, -np.arange(last), "left")  # texts longer than each step
        for t in range(last):
            n = alive[t]
            at = begin[:n] + t
            state = state[:n]
            states.append(state)
            targets.append(ids[at])
            texts.append(n)
            held += n
            if held >= 60_000 or t == last - 1:
                gained, _ = self.output(np.concatenate(states), np.concatenate(targets))
                text = np.concatenate([np.arange(n) for n in texts])
                total += np.bincount(text, gained, len(total))
                states, targets, texts, held = [], [], [], 0
            state = self.advance(self.w["input"][ids[at]], state)[-1]
        out = np.empty(len(total))
        out[order] = total
        return out

    def learn(self, ids: np.ndarray, first: np.ndarray, pace: float, memory: dict) -> None:
        """Train on texts side by side, window by window."""
        within = np.arange(len(ids)) - np.repeat(first[:-1], np.diff(first))
        first = np.append(np.flatnonzero(within % STREAM == 0), len(ids))
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[:-1][order], size[order]
        state = np.zeros((len(size), UNITS), np.float32)
        for t0 in range(0, int(size[0]), WINDOW):
            n = int((size > t0).sum())
            begin, size, state = begin[:n], size[:n], state[:n]
            steps = min(WINDOW, int(size[0]) - t0)
            at = begin[:, None] + t0 + np.arange(steps)
            inside = t0 + np.arange(steps) < size[:, None]
            x = ids[np.where(inside, at, begin[:, None])].T
            inside = inside.T
            given = self.w["input"][x]
            before, new, inner = (np.empty((steps, n, UNITS), np.float32) for _ in range(3))
            gates = np.empty((steps, n, 2 * UNITS), np.float32)
            for t in range(steps):
                before[t] = state
                gates[t], new[t], inner[t], state = self.advance(given[t], state)
            keep, reset = gates[:, :, :UNITS], gates[:, :, UNITS:]
            grad = {k: np.zeros_like(v) for k, v in self.w.items()}
            used = np.flatnonzero(inside.ravel())
            _, back = self.output(before.reshape(-1, UNITS)[used], x.ravel()[used], grad)
            ahead = np.zeros((steps * n, UNITS), np.float32)
            ahead[used] = back
            ahead = ahead.reshape(steps, n, UNITS)
            # What a step passes back is linear in the gradient of its new state; the factors of all steps are taken at once.
            of_new = (1 - keep) * (1 - new * new) * inside[:, :, None]
            of_keep = (before - new) * keep * (1 - keep) * inside[:, :, None]
            of_reset = of_new * inner * reset * (1 - reset)
            factor = np.stack([of_keep, of_reset, of_new * reset], 2)
            keep = keep * inside[:, :, None]
            moved = np.zeros((n, UNITS), np.float32)
            arrived = np.empty((steps, n, UNITS), np.float32)
            turned = np.empty((steps, n, 3 * UNITS), np.float32)
            back_turn = np.ascontiguousarray(self.w["turn"].T)
            for t in range(steps - 1, -1, -1):
                arrived[t] = moved
                np.multiply(factor[t], moved[:, None], out=turned[t].reshape(n, 3, UNITS))
                moved = moved * keep[t] + turned[t] @ back_turn + ahead[t]
            grad["turn"] += before.reshape(-1, UNITS).T @ turned.reshape(-1, 3 * UNITS)
            turned[:, :, 2 * UNITS :] = arrived * of_new
            into = turned
            flat_x, flat_into = x.ravel(), into.reshape(-1, 3 * UNITS)
            by = np.argsort(flat_x, kind="stable")
            heads = np.flatnonzero(np.diff(flat_x[by], prepend=-1))
            grad["input"][flat_x[by][heads]] = np.add.reduceat(flat_into[by], heads)
            self.improve(grad, len(used), pace, memory)

    def improve(self, grad: dict, n: int, pace: float, memory: dict) -> None:
        """One step of Adam."""
        memory["t"] = t = memory.get("t", 0) + 1
        for k, g in grad.items():
            g /= n
            mean, square = memory.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.w[k] -= pace * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)


def log_softmax(x: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each row's target, and the gradient of its negative."""
    x -= x.max(1, keepdims=True)
    e = np.exp(x)
    total = e.sum(1)
    rows = np.arange(len(x))
    score = x[rows, target] - np.log(total)
    e /= total[:, None]
    e[rows, target] -= 1
    return score.astype(np.float64), e


def train(rows: DataFrame, network: Network, share: int, rounds: int, pace: float = 0.03) -> Network:
    """Rounds of training on every ``share``-th text; each round takes texts of its own."""
    for step in range(rounds):
        chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(share * rounds)) == step * share).select("text")

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memory: dict = {}
            seen = 0
            for batch in batches:
                for part in slices(batch, limit=LEARNED):
                    word, first = tokens(*flat(part.column(0)))
                    network.learn(network.ids(word), first, pace, memory)
                    seen += len(word)
            for name, w in network.w.items() if seen else ():
                yield pa.RecordBatch.from_pydict({"name": [name], "seen": [seen], "weights": [(w.astype(np.float64) * seen).tobytes()]})

        def add(key: tuple, copies: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(w.as_py()) for w in copies["weights"])
            return pa.table({"name": [key[0].as_py()], "seen": [pa.compute.sum(copies["seen"]).as_py()], "weights": [total.tobytes()]})

        kind = "name string, seen long, weights binary"
        copies = chosen.mapInArrow(learn, kind).withColumn("pile", F.spark_partition_id() % 16)
        piles = copies.groupBy("name", "pile").applyInArrow(lambda k, t: add(k, t.drop(["pile"])), kind).collect()
        for name, w in network.w.items():
            own = [p for p in piles if p.name == name]
            if own:
                total = sum(np.frombuffer(p.weights) for p in own) / sum(p.seen for p in own)
                network.w[name] = total.reshape(w.shape).astype(np.float32)
    return network


COUNTS = "part int, words binary, counts binary"


def group_slices(group: pa.Table) -> Iterator[pa.RecordBatch]:
    """A group in slices of bounded text, as numpy needs many times the memory of the text it reads."""
    for batch in group.to_batches():
        yield from slices(batch)


def count_words(group: pa.Table, parts: int) -> pa.Table:
    """Distinct words of one part of the texts, with their counts in texts to learn from, packed by word."""
    found = []
    for texts in group_slices(group):
        word, first = tokens(*flat(texts["text"]))
        open_ = ~texts["held"].to_numpy(zero_copy_only=False)
        found.append(tally(word, np.repeat(open_, np.diff(first))))
    word, count = tally(*(np.concatenate(c) for c in zip(*found, strict=True)))
    to = (word >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(to, kind="stable")
    cuts = np.flatnonzero(np.diff(to[order].astype(np.int64), prepend=-1, append=parts))
    rows = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.table(
        {
            "to": pa.array([int(to[k[0]]) for k in rows], pa.int32()),
            "part": pa.array([group["part"][0].as_py()] * len(rows), pa.int32()),
            "words": pa.array([word[k].tobytes() for k in rows], pa.binary()),
            "counts": pa.array([count[k].astype(np.int32).tobytes() for k in rows], pa.binary()),
        }
    )


def total_words(group: pa.Table) -> pa.Table:
    """Whole counts of one range of words: an answer to each part that asked, the most frequent words, and sums by class."""
    asked = group["words"].to_pylist()
    word = np.frombuffer(b"".join(asked), np.uint64)
    names, count = tally(word, np.frombuffer(b"".join(group["counts"].to_pylist()), np.int32))
    rows = []
    for part, w in zip(group["part"].to_pylist(), asked, strict=True):
        rows.append((part, w, count[np.searchsorted(names, np.frombuffer(w, np.uint64))].tobytes()))
    top = np.lexsort((names, -count))[:HEAD]
    rows.append((-1, names[top].tobytes(), count[top].tobytes()))
    group_of = (names & np.uint64(RARE - 1)).astype(np.int64)
    tokens_of, words_of = np.bincount(group_of, count, RARE), np.bincount(group_of, count > 0, RARE)
    rows.append((-2, None, np.concatenate([tokens_of, words_of]).astype(np.int64).tobytes()))
    kinds = [pa.int32(), pa.binary(), pa.binary()]
    return pa.table({n: pa.array(c, k) for n, c, k in zip(["part", "words", "counts"], zip(*rows, strict=True), kinds, strict=True)})


def most_frequent(group: pa.Table) -> pa.Table:
    """The HEAD most frequent words of several ranges, and the sums by class over them."""
    part, words, counts = (group[c].to_pylist() for c in ("part", "words", "counts"))
    read = lambda column, kind, of: np.frombuffer(b"".join([x for x, p in zip(column, part, strict=True) if p == of]), kind)
    names, count = read(words, np.uint64, -1), read(counts, np.int64, -1)
    top = np.lexsort((names, -count))[:HEAD]
    sums = read(counts, np.int64, -2).reshape(-1, 2 * RARE).sum(0)
    return pa.table(
        {
            "words": pa.array([names[top].tobytes()], pa.binary()),
            "counts": pa.array([count[top].tobytes()], pa.binary()),
            "sums": pa.array([sums.tobytes()], pa.binary()),
        }
    )


def score_texts(
    docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", share: int = 1, rounds: int = 3, parts: int | None = None
) -> DataFrame:
    """Log probability (base 10) of every text by word counts alone and by the recurrent model.

    Learns from the texts for which ``held_out`` is not true; with a ``share`` above 1 the network
    (not the counts) takes only every ``share``-th of them. Tokens are words between ASCII white space,
    A-Z in lower case, and an end after each text. The counts give a token with count c the
    probability (c + 0.5) / (N + 0.5 (V + 1)), with N tokens and V distinct ones learned from.

    Returns for each row the key (a whole number), ``held_out``, ``n_tokens``, ``n_known`` (tokens learned from
    at least once), ``train_tokens`` (N), ``base_score`` and ``score``. A null text is empty and has only its end. Repeated
    rows each count; null keys are kept. Other columns are not read.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    shared_dir(docs.sparkSession)  # where checkpoints go
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held"))
    dealt = rows.withColumn("part", F.pmod(F.coalesce("id", F.lit(0)), F.lit(parts)).cast("int")).groupBy("part")
    asked = dealt.applyInArrow(lambda g: count_words(g, parts), "to int, part int, words binary, counts binary")
    counts = asked.groupBy("to").applyInArrow(total_words, COUNTS).checkpoint()
    # Ranges are merged in 16 piles, so that the Spark driver gets 16 rows whatever their number.
    piles = (
        counts.where("part < 0")
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(16)).alias("pile"))
        .applyInArrow(most_frequent, "words binary, counts binary, sums binary")
        .collect()
    )
    words = np.frombuffer(b"".join(p.words for p in piles), np.uint64)
    frequent = np.frombuffer(b"".join(p["counts"] for p in piles), np.int64)
    best = np.lexsort((words, -frequent))[:HEAD]
    best = best[frequent[best] > 0]
    words, frequent = words[best], frequent[best]
    sums = sum((np.frombuffer(p["sums"], np.int64) for p in piles), np.zeros(2 * RARE, np.int64))
    rare_tokens, rare_words = sums[:RARE].astype(float), sums[RARE:].astype(float)
    n, v = int(rare_tokens.sum()), int(rare_words.sum())
    group_of = (words & np.uint64(RARE - 1)).astype(np.int64)
    rare_tokens -= np.bincount(group_of, frequent, RARE)
    rare_words -= np.bincount(group_of, minlength=RARE)
    network = train(rows.where(~F.col("held")), Network(words, frequent, rare_tokens, rare_words), share, rounds)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.frombuffer(b"".join(answers["words"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(answers["counts"].to_pylist()), np.int64)
        order = np.argsort(known)
        known, counts = known[order], counts[order]
        done, waiting, held = [], [], 0
        for part in group_slices(texts):
            waiting.append(count_slice(part, known, counts))
            held += len(waiting[-1][1])
            if held > SCORED:
                done.append(with_scores(waiting))
                waiting, held = [], 0
        return pa.concat_tables([*done, *([with_scores(waiting)] if waiting else [])])

    def with_scores(slices_: list[tuple[pa.Table, np.ndarray, np.ndarray]]) -> pa.Table:
        tables, ids, sizes = zip(*slices_, strict=True)
        first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        table = pa.concat_tables(tables)
        by_network = network.score(np.concatenate(ids), first) / np.log(10)
        place = table.schema.get_field_index("score")
        return table.set_column(place, "score", pa.array(by_network + table["score"].to_numpy()))

    def count_slice(texts: pa.RecordBatch, known: np.ndarray, counts: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """What the counts say of each text, the tokens' ids for the network, and how many each text has."""
        word, first = tokens(*flat(texts["text"]))
        count = counts[np.searchsorted(known, word)]
        ids = network.ids(word)
        own = np.log10(count + 0.5)
        within = np.where(ids >= HEAD, own - np.log10(network.rare_size)[np.maximum(ids - HEAD, 0)], 0)
        add = lambda x: np.add.reduceat(x, first[:-1])
        size = np.diff(first)
        table = pa.table(
            {
                "id": texts["id"],
                "held_out": texts["held"],
                "n_tokens": size,
                "n_known": add((count > 0).astype(np.int64)),
                "train_tokens": np.full(len(texts), n),
                "base_score": add(own) - size * np.log10(n + 0.5 * (v + 1)),
                "score": add(within),
            }
        )
        return table, ids.astype(np.int32), size

    out = dealt.cogroup(counts.where("part >= 0").groupBy("part")).applyInArrow(
        score,
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return out.withColumnRenamed("id", key)
