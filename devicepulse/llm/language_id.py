"""Name the language of texts by how well each language's dictionary compresses them.

A dictionary is raw content: excerpts of labelled texts of one language. A text
belongs to the language whose dictionary leaves the fewest bytes. Where the best
two leave nearly the same, the text is rejected as undecided.

What a dictionary saves is bounded, so texts are compressed in blocks, each with the
dictionary: the share that it saves then does not fall with a text's length.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicepulse.llm.textblocks import map_slices, with_key

UNDETERMINED = "und"
#: Bytes of a text that are compressed at once.
BLOCK = 8 << 10
#: Everything in ASCII but letters becomes a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def plain_words(text: str) -> bytes:
    """Words of a text in lower case, without ASCII digits and marks, joined by one space."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def learn_dictionaries(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    texts: int = 400,
    excerpt: int = 500,
    size: int = 64 << 10,
) -> dict[str, bytes]:
    """One dictionary for each language, from a bounded sample of labelled rows.

    Takes ``texts`` rows of each language, those whose keys hash lowest, and of each
    its first ``excerpt`` bytes, up to ``size`` bytes a language. Rows without a text
    or a label teach nothing.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(label).alias("label"),
        F.xxhash64(F.col(key)).alias("place"),
        F.substring(text, 1, 2 * excerpt).alias("words"),
    )
    first = Window.partitionBy("label").orderBy("place", "words")
    sample = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts).collect()
    out: dict[str, list[bytes]] = {}
    for r in sorted(sample, key=lambda r: (r.label, r.n)):
        out.setdefault(r.label, []).append(plain_words(r.words)[:excerpt])
    return {k: b" ".join(v)[:size] for k, v in sorted(out.items())}


class Dictionaries:
    """Compressors of one task, one for each language."""

    def __init__(self, content: dict[str, bytes], level: int):
        self.by: list[tuple[str, zstandard.ZstdCompressor]] = []
        for name, data in content.items():
            held = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=level)
            self.by.append((name, zstandard.ZstdCompressor(level=level, dict_data=held, write_content_size=False)))

    def name(self, text: str | None) -> tuple[str, float]:
        """Language and the share of bytes by which it beats the second best."""
        words = plain_words(text) if text else b""
        if not self.by or not words or not any(map(str.isalpha, words.decode())):
            return UNDETERMINED, 0.0
        blocks = [words[at : at + BLOCK] for at in range(0, len(words), BLOCK)]
        size = sorted((sum(len(c.compress(b)) for b in blocks), name) for name, c in self.by)
        return size[0][1], 1 - size[0][0] / size[1][0] if len(size) > 1 else 1.0


def identify(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    min_margin: float = 0.002,
    level: int = 6,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Language of every text.

    Returns one row for each input row: the key, ``lang_pred``, ``score`` (0 to 1: the
    share of bytes by which the language beats the second best) and ``rejected`` (a
    score under ``min_margin``, or no language). A text that is null or has no letter
    is ``und`` with a score of 0; equal sizes go to the first name. Repeated rows and
    null keys pass through; other columns of the input are not read.
    """
    kept: list[Dictionaries] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not kept:
            kept.append(Dictionaries(dictionaries, level))
        found = [kept[0].name(t) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([n for n, _ in found], pa.string()),
                pa.array([s for _, s in found], pa.float64()),
                pa.array([n == UNDETERMINED or s < min_margin for n, s in found], pa.bool_()),
            ],
            names=[key, "lang_pred", "score", "rejected"],
        )

    rows = docs.select(key, text)
    return map_slices(rows, work, with_key(rows, [key], "lang_pred string, score double, rejected boolean"), text)


def fold(key: Column | str, folds: int = 5) -> Column:
    """Fold of a row, from its key alone: the key's CRC-32 as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds
