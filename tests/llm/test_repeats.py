from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from devicepulse.llm import repeated_passages
from devicepulse.llm.repeated_bytes import remove_repeated_bytes
from devicepulse.llm.repeated_passages import remove_repeats
from llm.rows import table, texts


def without_earlier(rows, width, units):
    """Brute force: for each text its units and which of them stand in a window that starts earlier."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        u = units(text or "")
        gone = [False] * len(u)
        for i in range(len(u) - width + 1):
            window = tuple(u[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        out[key] = u, gone
    return out


@pytest.mark.parametrize("width", [2, 7, 20])
def test_repeated_words_match_brute_force(spark, width):
    rows = texts(120, width)
    want = without_earlier(rows, width, lambda t: t.encode().split())
    got = remove_repeats(table(spark, rows), width).collect()
    assert len(got) == len(rows)
    for r in got:
        words, gone = want[r.doc_id]
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        assert (r.n_words, r.n_removed, r.kept) == (len(words), sum(gone), kept)


def test_own_spaces_and_whole_rows(spark):
    base = " ".join(f"w{i}" for i in range(30))
    rows = [(1, base), (2, f"new\n  start {base}\tnew end"), (3, " as it\n\nwas ")]
    got = {r.row.doc_id: r for r in remove_repeats(table(spark, rows), 20, own_spaces=True, whole_rows=True).collect()}
    assert got[2].kept == "new\n  start new end"
    assert got[3].kept == " as it\n\nwas " and got[3].row.code == "mine"


def test_repeated_rows_do_not_remove_each_other(spark):
    text = " ".join(f"w{i}" for i in range(25))
    got = remove_repeats(table(spark, [(7, text), (7, text), (None, None), (9, text)]), 20).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (7, 0), (7, 0), (9, 25)]


@pytest.mark.parametrize("width", [17, 40, 100])
def test_repeated_bytes_match_brute_force(spark, width):
    rows = texts(90, width)
    want = without_earlier(rows, width, lambda t: t.encode())
    got = remove_repeated_bytes(table(spark, rows), width).collect()
    assert len(got) == len(rows)
    for r in got:
        data, gone = want[r.doc_id]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(gone), spans)
        assert bytes(r.kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)


def test_naming_windows_takes_little_memory(monkeypatch):
    monkeypatch.setattr(repeated_passages, "map_slices", lambda docs, work, *args, **more: work)
    work = repeated_passages.window_blocks(None, 20, 9)
    # Made-up texts of numbers, 4 MB in all.
    batch = pa.RecordBatch.from_pydict({"id": list(range(400)), "text": [" ".join(map(str, range(i * 999, i * 999 + 1600))) for i in range(400)]})
    tracemalloc.start()
    try:
        assert work(batch).num_rows
        assert tracemalloc.get_traced_memory()[1] < 25 * batch.column(1).nbytes
    finally:
        tracemalloc.stop()


def test_empty_tables(spark):
    empty = table(spark, [])
    assert remove_repeats(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0
