"""Write pages to WARC archives with revisit records, index them, and read them back.

Each task appends its records to one archive file and keeps a run of index entries,
sorted by URL key and time. The runs are merged into ranges of the whole index by
loser trees, which gives every URL's captures in order.

Archives go through ``pyarrow.fs``, so their folder may be any shared store that it
knows. A file is named by the index entries that a finished task hands on; what a lost
or repeated task leaves behind is named nowhere and never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicepulse.session import run_dir

#: Pages with fewer bytes are always stored whole.
REVISIT_BYTES = 1000

INDEX = "url_key string, captured timestamp, page long, file string, offset long, length long"
RECORD = (
    "file string, offset long, page long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)


def url_key(url: str | None) -> str:
    """A URL's sort key: host parts from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = parts.hostname or ""
    except ValueError:  # a malformed host
        return (url or "").strip().lower()
    host = re.sub(r"^www\d*\.", "", host)
    port = re.search(r":(\d+)$", parts.netloc)
    port = f":{port[1]}" if port and port[1] not in ("80", "443") else ""
    query = "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{query}" if query else "")


def record(page: int | None, url: str | None, captured: str, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One record. A revisit keeps the HTTP headers, which name the payload's length, but no payload.

    The record of a page without an id gets a name of its own.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:{f'uuid:{uuid.uuid4()}' if page is None else f'page:{page}'}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url or '')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Records of an archive with one gzip member for each: offset, header fields in lower case, and body."""
    at, data = 0, b""
    while True:
        member, out = zlib.decompressobj(31), []
        used = 0
        while not member.eof:
            if not data:
                data = stream.read(1 << 20)
                if not data:
                    if used:
                        raise EOFError(f"the record at {at} is cut off")
                    return
            out.append(member.decompress(data))
            used += len(data) - len(member.unused_data)
            data = member.unused_data
        head, _, rest = b"".join(out).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        yield at, fields, rest[: int(fields["content-length"])]
        at += used


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, so a step replays one path only."""

    def __init__(self, runs: list[Iterator], key: Callable):
        self.runs, self.key, self.size = runs, key, len(runs)
        self.head = [next(r, None) for r in runs]
        self.loser = [-1] * max(1, self.size)
        for leaf in range(self.size):
            self.play(leaf)

    def beats(self, a: int, b: int) -> bool:
        x, y = self.head[a], self.head[b]
        return x is not None and (y is None or (self.key(x), a) < (self.key(y), b))

    def play(self, leaf: int) -> None:
        """Take a leaf up to the root; where a match is still open, the leaf waits there."""
        winner, node = leaf, (leaf + self.size) // 2
        while node:
            held = self.loser[node]
            if held < 0:
                self.loser[node] = winner
                return
            if self.beats(held, winner):
                self.loser[node], winner = winner, held
            node //= 2
        self.loser[0] = winner

    def __iter__(self) -> Iterator:
        while self.size and self.head[top := self.loser[0]] is not None:
            yield self.head[top]
            self.head[top] = next(self.runs[top], None)
            self.play(top)


def place(url: str, captured: datetime, page: int | None) -> tuple:
    """Order of the index; of equal URLs and times, pages without an id come first."""
    return url, captured, page is not None, page or 0


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page``, ``url``, ``captured``, ``html``, ``refers_to`` rows as records; return their index entries.

    The entries of each task form one run, sorted by URL key, time and page.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, entries, out, at = f"pages-{uuid.uuid4().hex}.warc.gz", [], None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = (row["html"] or "").encode()
                date = row["captured"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
                member = zlib.compressobj(6, wbits=31)
                made = record(row["page"], row["url"], date, payload, hashlib.sha1(payload).digest(), row["refers_to"])
                made = member.compress(made) + member.flush()
                out.write(made)
                entries.append((url_key(row["url"]), row["captured"], row["page"], name, at, len(made)))
                at += len(made)
        if out is not None:
            out.close()
            entries.sort(key=lambda e: place(*e[:3]))
            kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = ["url_key", "captured", "page", "file", "offset", "length"]
            for i in range(0, len(entries), 50_000):
                columns = zip(*entries[i : i + 50_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return pages.select("page", "url", "captured", "html", "refers_to").mapInArrow(write, INDEX)


def merge_index(entries: DataFrame) -> DataFrame:
    """The whole index in order of URL key, time and page, with the range that each entry lies in.

    Ranges are cut within a URL's history where it is long. Each task merges the runs that reach its range.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                runs.setdefault(row["file"], []).append(row)
        order = lambda row: place(row["url_key"], row["captured"], row["page"])
        # Parts of a run may arrive in any order.
        whole = [iter(sorted(run, key=order)) for run in runs.values()]
        rows: list[dict] = []
        for row in LoserTree(whole, order):
            rows.append(row)
            if len(rows) == 50_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return entries.repartitionByRange("url_key", "captured", "page").mapInArrow(merge, INDEX)


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives named in ``files`` (column ``file``), with its payload checked against its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [x.split()[0] for x in RECORD.split(", ")]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for at, head, body in records(stream):
                        http, _, payload = body.partition(b"\r\n\r\n")
                        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
                        kind = head["warc-type"]
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
                            raise ValueError(f"{name} is damaged at {at}")
                        page = lambda field: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", head.get(field, ""))) else None
                        url = head["warc-target-uri"]
                        rows.append((name, at, page("warc-record-id"), url, size, digest.hex(), kind, page("warc-refers-to")))
                for i in range(0, len(rows), 50_000):
                    columns = zip(*rows[i : i + 50_000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return files.select("file").mapInArrow(read, RECORD)


def archive_pages(
    pages: DataFrame, captured: str | None = None, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Archive pages, merge the index of the archives and read all records back.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the largest key is stored
    whole and the others as revisits of it. ``captured`` names a timestamp column; without one, or
    where it is null, a page counts as captured at the epoch. Captures of a URL at the same time are ordered by key.

    Returns for each page the key, ``url_key``, ``captured``, ``payload_bytes``, ``payload_digest``
    (hex SHA-1), ``record_type``, ``refers_to`` and ``range`` (its part of the ordered index). A null
    html is an empty payload and a null URL an empty one. Pages with a null key keep it; no other
    page refers to them. Rows that repeat a key each get a record. Other columns are not read.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "archives")
    folder = folder if re.match(r"\w+:", folder) else f"file://{folder}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    epoch = F.timestamp_seconds(F.lit(0))
    rows = pages.select(
        F.col(key).cast("long").alias("page"),
        F.col(url).alias("url"),
        (F.coalesce(F.col(captured), epoch) if captured else epoch).cast("timestamp").alias("captured"),
        F.col(html).alias("html"),
        F.octet_length(F.coalesce(F.col(html), F.lit(""))).alias("size"),
        F.sha2(F.coalesce(F.col(html), F.lit("")), 256).alias("same"),
    )
    whole = (
        rows.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("same")
        .agg(F.max("page").alias("stored"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    planned = rows.join(whole, "same", "left").withColumn(
        "refers_to", F.when(~F.col("stored").eqNullSafe(F.col("page")), F.col("stored"))
    )
    # Written once: the entries name the files.
    entries = write_archives(planned, folder).checkpoint()
    index = merge_index(entries).withColumn("range", F.spark_partition_id())
    # The list of files is short, but what is read from them is not: with their number given, the tasks stay apart,
    # and with the hint the records are not broadcast.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = read_archives(entries.select("file").distinct().repartition(parts), folder).hint("merge")
    return index.join(back, ["file", "offset"]).select(
        back["page"].alias(key), "url_key", "captured", "payload_bytes", "payload_digest", "record_type", "refers_to", "range"
    )
