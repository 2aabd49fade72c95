"""Web archives: write pages as WARC records, read them back, and index their captures in one order.

Archives are gzipped WARC 1.1 files with one gzip member per record. Of pages with equal content,
one is stored in full and the others as revisit records that refer to it.

The index is built as an external merge. Reading an archive gives a run of captures, sorted by URL
key and time. The runs are written out and dealt into key ranges, and each range merges its part of
every run through a tree of losers. The ranges follow one another, so the whole index is in order
and all captures of a page stand together by time.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.sources.workspace import new_workspace
from jobtide.udf import ship_by_value

#: An archive is closed once it has reached this size.
ARCHIVE_BYTES = 1 << 30
#: Captures that one task merges, on average.
CAPTURES_PER_RANGE = 250_000
#: Record ids are UUIDs with this upper half; the lower half is the page's id.
RECORD_SPACE = 0x6A1D0C5E_7B40_8000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = ("url_key string, captured_at string, page_id bigint, archive string, offset bigint, length bigint, url string, "
           "record_type string, refers_to bigint, payload_digest string, payload_bytes bigint")
_CAPTURE_TYPES = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in (c.split() for c in CAPTURE.split(", "))])


def record_id(page_id: int) -> str:
    return f"<{uuid.UUID(int=RECORD_SPACE << 64 | page_id & (1 << 64) - 1).urn}>"


def page_of(record: str) -> int:
    low = uuid.UUID(record.strip("<>")).int & (1 << 64) - 1
    return low - (1 << 64) if low >> 63 else low


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One record, without compression; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed length and content of each gzip member of a file."""
    offset, data = 0, b""
    while data or (data := stream.read(1 << 20)):
        member, parts, length = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise EOFError(f"the archive ends within the record at {offset}")
            parts.append(member.decompress(data))
            length += len(data) - len(member.unused_data)
            data = member.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC header, HTTP header and payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, _fields(http), payload


def url_key(url: str | None) -> str:
    """A key that sorts the pages of a host, and the hosts of a domain, next to each other."""
    if url is None:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, path, query = parts.netloc.rpartition("@")[2], parts.path, parts.query
    except ValueError:  # such as an unclosed bracket in the host
        return url.lower()
    host = re.sub(r":(80|443)?$", "", host.lower()).removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (path.rstrip("/") or "/") + (f"?{query}" if query else "")


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs into one. Each inner node of the tree holds the loser of its last match,
    so replacing the winner takes one match per level."""
    runs = [iter(run) for run in runs]
    n, lowest, end = len(runs), (-1,), (1,)
    following = lambda run: next(((0, row) for row in run), end)
    heads, losers = [*map(following, runs), lowest], [n] * n

    def play(i: int) -> None:
        node = (i + n) // 2
        while node:
            if heads[losers[node]] < heads[i]:
                losers[node], i = i, losers[node]
            node //= 2
        losers[0] = i

    for i in reversed(range(n)):
        play(i)
    while n and heads[losers[0]] is not end:
        i = losers[0]
        yield heads[i][1]
        heads[i] = following(runs[i])
        play(i)


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id and refers_to of the pages whose payload another page stores."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    sums = pages.select("page_id", F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest")).where(F.col("size") >= min_bytes)
    kept = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return sums.join(kept, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Writes page_id, url and html of all pages to archives under `folder`: archive, records.

    A null html is an empty payload. Of equal payloads of at least `min_revisit_bytes`, the page
    with the largest page_id is stored. `date` (by default now) is the capture time, as in
    2026-01-31T12:00:00Z. A task that is run again writes new archives; only those listed in the
    result count.
    """
    spark, date = pages.sparkSession, date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    ship_by_value()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row:
            name, size, n = f"archives/{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row and size < ARCHIVE_BYTES:
                    page_id, url, html, refers_to = row
                    data = gzip.compress(record(page_id, url, (html or "").encode(), date, refers_to), 4, mtime=0)
                    out.write(data)
                    size, n, row = size + len(data), n + 1, next(rows, None)
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [n]})

    # Written first, so that Spark knows whether the revisits are small enough to broadcast.
    _revisits(pages, min_revisit_bytes).write.parquet(f"{folder}/revisits")
    marked = pages.select("page_id", "url", "html").join(spark.read.parquet(f"{folder}/revisits"), "page_id", "left")
    marked.mapInArrow(write, "archive string, records bigint").write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Reads archives into CAPTURE rows, each archive's in order of URL key and time."""
    ship_by_value()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            run = []
            with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                for offset, length, content in members(file):
                    warc, http, payload = parse(content)
                    digest, size, refers_to = warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"]), warc.get("WARC-Refers-To")
                    if refers_to is None and (len(payload), digest_of(payload)) != (size, digest):
                        raise ValueError(f"{name}: the record at {offset} doesn't match its digest")
                    url = warc.get("WARC-Target-URI")
                    run.append((url_key(url), warc["WARC-Date"], page_of(warc["WARC-Record-ID"]), name, offset, length, url, warc["WARC-Type"],
                                refers_to and page_of(refers_to), digest, size))
            yield from _batches(sorted(run))

    # The names are few bytes, which Spark would give to one task unless told the number.
    return archives.select("archive").repartitionByRange(max(1, archives.count()), "archive").mapInArrow(read, CAPTURE)


def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := [row for _, row in zip(range(10_000), rows)]:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*part), _CAPTURE_TYPES, strict=True)], schema=_CAPTURE_TYPES)


def merge_index(captures: DataFrame) -> DataFrame:
    """Merges the archives' sorted runs into one index, ordered by URL key, time and page."""
    ship_by_value()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[3], []).append(row)
        for run in runs.values():
            run.sort()  # blocks of a run may arrive out of order; sorting what is nearly sorted is cheap
        yield from _batches(merge_runs(runs.values()))

    n = captures.count() // CAPTURES_PER_RANGE + 1
    return captures.repartitionByRange(n, "url_key", "captured_at", "page_id", "archive", "offset").mapInArrow(merge, CAPTURE)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back and returns their merged index.

    One row per page: page_id, payload_bytes, payload_digest, record_type, refers_to, and where its
    record lies.
    """
    workspace = new_workspace(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), workspace)
    read_archives(archives, workspace).write.parquet(f"{workspace}/runs")
    return merge_index(spark.read.parquet(f"{workspace}/runs")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset", "length")
