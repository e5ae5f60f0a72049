"""Web archives: pages written as WARC captures, and archives read back as one row per capture.

A capture is a transaction of several records: the request, the response (or a `revisit` that points to
an equal payload stored before) and metadata.  They name a common record by `WARC-Concurrent-To`, which is how they
are put together again, wherever in the archives they stand.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit
from zlib import MAX_WBITS, compress, decompressobj

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.words import arrow_schema, slices
from shopflow.session import file_system
from shopflow.sources.sinks import save_table

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAIN_TYPES = ("response", "revisit", "resource")
_GZIP = MAX_WBITS | 16
# What follows a compressed record is copied once per record, so little is read at a time.
_READ = 1 << 16
_BATCH_BYTES = 1 << 20
_ROWS_PER_BATCH = 64


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]).encode()


def _record(kind: str, record_id: str, url: str | None, date: str, content_type: str, block: bytes, **more: str) -> bytes:
    """One record, compressed on its own so that a reader can start at any."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": url,
              **{name.replace("_", "-"): value for name, value in more.items()},
              "Content-Type": content_type, "Content-Length": len(block)}
    content = _headers(VERSION.decode(), fields) + block + b"\r\n\r\n"
    return compress(content, 6, _GZIP)


def _capture(page_id: int, url: str | None, payload: bytes, is_first: bool, date: str) -> bytes:
    """The three records of one page."""
    main, request, about = (f"<{uuid.uuid4().urn}>" for _ in range(3))
    # A header line can hold visible ASCII only.
    url = None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
    answer = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    place = urlsplit((url or "").replace("[", "%5B").replace("]", "%5D"))
    asked = _headers(f"GET {place.path or '/'}{'?' + place.query if place.query else ''} HTTP/1.1", {"Host": place.netloc})
    kind, block, more = ("response", answer + payload, {}) if is_first else ("revisit", answer, {"WARC_Profile": SAME_PAYLOAD})
    http = "application/http; msgtype="
    return b"".join((
        _record("request", request, url, date, http + "request", asked, WARC_Concurrent_To=main),
        _record(kind, main, url, date, http + "response", block, WARC_Payload_Digest=digest, **more),
        _record("metadata", about, url, date, "application/warc-fields",
                b"" if page_id is None else f"page-id: {page_id}\r\n".encode(), WARC_Concurrent_To=main)))


def write_warc(pages: DataFrame, folder: str, date: dt.datetime | None = None, least_bytes: int = 0) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) as compressed WARC files below `folder`; returns their paths (`path`).

    Each page becomes a request, a response and a metadata record that holds its `page_id`.  Of pages with equal
    payloads of at least `least_bytes`, the one with the smallest id is stored in full and the others as
    revisits of that payload.  `date` is the time of capture (by default now).

    `folder` is any place that executors reach through Arrow's file systems.  A task writes files under new names
    and only the files of tasks that ended are listed, so a repeated task leaves nothing twice.

    A null `html` is an empty payload, and a null `url` leaves the address out.  Rows that share the smallest id
    are all stored in full; a payload that only rows without an id have is stored with each.  Other columns
    are ignored, and an empty table gives no files.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    # Ids are spread evenly where payloads are not: a payload may hold a third of all pages.
    firsts = (rows.where(F.length("payload") >= least_bytes).groupBy(F.sha1("payload").alias("digest"))
              .agg(F.min("page_id").alias("first_id")).select("first_id").where("first_id is not null"))
    marked = rows.join(firsts, F.col("page_id") == F.col("first_id"), "left").select(
        "page_id", "url", "payload",
        (F.col("first_id").isNotNull() | F.col("page_id").isNull() | (F.length("payload") < least_bytes)).alias("is_first"))
    location = _arrow_uri(pages.sparkSession, folder)
    target, place = fs.FileSystem.from_uri(location)
    target.create_dir(place)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path = None, f"{place}/{uuid.uuid4().hex}.warc.gz"
        for part in slices(batches, _ROWS_PER_BATCH):
            out = out or target.open_output_stream(path, compression=None)
            for row in part.to_pylist():
                out.write(_capture(row["page_id"], row["url"], row["payload"], row["is_first"], stamp))
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path.rsplit("/", 1)[1]])], ["name"])

    written = save_table(marked.mapInArrow(run, "name string"), f"{folder}/files")
    return written.select(F.concat(F.lit(f"{location}/"), "name").alias("path"))


def _arrow_uri(spark: SparkSession, location: str) -> str:
    """A location as Arrow's file systems want it."""
    system, path, _ = file_system(spark, location)
    full = system.makeQualified(path).toUri()
    return full.getPath() if full.getScheme() == "file" else full.toString()


class _Input:
    """Bytes of an archive, compressed or not, read piece by piece."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.held, self.at = stream, b"", 0
        self.raw = stream.read(_READ)
        self.unzip = decompressobj(_GZIP) if self.raw[:2] == b"\x1f\x8b" else None

    def _more(self) -> bytes:
        while self.raw:
            if self.unzip is None:
                piece, self.raw = self.raw, self.stream.read(_READ)
                return piece
            piece = self.unzip.decompress(self.raw, _BATCH_BYTES)
            self.raw = self.unzip.unconsumed_tail or self.unzip.unused_data or self.stream.read(_READ)
            if self.unzip.eof:
                self.unzip = decompressobj(_GZIP)
            if piece:
                return piece
        return b""

    def line(self) -> bytes:
        """The next line with its end; empty at the end of the archive."""
        while (end := self.held.find(b"\n", self.at)) < 0:
            piece = self._more()
            if not piece:
                end = len(self.held) - 1
                break
            self.held, self.at = self.held[self.at:] + piece, 0
        line, self.at = self.held[self.at:end + 1], end + 1
        return line

    def take(self, size: int) -> bytes:
        """The next `size` bytes."""
        pieces, have = [self.held[self.at:self.at + size]], min(size, len(self.held) - self.at)
        self.at += have
        while have < size:
            piece = self._more()
            if not piece:
                raise EOFError("the archive ends within a record")
            pieces.append(piece[:size - have])
            if len(piece) > size - have:
                self.held, self.at = piece, size - have
            have += len(pieces[-1])
        return b"".join(pieces)


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Header lines by lower-case name; a line that begins with a blank continues the one before."""
    out: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in " \t" and name:
            out[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            out[name] = value.strip()
    return out


def read_records(source: _Input) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    while line := source.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = _fields(iter(lambda: source.line().rstrip(b"\r\n"), b""))
        yield fields, source.take(int(fields["content-length"]))


_RECORD = ("record_id string, concurrent_to string, type string, url string, date string, head string, "
           "payload binary, payload_bytes long, payload_digest string, fields map<string, string>")


def _row(fields: dict[str, str], block: bytes) -> dict:
    kind, content_type = fields.get("warc-type", ""), fields.get("content-type", "")
    row = {"record_id": fields.get("warc-record-id"), "concurrent_to": fields.get("warc-concurrent-to"), "type": kind,
           "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "fields": {}}
    if content_type.startswith("application/warc-fields"):
        return row | {"fields": _fields(line for line in block.splitlines() if line.strip())}
    payload = block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        row["head"] = head.decode("utf-8", "replace")
    if kind == "revisit":
        # The payload is stored elsewhere; its size and digest stand in the headers.
        size = _fields(row.get("head", "").encode().split(b"\r\n")[1:]).get("content-length", "")
        return row | {"payload_bytes": int(size) if size.isdecimal() else None,
                      "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    return row | {"payload": payload, "payload_bytes": len(payload),
                  "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode()}


def read_warc(files: DataFrame) -> DataFrame:
    """The records of the WARC files at `path`, compressed or not, in any order.

    `payload` is what a response, request or resource carries after its HTTP headers (`head`); `payload_bytes` and
    `payload_digest` (SHA-1 in base 32) are measured on it.  A revisit has no payload, and its size and digest are
    those that its headers state.  `fields` holds the lines of a metadata record by lower-case name.

    Each file is read by one task, one record at a time.  A null path is skipped, and a path that is listed
    twice is read twice.  A file that breaks off within a record, or is none, raises an error.
    """
    schema = arrow_schema(_RECORD)
    paths = files.where("path is not null").select("path")
    n_files = paths.count()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_stream(place, compression=None) as stream:
                held, size = [], 0
                for fields, block in read_records(_Input(stream)):
                    held.append(_row(fields, block))
                    size += len(block)
                    if len(held) == _ROWS_PER_BATCH or size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return paths.repartition(max(n_files, 1)).mapInArrow(run, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture of `records` (as `read_warc` gives them), nested by kind of record.

    Records belong to one capture if they are, or are concurrent to, one common record.  `main` is the response,
    revisit or resource, `request` the request and `metadata` the fields of the metadata record.  A part that is missing is
    null; of several records of one kind, that with the smallest id counts.  Records without any id are captures
    of their own.  Drop the column `payload` before if it isn't needed, and payloads are not shuffled.
    """
    key = F.coalesce("concurrent_to", "record_id", F.concat(F.lit("row "), F.monotonically_increasing_id()))

    def part(columns: list[str], *types: str) -> Column:
        id_of_kind = F.when(F.col("type").isin(*types), F.coalesce("record_id", F.lit("")))
        return F.min_by(F.struct(*(c for c in columns if c in records.columns)), id_of_kind)

    return records.where("type != 'warcinfo'").groupBy(key.alias("capture_id")).agg(
        part(["record_id", "type", "url", "date", "head", "payload", "payload_bytes", "payload_digest"],
             *MAIN_TYPES).alias("main"),
        part(["record_id", "head", "payload"], "request").alias("request"),
        part(["record_id", "fields"], "metadata").alias("metadata"))


def with_original(pages: DataFrame, folder: str) -> DataFrame:
    """Add to `pages` (`page_id`, `payload_digest`, `record_type`) the page whose payload a revisit refers to.

    `refers_to` is the smallest `page_id` among the responses with the revisit's digest; it is null for other pages and
    for revisits of a payload that isn't there.  The pages are stored below `folder`.
    """
    pages = save_table(pages, f"{folder}/pages")
    revisit = F.col("record_type") == "revisit"
    originals = save_table(pages.groupBy("payload_digest").agg(
        F.min(F.when(~revisit, F.col("page_id"))).alias("refers_to"), F.count_if(revisit).alias("revisits"))
        .where("revisits > 0"), f"{folder}/originals")
    # The most revisited payloads are few rows for many pages, so they are broadcast; no payload
    # of the others has more than a thousandth of all pages.
    frequent = F.broadcast(originals.orderBy(F.desc("revisits"), "payload_digest").limit(1000).drop("revisits"))
    revisits = pages.where(revisit)
    return (pages.where(~revisit).withColumn("refers_to", F.lit(None).cast("long"))
            .unionByName(revisits.join(frequent, "payload_digest"))
            .unionByName(revisits.join(frequent, "payload_digest", "left_anti")
                         .join(originals.drop("revisits"), "payload_digest", "left")))
