"""Web archives: exact round trips of awkward pages, and archives written by hand."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode

import pytest

from shopflow.llm.warc import captures, read_warc, with_original, write_warc

SCHEMA = "page_id long, url string, html string, payload string, is_first string"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_come_back_as_written(spark, tmp_path):
    texts = [None, "", "WARC/1.1\r\n\r\n\r\n", "é" * 700_000, "\r\n", "\x00<p>", "日本\n\n", *["copy"] * 40, *["WARC/1.0\nContent-Length: 3"] * 3]
    rows = [(i, None if i == 3 else f"http://a.example/{i}?q=[ü x]\r\n", t, "x", None) for i, t in enumerate(texts)]
    rows += [(None, "http://b.example", "copy", None, None), (None, None, "only here", None, None), (7, "http://c.example", "copy", None, None)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    records = read_warc(write_warc(pages, str(tmp_path / "warc"))).cache()
    found = captures(records).collect()
    assert len(found) == len(rows) and records.count() == 3 * len(rows)
    payloads = {r.main.payload_digest: bytes(r.main.payload) for r in found if r.main.type == "response"}
    got = sorted((int(r.metadata.fields.get("page-id", -1)), payloads[r.main.payload_digest].decode(), r.main.payload_bytes)
                 for r in found)
    assert got == sorted((-1 if i is None else i, t or "", len((t or "").encode())) for i, _, t, _, _ in rows)
    assert all(r.request.head.startswith("GET /") for r in found)
    full = sorted(int(r.metadata.fields.get("page-id", -1)) for r in found if r.main.type == "response")
    assert full == [-1, -1, 0, 2, 3, 4, 5, 6, 7, 7, 47]


@pytest.mark.parametrize("least_bytes, full", [(0, {0, 2}), (3, {0, 1, 2}), (9, {0, 1, 2, 3})])
def test_revisits_refer_to_the_smallest_id(spark, tmp_path, least_bytes, full):
    pages = spark.createDataFrame([(i, None, t, None, None) for i, t in enumerate(["ab", "ab", "long", "long"])], SCHEMA)
    records = read_warc(write_warc(pages, str(tmp_path / "warc"), least_bytes=least_bytes))
    found = captures(records.drop("payload")).selectExpr(
        "cast(metadata.fields['page-id'] as long) page_id", "main.payload_digest", "main.type record_type")
    got = {r.page_id: r.refers_to for r in with_original(found, str(tmp_path / "pages")).collect()}
    assert got == {i: None if i in full else 2 * (i // 2) for i in range(4)}


def test_archives_of_other_writers(spark, tmp_path):
    def record(fields, block):
        return "".join(f"{line}\r\n" for line in ["WARC/1.0", *fields, f"Content-Length: {len(block)}", ""]).encode() + block + b"\r\n\r\n"

    http = "Content-Type: application/http"
    plain = [
        record(["WARC-Type: warcinfo", "WARC-Record-ID: <i>", "Content-Type: application/warc-fields"], b"software: x\r\n"),
        record(["WARC-Type: response", "WARC-Record-ID: <a>", "warc-target-uri:  http://a", " b", http], b"HTTP/1.1 200 OK\r\n\r\n\xff\x00"),
        record(["WARC-Type: resource", "WARC-Record-ID: <c>"], b"")]
    request = record(["WARC-Type: request", "WARC-Record-ID: <b>", "WARC-Concurrent-To: <a>", http], b"GET / HTTP/1.1\r\n\r\n")
    (tmp_path / "one.warc").write_bytes(b"".join(plain))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(request))
    files = spark.createDataFrame([(f"{tmp_path}/one.warc",), (f"file://{tmp_path}/two.warc.gz",), (None,)], "path string")
    a, c = sorted(captures(read_warc(files)).collect(), key=lambda r: r.capture_id)
    assert (a.main.url, bytes(a.main.payload), a.main.payload_digest) == ("http://a b", b"\xff\x00", digest(b"\xff\x00"))
    assert a.request.record_id == "<b>" and a.metadata is None
    assert (c.main.type, c.main.payload_bytes, c.request) == ("resource", 0, None)
    (tmp_path / "cut.warc").write_bytes(plain[1][:-9])
    with pytest.raises(Exception, match="ends within a record"):
        read_warc(spark.createDataFrame([(f"{tmp_path}/cut.warc",)], "path string")).collect()


def test_no_pages(spark, tmp_path):
    files = write_warc(spark.createDataFrame([], SCHEMA), str(tmp_path / "warc"))
    assert files.isEmpty() and captures(read_warc(files)).isEmpty()
