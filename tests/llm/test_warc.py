"""Web archives: round trips of made-up pages, and damaged archives."""

import gzip
import hashlib
import re

from pyspark.sql import functions as F

from burdenmart.llm.warc import decoded, read_archives, write_archives

LONG = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3000
COPY = "copied " * 20


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", LONG), (2, None, None), (3, "http://b/\r\n\r\nWARC/1.1", ""), (4, "", COPY),
             (9, "http://c/", COPY), (7, "http://d/", COPY), (5, "x", "short"), (6, "x", "short"),
             (8, "x", "WARC/1.WARC/1.1"), (4, "", COPY), (None, "n", COPY), (10, "y", "é" * 16_380),
             (10, "y", LONG)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    write_archives(table.withColumn("digest", F.lit("clash")).repartition(2), folder)
    got = read_archives(spark, folder).collect()

    def page(urn):
        return urn and re.match(r"<urn:page:(\d*)", urn)[1]

    found = sorted((page(r.record_id), r.record_type, page(r.refers_to), r.payload and r.payload.decode(),
                    r.payload_bytes, r.payload_digest) for r in got)
    want = []
    for i, _, html in pages:
        data, own = (html or "").encode(), "" if i is None else str(i)
        refers = {COPY: "4", LONG: "1"}.get(html) if own not in ("", "1", "4") else None
        want.append((own, "revisit" if refers else "response", refers, None if refers else data.decode(),
                     len(data), hashlib.sha256(data).hexdigest()))
    key = lambda r: tuple(map(str, r))
    assert sorted([(*r[:3], r[3] or None, *r[4:]) for r in found], key=key) == sorted(
        [(*r[:3], r[3] or None, *r[4:]) for r in want], key=key)
    assert {r.url for r in got if page(r.record_id) == "3"} == {"http://b/%0D%0A%0D%0AWARC/1.1"}


def test_no_record_is_lost_where_the_read_buffer_ends(spark, tmp_path):
    pages = spark.range(2000).selectExpr("id AS page_id", "'u' AS url", "repeat('x', int(id % 61)) AS html")
    write_archives(pages.coalesce(1), str(tmp_path / "a"))
    spark.conf.set("io.file.buffer.size", "97")
    try:
        got = read_archives(spark, str(tmp_path / "a")).select("record_id", "payload_bytes").collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert sorted((int(re.match(r"<urn:page:(\d+)", i)[1]), n) for i, n in got) == [
        (i, i % 61) for i in range(2000)]


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0


def record(kind, number, block, **fields):
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{number}>\r\n{head}"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_archives_of_others(spark, tmp_path):
    """Segments in several files and out of order, other records, a lost and a cut segment."""
    message = b"HTTP/1.1 200 OK\r\n\r\n" + b"\xff\x00binary" * 10
    origin = {"WARC_Segment_Origin_ID": "<1>"}
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, [
        record("warcinfo", 0, b"software: x"),
        record("continuation", "1c", message[60:], WARC_Segment_Number=3,
               WARC_Segment_Total_Length=len(message), **origin),
        record("continuation", "1b", message[30:60], WARC_Segment_Number=2, **origin)])))
    (tmp_path / "b.warc").write_bytes(
        record("response", 1, message[:30], WARC_Segment_Number=1) + record("response", 2, message)
        + record("response", 3, message[:30], WARC_Segment_Number=1)
        + record("response", 4, message, WARC_Payload_Digest="sha256:0")
        + record("response", 5, message)[:-30])
    got = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {"<1>": b"\xff\x00binary" * 10, "<2>": b"\xff\x00binary" * 10, "<3>": None,
                   "<4>": None, "<5>": None}


def test_chunked_framing():
    head = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    assert decoded(head + b"3;x=y\r\nabc\r\n0A\r\n0123456789\r\n0\r\n\r\n") == b"abc0123456789"
    assert decoded(head + b"5\r\nabc") is None and decoded(head + b"x") is None and decoded(None) is None
    assert decoded(b"HTTP/1.1 200 OK\r\n\r\n3\r\n") == b"3\r\n"
