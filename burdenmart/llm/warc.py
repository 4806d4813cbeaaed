"""Web archives (WARC 1.1): writing pages as records and reading records back.

Writing: a page is an HTTP response with chunked framing. A block longer than a segment is spread
over continuation records. A page with the payload of an earlier page becomes a revisit record, which
names that page and holds no payload. Archives are gzip-compressed files of many records.

Reading: Spark splits the files at the line that opens a record, so an archive of any size streams
through its task record by record. Continuation records are grouped by the record they continue,
ordered by segment number and checked against the total length; then the chunked framing is decoded.
The writer ends a chunk within any text of a payload that would open a record, so no record is
split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from burdenmart.llm.bloom import bloom_filter, with_possible_hits
from burdenmart.sources.tables import saved

#: Bytes of a block in one record; the rest goes to continuation records.
SEGMENT = 1 << 15

#: Shorter payloads are stored with every page that has them.
LEAST_REVISIT = 100

#: What opens a record after another one. Its first character comes only once: Spark's reader can
#: miss a separator that repeats its own beginning where a read buffer ends.
BETWEEN = "\nWARC/1."

_RESPONSE = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT = "HTTP/1.1 200 OK\r\nContent-Length: {}\r\n\r\n"


def _repeats(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a page with a smaller id has."""
    long = pages.filter(F.col("n_bytes") >= LEAST_REVISIT).select("page_id", "digest")
    first = (long.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                        F.max("page_id").alias("last"))
             .filter("refers_to < last").drop("last"))
    return long.join(first, "digest").filter("page_id > refers_to").distinct()


def _chunks(payload: Column) -> Column:
    """A text in chunked framing. A chunk ends after WARC where /1. follows."""
    parts = F.when(payload.contains("WARC/1."), F.split(payload, r"(?<=WARC)(?=/1\.)")).otherwise(
        F.array(payload))
    framed = F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(
        F.hex(F.octet_length(p)), F.lit("\r\n"), p, F.lit("\r\n")))
    return F.concat(F.array_join(framed, ""), F.lit("0\r\n\r\n"))


def _record(fields: dict[str, Column]) -> Column:
    """A record with the columns ``part`` as block; fields that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    # the writer ends each line with the last character of a record
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"),
                    F.col("part").cast("string"), F.lit("\r\n\r"))


def write_archives(pages: DataFrame, folder: str, segment: int = SEGMENT) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    A NULL html is an empty payload, a NULL url leaves out the address. Line breaks in an address
    are percent-encoded. Of pages with an equal payload of LEAST_REVISIT bytes or more, the one with
    the smallest page_id is a response and the others revisit it. Repeated rows are records of their
    own; a row without page_id is always a response. Other columns are not written.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         payload.alias("html"), F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).alias("n_bytes"))
    repeats = saved(_repeats(saved(pages.select("page_id", "digest", "n_bytes"), "payloads")),
                    "repeated-payloads")
    flagged = with_possible_hits(pages, F.col("page_id"), bloom_filter(repeats, "page_id"), "possible")
    found = (flagged.filter("NOT possible").withColumn("refers_to", F.lit(None).cast("long"))
             .unionByName(flagged.filter("possible").join(repeats, ["page_id", "digest"], "left")))

    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.format_string(_REVISIT.replace("{}", "%d"), "n_bytes")).otherwise(
        F.concat(F.lit(_RESPONSE), _chunks(F.col("html"))))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    records = found.select(
        F.concat(F.lit("urn:page:"), page, F.lit("#"), F.uuid()).alias("id"), "url", "digest",
        "refers_to", block.cast("binary").alias("block"))
    size = F.octet_length("block")
    parts = records.select(
        "*", size.alias("total"), F.posexplode(F.transform(
            F.sequence(F.lit(0), F.expr(f"(octet_length(block) - 1) div {segment}")),
            lambda i: F.substring("block", (i * segment + 1).cast("int"), F.lit(segment)))).alias("at", "part"))
    first, several = F.col("at") == 0, F.col("total") > segment
    last = (F.col("at") + 1) * segment >= F.col("total")
    number = (F.col("at") + 1).cast("string")
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    parts.select(_record({
        "WARC-Type": F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit")
        .otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<"), "id", F.when(first, "").otherwise(
            F.concat(F.lit("/"), number)), F.lit(">")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()),
                                   "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.when(first, address),
        "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha256:"), "digest")),
        "WARC-Refers-To": F.when(first, F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"),
                                                 F.lit(">"))),
        "WARC-Segment-Number": F.when(several, number),
        "WARC-Segment-Origin-ID": F.when(~first, F.concat(F.lit("<"), "id", F.lit(">"))),
        "WARC-Segment-Total-Length": F.when(several & last, F.col("total").cast("string")),
        "Content-Type": F.when(first, "application/http; msgtype=response"),
        "Content-Length": F.octet_length("part").cast("string"),
    }).alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(folder)


def decoded(message: bytes | None) -> bytes | None:
    """The payload of an HTTP message, without its chunked framing; None if that is broken."""
    if message is None:
        return None
    head, _, body = message.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        return body
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        start, at = size.end(), size.end() + int(size[1], 16)
        if at == start:
            return b"".join(parts)
        if body[at:at + 2] != b"\r\n":
            return None
        parts.append(body[start:at])
        at += 2
    return None


_payload = F.udf(decoded, BinaryType(), useArrow=True)


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, record_type, url, refers_to, payload, payload_bytes, payload_digest) of each
    response and revisit record of the archives in ``folder``.

    ``payload`` is NULL for revisits, whose size and digest are those that the record states, and
    for records that are cut short, lack a segment or have another digest than stated.
    """
    end = F.lit("\r\n\r\n")
    text = spark.read.option("lineSep", BETWEEN).text(folder)
    records = text.select("value", F.substring_index("value", "\r\n\r\n", 1).alias("head")).select(
        _field("WARC-Type").alias("record_type"), _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Target-URI").alias("url"), _field("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Payload-Digest").alias("stated"),
        _field("WARC-Segment-Number").cast("int").alias("number"),
        _field("WARC-Segment-Origin-ID").alias("origin"),
        _field("WARC-Segment-Total-Length").cast("long").alias("total"),
        _field("Content-Length").cast("int").alias("length"),
        F.substring(F.col("value").cast("binary"), F.octet_length("head") + F.octet_length(end) + 1,
                    _field("Content-Length").cast("int")).alias("part"))
    kept = ["record_type", "url", "refers_to", "stated"]
    whole = records.filter("number IS NULL AND record_type IN ('response', 'revisit')").select(
        "record_id", *kept, F.when(F.octet_length("part") == F.col("length"), F.col("part")).alias("block"))
    parts = F.array_sort(F.collect_list(F.struct("number", F.col("part").cast("string").alias("part"))))
    joined = F.array_join(F.transform(parts, lambda p: p["part"]), "").cast("binary")
    segmented = (
        records.filter("number IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(*[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in kept],
             F.max("total").alias("total"), joined.alias("block"))
        .select("record_id", *kept, F.when(F.octet_length("block") == F.col("total"), F.col("block"))
                .alias("block")))
    revisit = F.col("record_type") == "revisit"
    found = whole.unionByName(segmented).select(
        "*", F.when(~revisit, _payload("block")).alias("payload"),
        F.when(revisit, F.regexp_extract(F.col("block").cast("string"), r"(?i)\ncontent-length: *(\d+)", 1)
               .cast("long")).alias("size"))
    digest = F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    sound = found.withColumn("payload", F.when(
        F.coalesce(digest == F.col("stated"), ~F.startswith("stated", F.lit("sha256:")), F.lit(True)),
        F.col("payload")))
    return sound.select("record_id", "record_type", "url", "refers_to", "payload",
                        F.coalesce(F.octet_length("payload").cast("long"), "size").alias("payload_bytes"),
                        F.regexp_replace("stated", "^sha256:", "").alias("payload_digest"))
