"""Removal of lines that an earlier document already has.

Lines travel as hashes. They are range-partitioned by hash, document and position and sorted
within each partition, so a line's occurrences stream by in document order and all but those
of its first document are dropped. A line that fills several partitions is settled by one small
table of the lines at partition borders. What comes back for a document is a compressed bitmap
of the lines to keep, not its text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from burdenmart.llm.bloom import bloom_filter, with_possible_hits
from burdenmart.llm.text import LOWER, encoded, slices
from burdenmart.sources.tables import saved

#: ASCII white space, stripped from both ends of a line before it is compared.
BLANKS = b" \t\n\x0b\f\r"

#: Lines with a shorter key are never dropped.
LEAST_KEY = 10

_FOUND = "first long, second long, doc_id long, row long, place int, n_lines int"


def document_row() -> Column:
    """The hash that names a row of documents here: equal only for repeated rows."""
    return F.xxhash64("doc_id", "text")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: key hash (two halves), document and place of every line that could go."""
    names = ["first", "second", "doc_id", "row", "place", "n_lines"]
    for batch in slices(batches, 2):
        hashes, owners, places, sizes = [], [], [], []
        for owner, text in enumerate(batch.column(2)):
            lines = encoded(text.as_py()).translate(LOWER).split(b"\n")
            for place, line in enumerate(lines):
                key = line.strip(BLANKS)
                if len(key) >= LEAST_KEY and (len(key) >= 4 * LEAST_KEY
                                              or len(key.decode()) >= LEAST_KEY):
                    hashes.append(hashlib.blake2b(key, digest_size=16).digest())
                    owners.append(owner)
                    places.append(place)
                    sizes.append(len(lines))
        halves = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]),
             *[batch.column(i).take(pa.array(owners, pa.int64())) for i in (0, 1)],
             pa.array(places, pa.int32()), pa.array(sizes, pa.int32())], names=names)


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over sorted lines: those of later documents than the line's first.

    An earlier partition may hold the first document of this partition's first line, so all
    occurrences of that line are returned with their key. The last row returned (without a
    row hash) names the first document of the partition's last line.
    """
    names = ["first", "second", "doc_id", "row", "place", "n_lines"]
    opening = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc = (batch.column(i).to_numpy() for i in range(3))
        if last is not None:
            a, b, doc = (np.concatenate(([x], c)) for x, c in zip(last, (a, b, doc)))
        else:
            opening = (a[0], b[0])
        fresh = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        owner = doc[np.maximum.accumulate(np.where(fresh, np.arange(len(doc)), 0))]
        unsure = (a == opening[0]) & (b == opening[1])
        send = unsure | (doc > owner)
        if last is not None:
            send, unsure = send[1:], unsure[1:]
        last = (a[-1], b[-1], owner[-1])
        keys = [pa.array(batch.column(i).to_numpy(), mask=~unsure) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*keys, *batch.columns[2:]], names=names).filter(
            pa.array(send))
    if last is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], pa.int64()) for x in last]
            + [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int32())],
            names=names)


@F.udf(BinaryType(), useArrow=False)
def _bitmap(dropped: list[int], n_lines: int) -> bytes:
    keep = np.ones(n_lines, dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(documents: DataFrame) -> DataFrame:
    """(row, n_dropped, keep) for each row of ``documents`` that loses lines.

    ``keep`` is a zlib-compressed bitmap with one bit for each line, first line in the highest
    bit. A line is compared without ASCII white space at its ends and with A-Z as a-z; keys of
    fewer than LEAST_KEY characters always stay. Rows without doc_id or text keep everything
    and own no line. Rows that share a doc_id are one document.
    """
    rows = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), document_row().alias("row"), "text")
    found = saved(rows.mapInArrow(_keys, _FOUND)
                  .repartitionByRange("first", "second", "doc_id", "place")
                  .sortWithinPartitions("first", "second", "doc_id", "place")
                  .mapInArrow(_later_lines, _FOUND), "later-lines")
    at_borders = found.filter("first IS NOT NULL")
    owners = at_borders.groupBy("first", "second").agg(F.min("doc_id").alias("owner"))
    # at most two lines for each partition, so the broadcast is small
    settled = (at_borders.filter("row IS NOT NULL")
               .join(F.broadcast(owners), ["first", "second"]).filter("doc_id > owner"))
    dropped = found.filter("first IS NULL").select("row", "place", "n_lines").unionByName(
        settled.select("row", "place", "n_lines"))
    return (dropped.groupBy("row", "n_lines").agg(F.collect_set("place").alias("places"))
            .select("row", F.size("places").cast("long").alias("n_dropped"),
                    _bitmap("places", "n_lines").alias("keep")))


@F.udf(StringType(), useArrow=False)
def kept_lines(text: str | None, keep: bytes | None) -> str | None:
    """The lines of a text that its bitmap keeps, joined again; all of them without a bitmap."""
    if keep is None:
        return text
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8), count=len(lines))
    return "\n".join([line for line, bit in zip(lines, bits) if bit])


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated lines cut from ``text``, and how many: ``n_dropped``.

    Every row stays, also one that loses all its lines (its text is then empty). Only texts
    that may lose lines are joined with their bitmaps; the others pass in place.
    """
    bitmaps = saved(keep_bitmaps(documents), "line-bitmaps").select(
        F.col("row").alias("_row"), F.col("n_dropped").alias("_dropped"),
        F.col("keep").alias("_keep"))
    flagged = with_possible_hits(documents, document_row(), bloom_filter(bitmaps, "_row"),
                                 "_possible")
    columns = [F.col(c) for c in documents.columns if c not in ("text", "n_dropped")]
    same = flagged.filter("NOT _possible").select(
        *columns, "text", F.lit(0).cast("long").alias("n_dropped"))
    cut = (flagged.filter("_possible").withColumn("_key", document_row())
           .join(bitmaps, F.col("_key") == F.col("_row"), "left")
           .select(*columns, kept_lines("text", "_keep").alias("text"),
                   F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped")))
    return same.unionByName(cut)
