"""Benchmark passages in training documents: found, counted and cut out.

Every batch of documents is a shard with an FM-index of its own. Words that no benchmark item
uses cannot lie in an occurrence, so they only separate runs, and runs shorter than the
shortest phrase are left out of the index. All phrases are searched in it at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from burdenmart.llm.fm_index import FMIndex
from burdenmart.llm.text import encoded

#: Words in a phrase; a shorter item is one phrase.
WINDOW = 10

#: Benchmark text that goes to the tasks at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16 << 20

#: Words indexed together.
SHARD_WORDS = 1 << 20

#: Letters A-Z to a-z; bytes that separate words to a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
              else 32 for b in range(256))

#: A word in a text that is not lower-cased yet.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_FOUND = ("n_words long, spans array<struct<start: int, end: int>>, items array<long>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return encoded(text).translate(_FOLD).split()


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of benchmark items as word numbers, grouped by length."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[list[int]]]]

    @staticmethod
    def of(items: list[tuple[int | None, str | None]]) -> Phrases:
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            row = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(row) - WINDOW + 1) if row else 0):
                found = owners.setdefault(tuple(row[i:i + WINDOW]), set())
                if item is not None:
                    found.add(item)
        grouped: dict[int, tuple[list, list]] = {}
        for phrase, found in owners.items():
            rows, names = grouped.setdefault(len(phrase), ([], []))
            rows.append(phrase)
            names.append(sorted(found))
        return Phrases(numbers, {n: (np.array(r, np.int64), i) for n, (r, i) in grouped.items()})


def _runs(numbers: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the runs of known words that are long enough, each with the place after it."""
    edges = np.flatnonzero(np.diff(numbers > 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= shortest
    starts, sizes = starts[long], (ends - starts)[long] + 1
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _search(sequence: np.ndarray, phrases: Phrases):
    """(position, phrase length, items) of every occurrence in a shard."""
    index = FMIndex(sequence)
    for length, (rows, items) in phrases.by_length.items():
        low, high = index.search(rows)
        counts = high - low
        which = np.repeat(np.arange(len(rows)), counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        for position, phrase in zip(index.locate(at).tolist(), which.tolist()):
            yield position, length, items[phrase]


def _shards(texts, phrases: Phrases, counts: list[int]):
    """(sequence, document of each position, word place of each position) of each shard."""
    shortest = min(phrases.by_length, default=0)
    parts, docs, places, size = [], [], [], 0
    for doc, text in enumerate(texts):
        words = words_of(text.as_py())
        counts.append(len(words))
        if not shortest:
            continue
        numbers = np.fromiter((phrases.numbers.get(w, 0) for w in words), np.int64, len(words))
        kept = _runs(numbers, shortest)
        if len(kept):
            parts.append(np.append(numbers, 0)[kept])
            docs.append(np.full(len(kept), doc))
            places.append(kept)
            size += len(kept)
        if size >= SHARD_WORDS:
            yield tuple(map(np.concatenate, (parts, docs, places)))
            parts, docs, places, size = [], [], [], 0
    if parts:
        yield tuple(map(np.concatenate, (parts, docs, places)))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _finder(phrases: Phrases):
    """Arrow function: what each text of a batch shares with the benchmark."""
    def find(texts: pa.Array) -> pa.Array:
        counts: list[int] = []
        spans: dict[int, set] = {}
        items: dict[int, set] = {}
        for sequence, docs, places in _shards(texts, phrases, counts):
            for position, length, owners in _search(sequence, phrases):
                doc, place = int(docs[position]), int(places[position])
                spans.setdefault(doc, set()).add((place, place + length))
                items.setdefault(doc, set()).update(owners)
        return pa.array(
            [{"n_words": n,
              "spans": [{"start": a, "end": b} for a, b in merged(list(spans.get(doc, ())))],
              "items": sorted(items.get(doc, ()))} for doc, n in enumerate(counts)],
            pa.struct([("n_words", pa.int64()),
                       ("spans", pa.list_(pa.struct([("start", pa.int32()),
                                                     ("end", pa.int32())]))),
                       ("items", pa.list_(pa.int64()))]))

    return find


def _union(found: list) -> dict:
    """What several blocks of a benchmark found in one text."""
    return {"n_words": found[0]["n_words"],
            "spans": [{"start": a, "end": b} for a, b in
                      merged([tuple(s) for f in found for s in f["spans"]])],
            "items": sorted({i for f in found for i in f["items"]})}


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, column: str,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with a struct ``column`` of what each text shares with ``benchmark``:
    ``n_words``, ``spans`` (merged, in words: start and end) and ``items`` (their item_ids).

    A benchmark of more than ``block_bytes`` is searched block by block, in the same pass. NULL
    and empty texts have no words; an item without words matches nothing; an item without
    item_id marks words but is not listed. Repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        phrases = Phrases.of([(r["item_id"], r["text"]) for r in rows])
        found.append(F.arrow_udf(_finder(phrases), _FOUND)("text"))
    one = found[0] if blocks == 1 else F.udf(_union, _FOUND, useArrow=False)(F.array(*found))
    return documents.withColumn(column, one)


@F.udf(StringType(), useArrow=False)
def without_words(text: str | None, spans: list) -> str | None:
    """A text without the given spans of words; white space around a cut stays."""
    if not spans:
        return text
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with all benchmark passages cut from ``text``; every row stays."""
    found = with_benchmark_hits(documents, benchmark, "_found")
    return found.withColumn(
        "text", without_words("text", "_found.spans")).drop("_found")
