"""Training sequences of fixed length, filled with lexically related documents.

Each task packs its documents shard by shard. Whole windows of a long document stand alone;
what remains of each document is indexed by its tokens. A seed opens a window, a BM25 search
returns its unused neighbours, and they fill the window in order of score. A neighbour that
doesn't fit is cut, and its rest seeds the next window. No document leaves its task, so nothing
is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from burdenmart.llm.text import release_memory
from burdenmart.llm.tokens import WordTokenizer

#: Tokens in a sequence.
WINDOW = 2048

#: The id after the last token of each document.
END_OF_DOCUMENT = 1

#: Tokens in a shard of the index.
SHARD_TOKENS = 4 << 20

#: Documents encoded together.
TOGETHER = 2000

#: The seed's strongest terms that the search uses.
QUERY_TERMS = 24

#: The usual BM25 constants: saturation of repeated terms, weight of the document's length.
K1, B = 1.2, 0.75

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Neighbours:
    """A BM25 index over token arrays, from which used documents are struck off."""

    def __init__(self, documents: list[np.ndarray]):
        self.unused = np.array([len(d) > 0 for d in documents], dtype=bool)
        counted = [np.unique(d, return_counts=True) for d in documents]
        lengths = np.array([len(d) for d in documents], dtype=np.float64)
        sizes = [len(terms) for terms, _ in counted]
        terms = np.concatenate([t for t, _ in counted]).astype(np.uint16)
        often = np.concatenate([n for _, n in counted])
        docs = np.repeat(np.arange(len(documents)), sizes)
        frequency = np.bincount(terms, minlength=1 << 16)
        rarity = np.log1p((len(documents) - frequency + 0.5) / (frequency + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean()))
        weights = rarity[terms] * often * (K1 + 1) / (often + norm[docs])
        order = np.argsort(terms, kind="stable")
        self._docs, self._weights = docs[order], weights[order]
        self._ends = np.cumsum(frequency)
        self._starts = self._ends - frequency
        bounds = np.cumsum(sizes)
        self._queries = [(terms[b - n:b], weights[b - n:b]) for b, n in zip(bounds, sizes)]

    def of(self, seed: int) -> np.ndarray:
        """Unused documents that share a strong term with the seed, best first."""
        terms, weights = self._queries[seed]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(weights, -QUERY_TERMS)[-QUERY_TERMS:]]
        lists = [slice(self._starts[t], self._ends[t]) for t in terms]
        scores = np.bincount(np.concatenate([self._docs[x] for x in lists]),
                             np.concatenate([self._weights[x] for x in lists]),
                             minlength=len(self.unused))
        scores[~self.unused] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def _windows(lengths: list[int], index: Neighbours) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length) over the remains of documents."""
    window: list[tuple[int, int, int]] = []
    room, following = WINDOW, iter(range(len(lengths)))
    rest = None  # the cut document and where it goes on
    while True:
        if rest is None:
            seed = next((d for d in following if index.unused[d]), None)
            if seed is None:
                break
            index.unused[seed] = False
            rest = (seed, 0)
        seed, start = rest
        rest = None
        queue = iter(index.of(seed).tolist()) if lengths[seed] - start < room else iter(())
        while seed is not None:
            length = min(room, lengths[seed] - start)
            window.append((seed, start, length))
            room -= length
            if room == 0:
                yield window
                window, room = [], WINDOW
                if start + length < lengths[seed]:
                    rest = (seed, start + length)
                break
            seed, start = next(queue, None), 0
            if seed is not None:
                index.unused[seed] = False
    if window:
        yield from _powers_of_two(window)


def _powers_of_two(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """A partly filled window cut into sequences of lengths that need no padding."""
    left = sum(length for _, _, length in window)
    pieces = window[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out = []
        while room:
            doc, start, length = pieces.pop()
            taken = min(room, length)
            out.append((doc, start, taken))
            room -= taken
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
        yield out


def _packed(ids: list[np.ndarray]) -> Iterator[list[tuple[int, int, int]]]:
    """All sequences of a shard."""
    whole = [len(x) // WINDOW * WINDOW for x in ids]
    for doc, end in enumerate(whole):
        for start in range(0, end, WINDOW):
            yield [(doc, start, WINDOW)]
    rests = [x[n:] for x, n in zip(ids, whole)]
    for window in _windows([len(x) for x in rests], Neighbours(rests)):
        yield [(doc, whole[doc] + start, length) for doc, start, length in window]


def _pack(ranks_file: str):
    """Task function: pieces of documents with their place in a sequence."""
    end = np.array([END_OF_DOCUMENT], dtype="<u4")

    def pieces(names: list, ids: list[np.ndarray], numbers: Iterator[int]) -> pa.RecordBatch:
        rows = []
        for sequence in _packed(ids):
            number, offset = next(numbers), 0
            for doc, start, length in sequence:
                rows.append((names[doc], start, length, ids[doc][start:start + length].tobytes(),
                             len(ids[doc]), number, offset))
                offset += length
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=[
            "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(ranks_file)
        numbers = count(TaskContext.get().partitionId() << 33)
        names, ids, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                names += part.column(0).to_pylist()
                new = [np.append(x, end) for x in tokenizer.encode(part.column(1).to_pylist())]
                ids += new
                size += sum(map(len, new))
                if size >= SHARD_TOKENS:
                    yield pieces(names, ids, numbers)
                    names, ids, size = [], [], 0
                    release_memory()
        if ids:
            yield pieces(names, ids, numbers)
        del tokenizer, names, ids
        release_memory()

    return run


def packed_sequences(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Pieces of ``documents`` laid into sequences of at most WINDOW tokens.

    One row for each piece: ``doc_id``; ``start``, its place in the document's tokens;
    ``length``; ``ids``, its tokens as little-endian 32-bit numbers; ``doc_tokens``, the tokens
    of the whole document with the closing END_OF_DOCUMENT; ``sequence_id`` and ``offset``, its
    place in the sequence. Only the last documents of a shard leave a window partly filled; it
    is cut into sequences whose lengths are powers of two, which need no padding.

    ``ranks_file`` is the vocabulary as base64 tokens and ranks; each executor reads it from
    that path. A NULL or empty text has just the closing token. Repeated rows are packed each
    for itself.
    """
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"),
                            "text").mapInArrow(_pack(ranks_file), PIECES)
