"""Words, shingles and hashed n-grams of whole texts, computed with NumPy inside tasks.

Every function takes one text and works on its UTF-8 bytes. Long texts are hashed in
segments, so temporary arrays stay small whatever the length of the text.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A-Z to a-z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bytes hashed at a time.
SEGMENT = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the hash (in place)."""
    with np.errstate(over="ignore"):
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = 0x5851F42D4C957F2D


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out)


_POWERS = _powers(SEGMENT + 1, _STEP)
_INVERSE = _powers(SEGMENT + 1, pow(_STEP, -1, 1 << 64))


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes; a missing text is empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


#: glibc's function that returns freed memory to the system; other C libraries lack it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Return freed memory to the system.

    Spark keeps Python workers for later tasks. Without this, each holds on to the most that any task
    has ever used.
    """
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


#: Bytes of text that a task works on at a time, unless a single text is longer.
SLICE = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces with about SLICE bytes in their column ``text``.

    What a task derives from texts can be several times their size, and a batch can hold many
    long texts.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // SLICE
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))
        release_memory()


def _segments(data: bytes) -> Iterator[bytes]:
    """Pieces of about SEGMENT bytes that end at a space."""
    at = 0
    while len(data) - at > SEGMENT:
        cut = data.rfind(b" ", at, at + SEGMENT) + 1
        if cut <= at:
            cut = data.find(b" ", at + SEGMENT) + 1 or len(data)
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word of ``data``; a space follows every word."""
    parts = []
    for piece in _segments(data) if data else ():
        if len(piece) > SEGMENT:  # one word longer than a segment
            parts.append(np.array([_long_word(piece[:-1])], dtype=np.uint64))
            continue
        codes = np.frombuffer(piece, dtype=np.uint8)
        ends = np.flatnonzero(codes == 32)
        if not len(ends):
            continue
        with np.errstate(over="ignore"):
            total = np.cumsum(_BYTE_CODES[codes] * _POWERS[:len(codes)], dtype=np.uint64)
            starts = np.concatenate(([0], ends[:-1] + 1))
            before = np.where(starts > 0, total[starts - 1], np.uint64(0))
            parts.append(mixed((total[ends] - before) * _INVERSE[starts]))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def _long_word(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.

    A-Z count as a-z; words are runs without ASCII white space. A text of fewer words has
    its whole word sequence as the one shingle; a text without words has none.
    """
    split = encoded(text).translate(LOWER).split()
    words = word_hashes(b" ".join([*split, b""]))
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    out = np.full(n, min(len(words), width), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(min(width, len(words))):
            out = out * np.uint64(0xD1342543DE82EF95) + words[k:k + n]
    return np.unique(mixed(out))
