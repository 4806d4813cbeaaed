"""Secrets in texts, also in encoded parts of them.

The text is the first layer. Each layer is scanned, and whatever it holds in URL, Unicode-escape
or base64 form, compressed or not, becomes a new layer. The search ends when nothing new turns up;
a layer seen before at the same place is not decoded again. Every layer knows which part of the
original text each of its characters comes from. Compressed content is expanded piece by piece, so
one small document that grows to gigabytes needs little memory.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of secrets in the order of their spans.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: A text without any of these, in lower case, assigns no secret.
_NAMES = ("passw", "secret", "token", "api")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")

#: The shortest secret with its name has 12 bytes, which are 16 characters in base64.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?=\s|\W|\Z)")

#: Bytes that texts don't have.
_CONTROL = re.compile(rb"[\0-\x08\x0e-\x1b\x7f]")

#: Plain characters in other bytes, at least as many as the shortest secret has: one by one, or with a
#: zero byte before or after each, as UTF-16 has them.
_PLAIN = ((re.compile(rb"[\t\n\r\x20-\x7e]{12,}"), 1),
          (re.compile(rb"(?:[\t\n\r\x20-\x7e]\0){12,}|(?:\0[\t\n\r\x20-\x7e]){12,}"), 2))

#: Bytes of compressed content expanded at a time.
PIECE = 4 << 20

#: Characters that a piece shares with the next one at least.
OVERLAP = 1 << 12

#: Where no run of characters that secrets and codes consist of goes on: at a short word, which
#: is no full line of base64, or at any other character.
_BREAK = re.compile(r"""(?<!\S)\S{1,15}\s+(?=\S)|[^\w\s+/=.%\\"':-]""", re.ASCII)


@dataclass(frozen=True)
class Layer:
    """A decoded text; character i comes from [starts[i], ends[i]) of the original."""

    text: str
    starts: list[int] | range
    ends: list[int] | range

    def key(self) -> int:
        """Tells layers apart by their text and where it comes from."""
        return hash((self.text, tuple(self.starts), tuple(self.ends)))


def found_in(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand plainly in a text."""
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                yield "assign", *m.span()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", *m.span()
    for m in _HEX.finditer(text):
        yield "hex", *m.span()


def _rewritten(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match of an escape decoded in place; None if nothing changes."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        plain = decode(m[0])
        parts += [layer.text[at:m.start()], plain]
        starts += [*layer.starts[at:m.start()], *[layer.starts[m.start()]] * len(plain)]
        ends += [*layer.ends[at:m.start()], *[layer.ends[m.end() - 1]] * len(plain)]
        at = m.end()
    if not parts:
        return None
    return Layer("".join([*parts, layer.text[at:]]), [*starts, *layer.starts[at:]],
                 [*ends, *layer.ends[at:]])


def _utf16(escapes: str) -> str:
    return bytes.fromhex(escapes.replace("\\u", "")).decode("utf-16-be", "replace")


def _compressed(data: bytes) -> bool:
    """Whether data begins like a gzip or zlib stream."""
    return data[:2] in (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")


def _inflated(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Pieces of what a compressed stream holds, up to its end or first damage."""
    engine = zlib.decompressobj(wbits=47)
    try:
        for data in stream:
            while data:
                piece = engine.decompress(data, PIECE)
                if piece:
                    yield piece
                data = engine.unconsumed_tail
                if engine.eof:  # another stream may follow
                    data, engine = engine.unused_data, zlib.decompressobj(wbits=47)
        piece = engine.flush()
        if piece:
            yield piece
    except zlib.error:
        return


def _contents(data: bytes) -> Iterator[bytes]:
    """Pieces of what lies in compressed data, however many times it was compressed."""
    stream, begun = iter([data]), set()
    while True:
        first, second = next(stream, b""), next(stream, None)
        stream = chain([first], () if second is None else chain([second], stream))
        if not _compressed(first) or first in begun:  # some streams expand to themselves
            return stream
        begun.add(first)
        stream = _inflated(stream)


def _texts(data: bytes) -> Iterator[str]:
    """The text in compressed data, in pieces that overlap. None ends within an unbroken run or
    a block of base64 lines, whatever their length."""
    decoder, held = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for piece in _contents(data):
        unsearched = max(0, len(held) - OVERLAP)
        held += decoder.decode(piece)
        last = len(held) - OVERLAP
        for start in (max(unsearched, last - OVERLAP), unsearched):
            cuts = [m.start() for m in _BREAK.finditer(held, start, max(start, last))]
            if cuts and cuts[-1]:
                yield held
                held = held[cuts[-1]:]
                break
    yield held


def _bytes(packed: str) -> bytes:
    """Base64 of either alphabet as bytes; a last character that makes no byte is left out."""
    packed = packed.rstrip("=").replace("-", "+").replace("_", "/")
    packed = packed[:len(packed) - (len(packed) % 4 == 1)]
    return base64.b64decode(packed + "=" * (-len(packed) % 4))


def _lines(text: str, start: int, end: int, compressed: bool) -> list[tuple[int, int]]:
    """The lines that continue base64 from its first line on: as long as that, the last one
    shorter. Lines that don't decode to text end an uncompressed part."""
    spans, width = [(start, end)], end - start
    while end - start == width and text[end - 1] != "=":
        m = _NEXT_LINE.match(text, end)
        if not m or len(m[1]) > width:
            break
        if not compressed and width % 4 == 0 and _CONTROL.search(_bytes(m[1])):
            break
        start, end = m.span(1)
        spans.append((start, end))
    return spans


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if all(c.isprintable() or c.isspace() for c in text) else None


def _plain_parts(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """Plain text within a run of base64 characters that is no text as a whole: other letters or a path
    stand before it, or it is in another encoding. The next line counts too, for what goes on there."""
    text, length = layer.text, end - start
    following = None if text[end - 1] == "=" else _NEXT_LINE.match(text, end)
    packed = text[start:end] + (following[1] if following else "")

    def place(i: int) -> int:
        return start + i if i < length else following.start(1) + i - length

    for shift in range(4):
        data = _bytes(packed[shift:])
        for pattern, width in _PLAIN:
            for m in pattern.finditer(data):
                bits = range(8 * m.start(), 8 * m.end(), 8 * width)
                yield Layer(m[0].decode().replace("\0", ""),
                            [layer.starts[place(shift + b // 6)] for b in bits],
                            [layer.ends[place(shift + (b + 8 * width - 1) // 6)] for b in bits])


def _base64_parts(layer: Layer) -> Iterator[Layer]:
    at = 0
    while m := _BASE64.search(layer.text, at):
        at = m.end()
        data = _bytes(m[0])
        compressed = _compressed(data)
        if not compressed and _CONTROL.search(data):
            yield from _plain_parts(layer, *m.span())
            continue
        lines = _lines(layer.text, *m.span(), compressed)
        first = layer.starts[m.start()]
        if compressed:  # what follows its first line is looked at again, as it may be something else
            last = layer.ends[lines[-1][1] - 1]
            for text in _texts(_bytes("".join(layer.text[a:b] for a, b in lines))):
                yield Layer(text, [first] * len(text), [last] * len(text))
            continue
        for taken in dict.fromkeys([len(lines), max(1, len(lines) - 1), 1]):
            data = _bytes("".join(layer.text[a:b] for a, b in lines[:taken]))
            text = _readable(data)
            if text is not None:
                break
        else:
            yield from _plain_parts(layer, *m.span())
            continue
        at = lines[taken - 1][1]
        if len(text) != len(data):
            yield Layer(text, [first] * len(text), [layer.ends[at - 1]] * len(text))
        else:  # byte i lies in bits 8i to 8i + 8, a character holds six
            places = [i for a, b in lines[:taken] for i in range(a, b)]
            yield Layer(text, [layer.starts[places[8 * i // 6]] for i in range(len(text))],
                        [layer.ends[places[-(-(8 * i + 8) // 6) - 1]] for i in range(len(text))])


def _decoded(layer: Layer) -> Iterator[Layer]:
    """The layers directly under a layer."""
    if "%" in layer.text:
        found = _rewritten(layer, _URL, lambda s: unquote_to_bytes(s).decode("utf-8", "replace"))
        if found:
            yield found
    if "\\u" in layer.text:
        found = _rewritten(layer, _ESCAPE, _utf16)
        if found:
            yield found
    yield from _base64_parts(layer)


def scan(text: str | None) -> tuple[list, list]:
    """Spans (start, kind number, end) that stand plainly in the text, and all spans."""
    text = text or ""
    plain = sorted((start, KINDS.index(kind), end) for kind, start, end in found_in(text))
    every = set(plain)
    whole = Layer(text, range(len(text)), range(1, len(text) + 1))
    work, seen = [_decoded(whole)], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.key() not in seen:
            seen.add(layer.key())
            work.append(_decoded(layer))
            every.update((layer.starts[start], KINDS.index(kind), layer.ends[end - 1])
                         for kind, start, end in found_in(layer.text))
    return plain, sorted(every)


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def secrets(text: str = "text") -> Column:
    """A struct of the ``plain`` secrets of a text and ``every`` secret, encoded ones included.

    Each is a list of kind, start and end in characters of the text, by start. An encoded secret
    covers the encoded characters it comes from. A NULL or empty text has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def rows(spans: list) -> list:
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def find(texts: pa.Array) -> pa.Array:
        found = [scan(t.as_py()) for t in texts]
        return pa.array([{"plain": rows(a), "every": rows(b)} for a, b in found],
                        pa.struct([("plain", kind), ("every", kind)]))

    return F.arrow_udf(find, f"plain {_SPANS}, every {_SPANS}")(text)
