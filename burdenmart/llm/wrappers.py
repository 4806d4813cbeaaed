"""Main text of web pages, with the help of wrappers inferred for each host.

A page is a stream of text slots, each under a path of elements. A host's wrapper is a
union-free regular expression over such slots: pages are aligned with it one after the other,
slots that some pages lack become optional, runs of the same slot become repeated, and slots
whose text differs between pages become text slots. What stays fixed on every page that has the
slot is the site's if it stands around the article or before or after its own paragraphs. Between
them it stays, and so do headings of the article's own text, as articles of a kind share those.

Wrappers grow in two steps: each task aligns its own pages, and only these partial wrappers are
shuffled and aligned by host. A host of any number of pages thus sends a few small rows. On the way
back, the fixed texts of a large host are copied, so that its pages need not meet in one task.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.url_filter import host
from burdenmart.sources.tables import saved

#: Comments, elements whose content is not text (empty ones first), declarations and tags.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?:script|style|template|noscript|svg|iframe|textarea|select)(?:\s(?:[^>]*[\s"'])?)?/>"""
    r"""|<(script|style|template|noscript|svg|iframe|textarea|select)\b[^>]*>"""
    r"""(?:.*?</\1\s*>|.*\Z)|<[!?][^>]*>|<(/?)([a-z][a-z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""",
    re.DOTALL | re.IGNORECASE)

_ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Elements that don't end a block of text.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp "
                    "small span strong sub sup time tt u var wbr".split())

_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: The end of a tag that closes itself.
_CLOSED = re.compile(r"""(?:\A|[\s"'])/\Z""")

#: Elements outside the article.
_CHROME = frozenset("nav footer aside form head title button menu dialog".split())

#: Of these, the ones in which even an article element is not the page's own article.
_ASIDE = frozenset("nav footer aside menu dialog".split())

#: Class, id and role names that mark menus, adverts, notices, comments and the like.
_CHROME_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer form header masthead menu menus nav "
    "navbar navigation newsletter notice notices pagination popup promo related replies reply share "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())

#: Words that may stand beside them in a name: site-footer is a footer, with-sidebar no sidebar.
_BESIDE = frozenset("area bar block body bottom box container count desktop global guest inline inner item "
                    "latest left links list main mobile new posts primary reader readers recent right secondary "
                    "section site slot space sticky text thread top unit user users wrap wrapper x zone".split())

#: Words for the article itself: post-comments are comments, but a post-header has its title.
_ARTICLE_NAMES = frozenset("article entry page post story".split())

#: Elements and roles that hold the article.
_MAIN = frozenset(["article", "main"])

#: Pages that must show a text in the same slot before it counts as the site's.
LEAST_PAGES = 3

#: The same for a text in an article element or in a run, such as a paragraph: a few related articles
#: may share one.
LEAST_PAGES_IN_ARTICLE = 10

_IN_ARTICLE = re.compile(r"/(?:article|main)\b")

_HEADING = re.compile(r"/h[1-6](?:\.[^/]*)?\Z")

#: Parts of the pages table; a host with more than one of them gets as many copies of its fixed texts.
PARTS = 1000

#: Hosts whose wrappers a task holds before it sends them on.
HOSTS_HELD = 2000


@dataclass
class Block:
    """One block of text of a page."""

    path: str
    text: str
    chrome: bool
    main: bool


def _marks_chrome(name: str) -> bool:
    """Whether a whole class, id or role name stands for something outside the article."""
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    beside = _BESIDE if "header" in words else _BESIDE | _ARTICLE_NAMES
    return bool(words & _CHROME_NAMES) and words <= _CHROME_NAMES | beside


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order: character references decoded, white space as one space.

    An article or main element is the article also within an element whose name says otherwise,
    such as a form around the whole page.
    """
    found: list[Block] = []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    parts: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, path, chrome, main = stack[-1]
            found.append(Block(path, text, chrome, main))
        parts.clear()

    at, html = 0, html or ""
    for m in _MARKUP.finditer(html):
        parts.append(html[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in _INLINE:
            continue
        close()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in _EMPTY and not _CLOSED.search(m[4]):
            if name in ("p", "li") and stack[-1][0] == name:  # their end tags may be left out
                stack.pop()
            whole = {w for a in _ATTRIBUTE.findall(m[4]) for w in a.lower().strip("\"'").split()}
            names = {w for x in whole for w in re.split(r"[^a-z]+", x) if w}
            _, path, chrome, main = stack[-1]
            if name in _MAIN and not main and not any(e[0] in _ASIDE for e in stack):
                chrome = False
            main = main or name in _MAIN or "main" in whole
            chrome = (chrome or name in _CHROME or (name == "header" and not main)
                      or (name not in ("html", "body", "main") and any(map(_marks_chrome, whole))))
            stack.append((name, f"{path}/{'.'.join([name, *sorted(names)])}", chrome, main))
    parts.append(html[at:])
    close()
    return found


@dataclass
class Slot:
    """A place for text in a wrapper, or for a run of texts.

    ``fixed`` has the checksums of the texts that every page shows there; ``varies`` tells whether
    pages also show others.
    """

    path: str
    fixed: frozenset[int]
    varies: bool = False
    pages: int = 1
    optional: bool = False
    repeated: bool = False


@dataclass
class Wrapper:
    """The slots that the pages of a host share."""

    slots: list[Slot] = field(default_factory=list)
    pages: int = 0

    @staticmethod
    def of(page: list[Block]) -> Wrapper:
        slots: list[Slot] = []
        for path, run in groupby(page, lambda block: block.path):
            texts = [zlib.crc32(b.text.encode("utf-8", "replace")) for b in run]
            slots.append(Slot(path, frozenset(texts), repeated=len(texts) > 1))
        return Wrapper(slots, 1)

    def align(self, other: Wrapper) -> Wrapper:
        """Both wrappers as one. At a mismatch the side that finds the other's slot sooner skips
        to it, and what it skips is optional."""
        a, b, out = self.slots, other.slots, []
        i = j = 0
        while i < len(a) and j < len(b):
            if a[i].path != b[j].path:
                skip_a = next((k for k in range(i + 1, len(a)) if a[k].path == b[j].path), None)
                skip_b = next((k for k in range(j + 1, len(b)) if b[k].path == a[i].path), None)
                if skip_b is None or (skip_a is not None and skip_a - i <= skip_b - j):
                    end = i + 1 if skip_a is None else skip_a
                    out += a[i:end]
                    i = end
                else:
                    out += b[j:skip_b]
                    j = skip_b
                continue
            x, y = a[i], b[j]
            out.append(Slot(x.path, x.fixed & y.fixed, x.varies or y.varies or x.fixed != y.fixed,
                            x.pages + y.pages, repeated=x.repeated or y.repeated))
            i, j = i + 1, j + 1
        pages = self.pages + other.pages
        out += a[i:] + b[j:]
        for slot in out:
            slot.optional = slot.pages < pages
        return Wrapper(out, pages)

    def fixed(self) -> list[str]:
        """Path and checksum of each text that stays the same, if others differ."""
        if not any(s.varies for s in self.slots):
            return []
        return [f"{s.path} {text}" for s in self.slots for text in s.fixed
                if s.pages >= (LEAST_PAGES_IN_ARTICLE if s.repeated or _IN_ARTICLE.search(s.path)
                               else LEAST_PAGES)]

    def expression(self) -> str:
        """The wrapper as a regular expression over slots."""
        return " ".join(f"({s.path}{' #' if s.varies else ''})"
                        f"{'+' if s.repeated else ''}{'?' if s.optional else ''}"
                        for s in self.slots)

    def dumps(self) -> str:
        return json.dumps([self.pages, [[s.path, sorted(s.fixed), s.varies, s.pages, s.optional,
                                         s.repeated] for s in self.slots]])

    @staticmethod
    def loads(text: str) -> Wrapper:
        pages, slots = json.loads(text)
        return Wrapper([Slot(path, frozenset(fixed), *rest) for path, fixed, *rest in slots], pages)


def _aligned(wrapper_of):
    """Task function: one partial wrapper for each host among (host, page or wrapper) rows."""
    def send(held: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.string()),
             pa.array([w.dumps() for w in held.values()], pa.string())], names=["host", "wrapper"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Wrapper] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = wrapper_of(value.as_py())
                held[name] = held[name].align(new) if name in held else new
                if len(held) > HOSTS_HELD:
                    last = held.pop(name)
                    yield send(held)
                    held = {name: last}
        if held:
            yield send(held)

    return run


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) over all ``pages`` (url, html), one row for each host.

    The second step gets its rows sorted by host, so no host is sent on half aligned.
    """
    partial = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(
        _aligned(lambda html: Wrapper.of(blocks(html))), "host string, wrapper string")
    return (partial.repartition("host").sortWithinPartitions("host", "wrapper")
            .mapInArrow(_aligned(Wrapper.loads), "host string, wrapper string"))


def article(html: str | None, fixed: Collection[str] = ()) -> str:
    """The blocks of the article, joined by one space.

    Of the blocks whose text the host's wrapper fixes, those stay that lie between the article's own
    paragraphs, or between a fixed heading and the first of them. A page that doesn't mark its main
    part keeps only headings that own text follows at once. If the page marks it, the article lies
    there, even if all of it is the same on every page.
    """
    page = [b for b in blocks(html) if not b.chrome]
    marked = [b for b in page if b.main]
    page = marked or page
    own = [not fixed or f"{b.path} {zlib.crc32(b.text.encode('utf-8', 'replace'))}" not in fixed
           for b in page]
    heading = [bool(_HEADING.search(b.path)) for b in page]
    paragraphs = [i for i, b in enumerate(page) if own[i] and not heading[i]]
    first, last = (paragraphs[0], paragraphs[-1]) if paragraphs else (0, 0)
    above = [i for i in range(first) if heading[i]]
    if marked and above and not own[above[-1]]:
        first = above[-1]
    return " ".join(b.text for i, b in enumerate(page) if own[i] or first <= i < last and (
        marked or heading[i] and own[i + 1])) or " ".join(b.text for b in marked)


def fixed_texts(wrapper: str = "wrapper") -> Column:
    """Path and checksum of each text that a wrapper fixes, as an array."""
    return F.arrow_udf(lambda found: pa.array([Wrapper.loads(w).fixed() for w in found.to_pylist()],
                                              pa.list_(pa.string())), "array<string>")(wrapper)


def main_text(html: str = "html", fixed: str = "fixed") -> Column:
    """The article text of a page, given its host's fixed texts; '' for a NULL or empty page."""
    def extract(pages: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([article(page.as_py(), frozenset(texts.as_py() or ()))
                         for page, texts in zip(pages, found)], pa.string())

    return F.arrow_udf(extract, "string")(html, fixed)


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html), repeated rows included.

    Pages without an address count as one host. A page meets its host's fixed texts by host and part:
    a host has one part for each thousandth of all pages, so at most a thousand hosts have several,
    and only their names are broadcast.
    """
    found = saved(wrappers(pages), "page-wrappers").select(
        "host", fixed_texts().alias("fixed"), F.get_json_object("wrapper", "$[0]").cast("long").alias("pages"))
    total = F.lit(found.agg(F.sum("pages")).first()[0] or 1)
    texts = saved(found.select("host", "fixed", F.ceil(F.col("pages") * PARTS / total).alias("parts")),
                  "fixed-texts")
    large = texts.filter("parts > 1").select(F.col("host").alias("large"), "parts")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
            .join(F.broadcast(large), F.col("host") == F.col("large"), "left")
            .withColumn("part", F.monotonically_increasing_id() % F.coalesce("parts", F.lit(1)))
            .join(texts.select("host", "fixed", parts.alias("part")), ["host", "part"], "left")
            .select("page_id", "url", main_text().alias("text")))
