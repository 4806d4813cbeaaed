"""A Merkle tree over a dataset, with a proof for each record.

The leaves of a source stand in the order of their ids. A leaf's place is the number of smaller ids
in its source, looked up in bitmaps: each word holds the ids of a range of 64 as bits, merged
from all tasks, and a directory adds up the bits of the words before it. So no leaf is sorted.

The tree is built level by level. Every RUN consecutive nodes meet in one row by their place, each
in its own slot, and the row's hash is a node of the next level. No row holds more than a run, also
in a source with most of the records. The roots of the sources are reduced in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenmart.operators.keys import surrogate_keys
from burdenmart.sources.tables import saved

#: Nodes that are hashed together.
RUN = 16

#: Words of a bitmap that one page of the directory covers, in bits.
PAGE_BITS = 12

_PATH = "array<struct<left: string, right: string>>"
_ADDED = ("subroot", "root", "path")


def record_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a record: for each column ``-`` if NULL, else its UTF-8 length, ``:`` and value."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(
        F.concat(level["left"], node, level["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf's run up to the root."""
    return F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), "")


def _starts(counts: DataFrame, levels: int) -> DataFrame:
    """(tree, part, start): ids of the tree before each part of (tree, part, n).

    A page of 2 ** PAGE_BITS parts is added up in one task; pages are the parts of the next level.
    """
    page = F.shiftrightunsigned("part", PAGE_BITS)
    before = F.sum("n").over(Window.partitionBy("tree", page).orderBy("part")) - F.col("n")
    parts = counts.select("tree", "part", page.alias("page"), before.alias("start"))
    if levels <= 1:
        return parts.select("tree", "part", "start")
    pages = _starts(counts.groupBy("tree", page.alias("part")).agg(F.sum("n").alias("n")),
                    levels - 1)
    return (parts.join(pages.select("tree", F.col("part").alias("page"),
                                    F.col("start").alias("before")), ["tree", "page"])
            .select("tree", "part", (F.col("start") + F.col("before")).alias("start")))


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, ...) with ``place``, the number of smaller ids in the tree, and ``n``,
    the number of its ids."""
    word = F.shiftrightunsigned(F.col("id").bitwiseXOR(F.lit(-1 << 63)), 6)  # in unsigned order
    low = F.col("id").bitwiseAND(F.lit(63)).cast("int")

    def shifted(value: int) -> Column:
        return F.call_function("shiftleft", F.lit(value).cast("long"), low)

    words = saved(leaves.groupBy("tree", word.alias("part")).agg(F.bit_or(shifted(1)).alias("bits")),
                  "id-bitmaps")
    counts = words.select("tree", "part", F.bit_count("bits").cast("long").alias("n"))
    first, last = counts.agg(F.min("part"), F.max("part")).first()
    levels = -(-((first or 0) ^ (last or 0)).bit_length() // PAGE_BITS)
    totals = counts.groupBy("tree").agg(F.sum("n").alias("n"))
    # 64 words side by side, so each leaf looks for one row
    sheets = (words.join(_starts(counts, levels), ["tree", "part"])
              .groupBy("tree", F.shiftrightunsigned("part", 6).alias("sheet"))
              .agg(F.map_from_entries(F.collect_list(F.struct("part", F.struct("bits", "start"))))
                   .alias("words")).join(totals, "tree"))
    own = F.element_at("words", word)
    smaller = own["bits"].bitwiseAND(F.bitwise_not(shifted(-1)))
    return (leaves.withColumn("sheet", F.shiftrightunsigned(word, 6)).join(sheets, ["tree", "sheet"])
            .select(*leaves.columns, (own["start"] + F.bit_count(smaller)).alias("place"), "n"))


def _reduced(level: DataFrame) -> list[DataFrame]:
    """The levels above (tree, place, n, digest), itself included; n is the nodes that the tree has
    on the level. Trees of one node are finished."""
    levels, most = [level], level.agg(F.max("n")).first()[0] or 0
    while most > 1:
        nodes = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))),
                            lambda x: x["digest"])
        level = saved(
            level.filter("n > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("run"))
            .agg(F.expr(f"(first(n) + {RUN - 1}) div {RUN}").alias("n"), nodes.alias("nodes"))
            .select("tree", F.col("run").alias("place"), "n", "nodes",
                    F.sha2(F.array_join("nodes", ""), 256).alias("digest")), "manifest-level")
        levels.append(level)
        most = -(-most // RUN)
    return levels


def _beside(nodes: str, at: str) -> Column:
    """The nodes left and right of the one at a slot (from 0), each side as one text."""
    return F.expr(f"named_struct('left', array_join(slice({nodes}, 1, {at}), ''), 'right', "
                  f"array_join(slice({nodes}, {at} + 2, {RUN}), ''))")


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first level with the columns of ``tops`` (tree, path, ...), the path leading from each
    node through its tree."""
    known = levels[-1].join(tops, "tree")
    for level in reversed(levels[:-1]):
        slot = F.explode(F.sequence(F.lit(0), F.size("nodes") - 1)).alias("at")
        below = known.select("tree", "place", "nodes", *tops.columns[1:], slot).select(
            "tree", F.expr(f"place * {RUN} + at").alias("place"),
            *[F.concat(F.array(_beside("nodes", "at")), "path").alias("path") if c == "path" else c
              for c in tops.columns[1:]])
        known = level.join(below, ["tree", "place"]).unionByName(
            level.filter("n = 1").join(tops, "tree"))
    return known


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, source, leaf, ...) with ``subroot``, ``root`` and ``path``.

    ``leaf`` is the digest of a record. Sources are in the byte order of their names, a missing
    one first. ``path`` holds the nodes beside the leaf and beside its ancestors up to the root;
    see :func:`folded`. A source lists an id once: of several rows with it, the one with the
    smallest digest is returned. Rows without doc_id are in no tree: subroot, root and path are
    NULL. Other columns are passed on, except those named like the three.
    """
    kept = [c for c in leaves.columns if c not in _ADDED]
    rows = saved(leaves.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("id"), F.struct(*kept).alias("row")), "leaves")
    listed = (placed(rows.filter("id IS NOT NULL").groupBy("tree", "id")
                     .agg(F.min_by("row", "row.leaf").alias("row"))))
    runs = saved(
        listed.groupBy("tree", F.expr(f"place div {RUN}").alias("run"))
        .agg(F.first("n").alias("leaves"),
             F.array_sort(F.collect_list(F.struct("place", "row"))).alias("entries"))
        .select("tree", F.col("run").alias("place"), "leaves", "entries",
                F.expr(f"(leaves + {RUN - 1}) div {RUN}").alias("n"),
                F.transform("entries", lambda e: e["row"]["leaf"]).alias("nodes"))
        .withColumn("digest", F.when(F.col("leaves") == 1, F.get("nodes", F.lit(0)))
                    .otherwise(F.sha2(F.array_join("nodes", ""), 256))), "manifest-runs")
    levels = _reduced(runs)

    subroots = reduce(DataFrame.unionByName, [
        level.filter("n = 1").select("tree", F.col("digest").alias("subroot")) for level in levels])
    numbered = surrogate_keys(subroots, "key", ["tree"])
    n = numbered.count()
    sources = saved(numbered.select(
        F.lit(0).alias("tree"), (F.col("key") - 1).alias("place"), F.lit(n).cast("long").alias("n"),
        F.col("subroot").alias("digest"), F.col("tree").alias("name")), "manifest-sources")
    upper = _reduced(sources)
    top = upper[-1].select("tree", F.expr(f"CAST(array() AS {_PATH})").alias("path"),
                           F.col("digest").alias("root"))
    tops = saved(_with_paths(upper, top).select(
        F.col("name").alias("tree"), "path", "root", F.col("digest").alias("subroot")),
        "manifest-tops")

    found = (_with_paths(levels, tops).select(
        "leaves", "nodes", "subroot", "root", "path", F.posexplode("entries").alias("at", "entry"))
        .select("entry.row.*", "subroot", "root",
                F.when(F.col("leaves") == 1, F.col("path")).otherwise(
                    F.concat(F.array(_beside("nodes", "at")), "path")).alias("path")))
    missing = rows.filter("id IS NULL").select(
        "row.*", F.lit(None).cast("string").alias("subroot"),
        F.lit(None).cast("string").alias("root"), F.lit(None).cast(_PATH).alias("path"))
    return found.unionByName(missing)
