"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold. Equal
sets are one class. The join looks for pairs of classes with adaptive prefixes:

- Shingles have one global order: rare ones first, by a frequency table counted over all
  texts. If a set of n shingles needs an overlap of at least o with any similar set, then two
  similar sets share at least m of their first n - o + m shingles. With m = 1 this is the
  usual prefix filter.
- A set whose prefix holds frequent shingles would meet many others. Its prefix gets longer
  (a larger m), and a partner must share correspondingly more shingles before the two sets
  are compared.
- The place of a common shingle in both prefixes bounds the overlap: what comes before it is
  shared only where some other set has it too. A near copy with many shingles of its own
  drops out here.

A group of thousands of near copies is not expanded into all its pairs. The sets that share a
shingle are first compared with one of them, the hub, and linked sets become components. The
sets still to compare are those that share a shingle and lie in different components: in each
shingle's list, the members outside its largest component against all. Pairs inside one
component cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenmart.llm.bloom import bloom_filter, with_possible_hits
from burdenmart.llm.text import mixed, shingles, slices
from burdenmart.operators.graph import connected_components
from burdenmart.sources.tables import saved

#: Slots of the frequency table; it is one byte each and goes to every task.
FREQUENCY_SLOTS = 1 << 20

#: A shingle counts towards the frequency table when this many texts of a slice hold it.
REPEATED_IN_SLICE = 3

#: Shingles found this often by that count are frequent.
FREQUENT = 32


def _set_id(found: np.ndarray) -> int:
    """A 64-bit name of a shingle set, 0 for the empty set."""
    if not len(found):
        return 0
    with np.errstate(over="ignore"):
        places = np.arange(1, 2 * len(found), 2, dtype=np.uint64)
        return int(mixed(np.array([(found * places).sum()], dtype=np.uint64)).view(np.int64)[0])


def _needed(n: int, threshold: Fraction) -> int:
    """The least overlap of a set of n shingles with any set similar to it."""
    return -(-n * threshold.numerator // threshold.denominator)


def _describe(width: int):
    """Task function: a row for each document, and the frequent shingles of each slice beside its
    first row as (slot, count) pairs."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_id", pa.int64()), ("slots", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            sizes, names, kept, seen = [], [], [], set()
            for text in batch.column(2):
                found = shingles(text.as_py(), width)
                name = _set_id(found)
                sizes.append(len(found))
                names.append(name)
                if name not in seen:
                    seen.add(name)
                    kept.append(found)
            if not sizes:
                continue
            values, counts = np.unique(np.concatenate(kept), return_counts=True)
            often = counts >= REPEATED_IN_SLICE
            total = np.bincount((values[often] % np.uint64(FREQUENCY_SLOTS)).astype(np.int64),
                                weights=counts[often])
            slots = np.flatnonzero(total)
            rest = [None] * (len(sizes) - 1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                pa.array(names, pa.int64()),
                pa.array([slots.astype(np.int32), *rest], pa.list_(pa.int32())),
                pa.array([total[slots].astype(np.int64), *rest], pa.list_(pa.int64()))],
                schema=schema)

    return run


def _frequency_levels(described: DataFrame) -> np.ndarray:
    """Per slot, the base-2 logarithm of how often its shingles occur; 0 where they are rare.

    The table has FREQUENCY_SLOTS bytes at any corpus size. It only orders the shingles: any
    values give right results.
    """
    counted = (described.filter(F.col("slots").isNotNull())
               .select(F.inline(F.arrays_zip("slots", "counts")))
               .groupBy("slots").agg(F.sum("counts").alias("n")).filter(F.col("n") >= FREQUENT)
               .select("slots", F.log2("n").cast("int").alias("level")))
    levels = np.zeros(FREQUENCY_SLOTS, dtype=np.uint8)
    rows = counted.toArrow()
    levels[rows.column("slots").to_numpy()] = rows.column("level").to_numpy()
    return levels


def _prefix(found: np.ndarray, levels: np.ndarray, threshold: Fraction):
    """The shingles by which a set looks for partners, and how many a partner must share."""
    n = len(found)
    level = levels[(found % np.uint64(len(levels))).astype(np.int64)]
    size = n - _needed(n, threshold) + 1
    if not level.any():
        return found[:size], 1
    order = np.argsort(level, kind="stable")
    frequent = int(np.count_nonzero(level[order[:size]]))
    shared = 1 + min(frequent, n // 10)
    return found[order[:size + shared - 1]], shared


def _post(width: int, levels: np.ndarray, threshold: Fraction):
    """Task function: (shingle, set_id, size, shared, place) for every shingle of every prefix.

    ``place`` counts from 1 in the global order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            seen, tokens, names, sizes, needs = set(), [], [], [], []
            for text in batch.column(0):
                found = shingles(text.as_py(), width)
                name = _set_id(found)
                if not len(found) or name in seen:
                    continue
                seen.add(name)
                prefix, shared = _prefix(found, levels, threshold)
                tokens.append(prefix)
                names.append((name, len(prefix)))
                sizes.append(len(found))
                needs.append(shared)
            if tokens:
                lengths = [k for _, k in names]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(tokens).view(np.int64)),
                    pa.array(np.repeat(np.array([x for x, _ in names], np.int64), lengths)),
                    pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                    pa.array(np.repeat(np.array(needs, np.int32), lengths)),
                    pa.array(np.concatenate([np.arange(1, k + 1, dtype=np.int32)
                                             for k in lengths]))],
                    names=["token", "set_id", "size", "shared", "place"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over postings sorted by shingle and set: drop repeated rows and shingles of
    a single set.

    Only the last row is carried from batch to batch, so a shingle of any number of sets
    streams through.
    """
    last, sent = None, False  # the row before this batch, and whether its shingle has more sets
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [c.to_numpy() for c in batch.columns]
        if last is not None:
            cols = [np.concatenate((x, c)) for x, c in zip(last, cols)]
        same = (cols[0][1:] == cols[0][:-1]) & (cols[1][1:] == cols[1][:-1])
        cols = [c[np.concatenate(([True], ~same))] for c in cols]
        follows = np.concatenate(([False], cols[0][1:] == cols[0][:-1]))
        keep = follows | np.concatenate((follows[1:], [False]))
        keep[0] &= not sent
        sent = bool(follows[-1]) or (sent and len(follows) == 1)
        last = [c[-1:] for c in cols]
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in cols],
                                         names=batch.schema.names)


def _pairs_with_hubs(listed: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs (a, b) of a set and the hub of a list that it is in.

    A list's hub is the member whose shingles are the most common in their lists: the text that
    near copies were made from has no shingles of its own, so it is close to all of them.
    """
    in_list = Window.partitionBy("token")
    posted = F.col("size") * float(1 - threshold) + F.col("shared")
    common = (listed.select("set_id", "size", "shared", F.count(F.lit(1)).over(in_list).alias("n"))
              .groupBy("set_id").agg((F.sum("n") / F.first(posted)).alias("common")))
    hub = F.max(F.struct("common", "set_id", "size", "place", "rank")).over(in_list)
    return (listed.join(common, "set_id").withColumn("hub", hub)
            .withColumn("own", F.struct("size", "place", "rank"))
            .filter(F.col("set_id") != F.col("hub.set_id"))
            .filter(_of_similar_size(F.col("size"), F.col("hub.size"), threshold))
            .filter(_can_overlap("own", "hub", threshold))
            .select(F.greatest("set_id", "hub.set_id").alias("a"),
                    F.least("set_id", "hub.set_id").alias("b")).distinct())


def _sets(width: int):
    """Task function: the shingle set of each text, as the bytes of its sorted hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            found = [shingles(t.as_py(), width) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([
                pa.array([_set_id(x) for x in found], pa.int64()),
                pa.array([x.tobytes() for x in found], pa.binary())],
                names=["set_id", "hashes"])

    return run


def _similar(threshold: Fraction):
    """Task function: keep the pairs whose sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both * threshold.denominator
                            >= (len(x) + len(y) - both) * threshold.numerator)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(documents: DataFrame, described: DataFrame, pairs: DataFrame, width: int,
              threshold: Fraction) -> DataFrame:
    """The similar ones of distinct pairs (a, b) of sets.

    One text stands for each set. A filter of bounded size passes nearly no other text, an
    exact join removes the rest, and only what remains is shuffled.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = saved(described.join(wanted, "set_id", "left_semi").groupBy("set_id")
                    .agg(F.min("row").alias("row")), "chosen")
    texts = with_possible_hits(documents, F.col("row"), bloom_filter(chosen, "row"), "possible")
    # dealt by set_id once, for both joins
    sets = (texts.filter("possible").join(chosen, "row", "left_semi").select("text")
            .mapInArrow(_sets(width), "set_id long, hashes binary").dropDuplicates(["set_id"]))
    return saved(
        pairs.join(sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("y")), "b")
        .join(sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("x")), "a")
        .select("a", "b", "x", "y").mapInArrow(_similar(threshold), "a long, b long"), "links")


def _of_similar_size(x: Column, y: Column, threshold: Fraction) -> Column:
    """Whether sets of sizes x and y can reach the threshold."""
    p, q = threshold.numerator, threshold.denominator
    return (x.cast("long") * q >= y.cast("long") * p) & (y.cast("long") * q >= x.cast("long") * p)


def _can_overlap(x: str, y: str, threshold: Fraction) -> Column:
    """Whether two sets that meet at a shingle can still share enough.

    Up to that shingle they share no more than either has in common with any set (``rank``),
    after it no more than either has left.
    """
    p, q = threshold.numerator, threshold.denominator
    most = (F.least(f"{x}.rank", f"{y}.rank")
            + F.least(F.col(f"{x}.size") - F.col(f"{x}.place"),
                      F.col(f"{y}.size") - F.col(f"{y}.place"))).cast("long")
    return most * (p + q) >= (F.col(f"{x}.size").cast("long") + F.col(f"{y}.size")) * p


def _needed_in_prefixes(x: str, y: str, threshold: Fraction) -> Column:
    """How many shingles of their prefixes two similar sets share at least.

    The prefix that ends first in the global order holds all common shingles up to its end, so
    the rest of the needed overlap must fit behind it.
    """
    p, q = threshold.numerator, threshold.denominator
    sizes = F.col(f"{x}.size").cast("long") + F.col(f"{y}.size")
    behind = [F.ceil(F.col(f"{s}.size").cast("long") * p / q) - F.col(f"{s}.shared")
              for s in (x, y)]
    return F.ceil(sizes * p / (p + q)) - F.greatest(*behind)


def _across_components(listed: DataFrame, components: DataFrame,
                       threshold: Fraction) -> DataFrame:
    """Pairs (a, b), a > b, of sets in different components that share enough of their prefixes.

    Two sets of different components are not both in the largest component of a shingle's
    list, so it is enough to pair the members outside it with all members.
    """
    placed = (listed.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    mixed_lists = (placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("token").agg(F.max(F.struct("n", "component")).alias("top"),
                                         F.count(F.lit(1)).alias("k"))
                   .filter("k > 1").select("token", F.col("top.component").alias("largest")))
    members = saved(placed.join(mixed_lists, "token")
                     .select("token", "set_id", "size", "shared", "place", "rank", "component",
                             (F.col("component") == F.col("largest")).alias("inner")), "members")
    # which places of a shingle in sets of which sizes allow enough overlap; other sets never meet
    partner = F.struct("size", "shared", "place", "rank").alias("partner")
    x, y = members.filter("NOT inner").alias("x"), members.select("token", partner).distinct().alias("y")
    x = x.join(y, (F.col("x.token") == F.col("y.token")) & _can_overlap("x", "y.partner", threshold)
               & _of_similar_size(F.col("x.size"), F.col("y.partner.size"), threshold)).select(
        "x.token", "x.set_id", "x.component", "y.partner",
        _needed_in_prefixes("x", "y.partner", threshold).alias("needed")).alias("x")
    y = members.select("token", "set_id", "component", "inner", partner).alias("y")
    met = (F.col("x.token") == F.col("y.token")) & (F.col("x.partner") == F.col("y.partner")) & (
        F.col("x.component") != F.col("y.component"))
    once = F.col("y.inner") | (F.col("x.set_id") < F.col("y.set_id"))
    return (x.join(y, met & once)
            .groupBy(F.greatest("x.set_id", "y.set_id").alias("a"),
                     F.least("x.set_id", "y.set_id").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed"))
            .filter("n >= needed").select("a", "b"))


def near_duplicate_components(documents: DataFrame, width: int = 5,
                              threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of ``documents``.

    ``component_id`` is the smallest doc_id reachable over links between texts whose
    ``width``-word shingle sets have a Jaccard similarity of ``threshold`` or more. Only
    ``doc_id`` and ``text`` are read; other columns don't matter. A NULL or empty text has no
    shingles and no links. A row without doc_id can link others but never names a component.
    Repeated rows are documents of their own with equal results.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.xxhash64("doc_id", "text").alias("row"), "text")
    described = saved(
        documents.mapInArrow(_describe(width), "doc_id long, row long, n_shingles long, "
                             "set_id long, slots array<int>, counts array<long>"), "described")
    levels = _frequency_levels(described)
    described = described.select("doc_id", "row", "n_shingles", "set_id")
    posting = "token long, set_id long, size int, shared int, place int"
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy("place"))
    listed = saved(
        documents.select("text")
        .mapInArrow(_post(width, levels, threshold),
                    posting)
        .repartition("token").sortWithinPartitions("token", "set_id")
        .mapInArrow(_shared, posting).withColumn("rank", rank), "listed")

    to_hubs = saved(_pairs_with_hubs(listed, threshold), "to-hubs")
    links = _verified(documents, described, to_hubs, width, threshold)
    components = connected_components(links, "a", "b")
    rest = saved(_across_components(listed, components, threshold)
                  .join(to_hubs, ["a", "b"], "left_anti"), "rest")
    links = links.unionByName(_verified(documents, described, rest, width, threshold))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")

    sets = (described.filter("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
            .join(components, "set_id", "left"))
    first = (sets.filter("component IS NOT NULL").groupBy("component")
             .agg(F.min("first").alias("smallest")))
    named = (sets.filter("copies > 1 OR component IS NOT NULL").join(first, "component", "left")
             .select("set_id", F.coalesce("smallest", "first").alias("component_id")))
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
