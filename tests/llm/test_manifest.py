"""The Merkle manifest against a tree built in plain Python."""

import hashlib
from itertools import groupby

import numpy as np
import pytest

from burdenmart.llm.manifest import folded, manifest, record_digest, siblings
from pyspark.sql import functions as F


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of some nodes and, for each, the text of the nodes beside its path."""
    beside, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    beside[leaf] += "".join(nodes[i] for i in run if i != own)
        below = [sum((below[i] for i in run), []) for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], beside


def by_hand(rows):
    """{(source, doc_id): (leaf, subroot, root, siblings)}"""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    leaves = [[digest(f"{len(str(i))}:{i}", "-" if t is None else f"{len(t.encode())}:{t}")
               for i, _, t in g] for g in groups]
    trees = [tree(x) for x in leaves]
    root, above = tree([r for r, _ in trees])
    return {(r[1], r[0]): (leaf, subroot, root, beside + rest)
            for g, x, (subroot, besides), rest in zip(groups, leaves, trees, above)
            for r, leaf, beside in zip(g, x, besides)}


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    found = manifest(docs.select("*", record_digest(["doc_id", "text"]).alias("leaf"),
                                 F.lit("clash").alias("path"), F.lit("kept").alias("tree")))
    return found.withColumn("folded", folded(F.col("leaf"), F.col("path"))).withColumn(
        "beside", siblings(F.col("path"))).collect()


@pytest.mark.parametrize("ids", ["dense", "sparse"])
def test_manifest_equals_a_tree_built_by_hand(spark, ids):
    rng = np.random.default_rng(6)
    sizes = {"hot": 600, "": 16, None: 17, "é": 1, "Z": 2, **{f"s{i}": 1 for i in range(14)}}
    some = rng.permutation(700) if ids == "dense" else rng.integers(-2**62, 2**62, 700)
    some = iter(some.tolist())
    rows = [(next(some), s, None if i % 9 == 0 else "é" * (i % 5)) for s, n in sizes.items()
            for i in range(n)]
    got = proofs(spark, rows)
    assert {(r.source, r.doc_id): (r.leaf, r.subroot, r.root, r.beside) for r in got} == by_hand(rows)
    assert len(got) == len(rows) and all(r.folded == r.root and r.tree == "kept" for r in got)


def test_repeated_and_missing_ids(spark):
    got = proofs(spark, [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (2, "b", "x"), (2, "b", "y"),
                         (None, "a", "x"), (None, None, None)])
    listed = [r for r in got if r.doc_id is not None]
    assert sorted((r.source, r.doc_id) for r in listed) == [("a", 1), ("b", 1), ("b", 2)]
    assert all(r.folded == r.root for r in listed)
    text, = (r.text for r in listed if r.doc_id == 2)
    assert text == min("xy", key=lambda t: digest("1:2", f"1:{t}"))
    assert [(r.subroot, r.root, r.path) for r in got if r.doc_id is None] == [(None,) * 3] * 2


def test_empty_manifest(spark):
    assert proofs(spark, []) == []
