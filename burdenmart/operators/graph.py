"""Iterative graph algorithms on edge DataFrames: connected components and PageRank.

Both iterate whole-graph DataFrame joins and aggregations and loop until the result is
final. The state of a round is written to the shared work folder, so lineage stays
short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart.operators.keys import broadcast_if_bounded
from burdenmart.sources.tables import saved

def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest neighbour of each node u. Combined before the shuffle, so a hub
    sends one row per task."""
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node of its connected component
    (ordering of the node type). Edges are taken as undirected; rows with a NULL end are
    ignored.

    Every round first links each node's larger neighbours to the smallest node around it,
    then each node's smaller neighbours to the smallest of them. The edges turn into one star
    per component, around its smallest node, in a number of rounds that grows with the
    logarithm of the longest chain. The loop ends when a round changes nothing; there is no
    limit on rounds.
    """
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna()
    given = saved(given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "graph")
    links = given.filter(F.col("u") != F.col("v"))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        around = _neighbour_minimum(both).select("u", F.least("u", "m").alias("m"))
        upper = (both.filter(F.col("v") > F.col("u")).join(around, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = _neighbour_minimum(upper)
        lower = (upper.join(lowest, "u").filter(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = saved(lower.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "graph")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
                        ).first()
        if now == before:
            break
        before = now
    alone = (given.select(F.col("v").alias("u")).union(given.select("u")).distinct()
             .join(links.select("u"), "u", "left_anti"))
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(alone.select(F.col("u").alias("node"), F.col("u").alias("component"))))


# Key of the virtual node that gathers the scores of nodes without out-edges; real keys
# never contain a NUL character.
DANGLING_NODE = "\u0000dangling"


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10,
             rounds_per_job: int = 10) -> DataFrame:
    """(node, score) by weighted PageRank over the nodes that appear on an edge (string keys).

    The fixed point is score_v = (1 - d) / N + d * (sum over u -> v of score_u * w(u,v) /
    out(u) + dangling / N), with scores summing to 1. Every term of a round is an edge:
    nodes without out-edges send their score to a virtual node, which spreads it evenly
    over the N nodes in the next round, and each node keeps its previous score on a
    zero-weight self edge. A round therefore reads the previous scores once (a broadcast
    join and one aggregation), so ``rounds_per_job`` rounds chain into one job with a plan
    that grows linearly. After each block the scores are checkpointed and the summed
    absolute change of the block's last round is tested against ``tol``.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"),
                     F.col(weight).cast("double").alias("w"))
    e = e.groupBy("u", "v").agg(F.sum("w").alias("w"))
    out = e.groupBy("u").agg(F.sum("w").alias("out"))
    nodes = saved(e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node")))
                   .distinct(), "graph")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    dangling = nodes.join(out.select(F.col("u").alias("node")), "node", "left_anti")
    star = F.lit(DANGLING_NODE)
    terms = (e.join(out, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p"),
                                     F.lit(False).alias("carry"))
             .unionByName(dangling.select(F.col("node").alias("u"), star.alias("v"),
                                          F.lit(1.0).alias("p"), F.lit(False).alias("carry")))
             .unionByName(nodes.select(star.alias("u"), F.col("node").alias("v"),
                                       F.lit(1.0 / n).alias("p"), F.lit(False).alias("carry")))
             .unionByName(nodes.select(F.col("node").alias("u"), F.col("node").alias("v"),
                                       F.lit(0.0).alias("p"), F.lit(True).alias("carry"))))
    terms = saved(terms, "graph")
    base = (1.0 - damping) / n

    def one_round(ranks: DataFrame) -> DataFrame:
        r = broadcast_if_bounded(ranks.select(F.col("node").alias("u"),
                                              F.col("score").alias("s")), n + 1)
        agg = (terms.join(r, "u").groupBy("v")
               .agg(F.sum(F.col("s") * F.col("p")).alias("c"),
                    F.max(F.when(F.col("carry"), F.col("s"))).alias("_old")))
        score = F.when(F.col("v") == star, F.col("c")).otherwise(
            F.lit(base) + F.lit(damping) * F.col("c"))
        return agg.select(F.col("v").alias("node"), score.alias("score"), "_old")

    ranks = saved(nodes.select("node", F.lit(1.0 / n).alias("score")), "graph")
    while True:
        block = ranks
        for _ in range(rounds_per_job):
            block = one_round(block.select("node", "score"))
        block = saved(block, "graph")
        delta = (block.filter(F.col("node") != star)
                 .agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0])
        ranks = block
        if delta is not None and delta < tol:
            break
    return ranks.filter(F.col("node") != star).select("node", "score")
