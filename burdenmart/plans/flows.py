"""Patient flows between municipalities as a graph: health regions and referral hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart.operators.graph import connected_components, pagerank


def travel_edges(staged: DataFrame) -> DataFrame:
    """Directed (residence -> hospital) municipality pairs with their staged row counts."""
    return (staged.filter(F.col("MUNIC_RES").isNotNull() & F.col("MUNIC_MOV").isNotNull()
                          & (F.col("MUNIC_RES") != F.col("MUNIC_MOV")))
            .groupBy(F.col("MUNIC_RES").alias("src"), F.col("MUNIC_MOV").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def health_regions_by_flow(staged: DataFrame, min_weight: int = 20) -> DataFrame:
    """Municipalities grouped into regions: connected components of undirected flows of at
    least ``min_weight`` admissions; a region is named by its smallest code."""
    directed = travel_edges(staged)
    undirected = (directed.select(F.least("src", "dst").alias("src"),
                                  F.greatest("src", "dst").alias("dst"), "weight")
                  .groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
                  .filter(F.col("weight") >= min_weight))
    comp = connected_components(undirected)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("region_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("cd_municipio"), F.col("component").alias("region"),
        "region_size")


def referral_centrality(staged: DataFrame, damping: float = 0.85,
                        tol: float = 1e-10) -> DataFrame:
    """PageRank of municipalities over the weighted residence -> hospital flow graph,
    with the admissions flowing into each."""
    edges = travel_edges(staged)
    scores = pagerank(edges, damping=damping, tol=tol)
    inflow = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").cast("long").alias("in_rows"))
    return (scores.join(inflow, "node", "left")
            .select(F.col("node").alias("cd_municipio"), "score",
                    F.coalesce("in_rows", F.lit(0)).cast("long").alias("in_rows")))
