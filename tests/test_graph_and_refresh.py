import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from burdenmart.operators.graph import connected_components, pagerank
from burdenmart.plans import inputs
from burdenmart.plans.refresh import apply_landed, read_fact, stored_dimensions
from burdenmart.plans.reports import denormalized_admissions
from burdenmart.plans.star import Star
from burdenmart.plans.study import staged_inputs, star_of


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("g", "e")]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string"))
           .collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "g": "d", "f": "f"}


def test_pagerank_brute_force(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("d", "c", 5),
             ("b", "e", 1)]
    got = {r.node: r.score for r in pagerank(
        spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    nodes = sorted(got)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[idx[u], idx[v]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    s = np.full(n, 1 / n)
    for _ in range(10_000):
        ns = 0.15 / n + 0.85 * (p.T @ s + s[out == 0].sum() / n)
        done = np.abs(ns - s).sum() < 1e-12
        s = ns
        if done:
            break
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - s[idx[v]]) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_equals_full_rebuild(spark, data_dir, scale, tmp_path):
    small = os.path.join(data_dir, scale)
    landed = inputs.landed_admissions(spark, small)
    population = staged_inputs(spark, small)[1]
    population.write.parquet(str(tmp_path / "pop"))
    population = spark.read.parquet(str(tmp_path / "pop"))
    cutoff = landed.agg(F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(landed_at))")).first()[0]
    at = F.timestamp_micros(F.lit(int(cutoff)))
    folder = str(tmp_path / "star")
    apply_landed(spark, folder, landed.filter(F.col("landed_at") <= at), population)
    apply_landed(spark, folder, landed.filter(F.col("landed_at") > at), population)
    before_replay = read_fact(spark, folder).collect()
    apply_landed(spark, folder, landed.filter(F.col("landed_at") > at), population)
    assert sorted(read_fact(spark, folder).collect()) == sorted(before_replay)
    dims = stored_dimensions(spark, folder)
    stored = Star(None, None, dims["calendar"], dims["locality"], dims["patient"],
                  dims["diagnosis"], dims["facility"], read_fact(spark, folder), None)
    got = denormalized_admissions(stored)
    ref = denormalized_admissions(star_of(spark, small))
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0
    assert os.path.isdir(os.path.join(folder, "f_internacao", "_ledger"))


def test_health_regions_sum_both_directions(spark):
    from burdenmart.plans.flows import health_regions_by_flow, referral_centrality

    # Made-up flows: 12 + 8 rows between A and B reach the threshold together; 19 rows
    # between C and D do not; 25 rows from E to D do; rows staying home never count.
    pairs = ([("A", "B")] * 12 + [("B", "A")] * 8 + [("C", "D")] * 19 + [("E", "D")] * 25
             + [("A", "A")] * 50 + [(None, "A")] * 30)
    staged = spark.createDataFrame(pairs, "MUNIC_RES string, MUNIC_MOV string")
    got = {r.cd_municipio: (r.region, r.region_size)
           for r in health_regions_by_flow(staged).collect()}
    assert got == {"A": ("A", 2), "B": ("A", 2), "D": ("D", 2), "E": ("D", 2)}
    scores = {r.cd_municipio: (r.score, r.in_rows) for r in referral_centrality(staged).collect()}
    assert set(scores) == {"A", "B", "C", "D", "E"}
    assert abs(sum(s for s, _ in scores.values()) - 1) < 1e-9
    assert scores["D"][1] == 44 and scores["C"][1] == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(0, 1100).selectExpr("id AS src", "id + 1 AS dst")
    got = connected_components(chain).groupBy("component").count().collect()
    assert [(r["component"], r["count"]) for r in got] == [(0, 1101)]


def test_components_without_edges_and_with_null_ends(spark):
    edges = spark.createDataFrame([(1, None), (None, None), (4, 4)], "src long, dst long")
    assert [tuple(r) for r in connected_components(edges).collect()] == [(4, 4)]
    assert connected_components(edges.limit(0)).collect() == []
