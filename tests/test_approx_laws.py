"""Approximate and sampling queries checked against exact counts and their laws."""

import math

import pytest
from pyspark.sql import functions as F

from burdenmart.plans import analytics as A
from burdenmart.plans.study import staged_inputs
from burdenmart.sources.tables import saved


@pytest.fixture(scope="module")
def staged(spark, small):
    return staged_inputs(spark, small)[0]


def test_approx_distinct_within_five_percent(staged):
    approx = A.approx_distinct_records_per_batch(staged)
    exact = staged.groupBy("state", "batch_year", "batch_month").agg(
        F.count_distinct("N_AIH").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in approx.join(exact, ["state", "batch_year", "batch_month"]).collect():
        assert r.rows == r.n
        if r.exact <= 1:
            assert r.approx_distinct_records == r.exact
        else:
            assert abs(r.approx_distinct_records - r.exact) <= 0.05 * r.exact


def test_approx_catchment_within_five_percent(staged):
    approx = A.approx_facility_catchment(staged)
    exact = (staged.filter(F.col("CNES").isNotNull()).groupBy(F.col("CNES").alias("cd_cnes"))
             .agg(F.count_distinct("MUNIC_RES").alias("exact")))
    for r in approx.join(exact, "cd_cnes").collect():
        bound = 0 if r.exact <= 1 else 0.05 * r.exact
        assert abs(r.approx_residences - r.exact) <= bound


def test_approx_quantiles_rank_bound(staged):
    rows = A.paid_rows(staged)
    values = {}
    for r in rows.select("desc_doenca", "paid").collect():
        values.setdefault(r.desc_doenca, []).append(r.paid)
    for r in A.approx_cost_quantiles(staged).collect():
        vals = sorted(values[r.desc_doenca])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_facilities_thresholds(staged):
    got = {(r.state, r.cd_cnes): r.approx_rows for r in A.approx_heavy_facilities(staged).collect()}
    per = (staged.filter(F.col("CNES").isNotNull()).groupBy("state", "CNES")
           .agg(F.count(F.lit(1)).alias("n")).collect())
    totals = {}
    for r in per:
        totals[r.state] = totals.get(r.state, 0) + r.n
    for r in per:
        share = r.n / totals[r.state]
        if share >= 0.01:
            assert (r.state, r.CNES) in got
        if share < 0.005:
            assert (r.state, r.CNES) not in got


def test_audit_sample_law_and_repeatability(staged):
    a = A.audit_sample_by_batch(staged, 0.01, seed=3)
    b = A.audit_sample_by_batch(staged, 0.01, seed=3)
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    n, k = staged.count(), a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert a.exceptAll(staged.select(*a.columns)).count() == 0


def test_equal_rows_are_sampled_apart(spark, staged):
    one = staged.limit(1).select(*A.STAGED_COLUMNS)
    rows = saved(one.join(spark.range(0, 20_000, 1, 4)).drop("id"), "equal-rows")
    counts = [A.audit_sample_by_batch(rows, 0.01, seed).count() for seed in (1, 2, 3)]
    assert all(140 < n < 260 for n in counts) and len(set(counts)) > 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    again = [A.audit_sample_by_batch(rows, 0.01, seed).count() for seed in (1, 2, 3)]
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == counts


def test_new_files_are_staged_again(spark, small, tmp_path):
    for name in ("admission_records", "population_responses"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    first = staged_inputs(spark, str(tmp_path))[0]
    assert staged_inputs(spark, str(tmp_path))[0] is first
    last = spark.read.parquet(f"{small}/admission_records.parquet").filter("file_version = 1")
    later = last.withColumn("file_version", F.lit(9))
    later.write.mode("append").parquet(f"{tmp_path}/admission_records.parquet")
    second = staged_inputs(spark, str(tmp_path))[0]
    assert second is not first and second.count() > 0


def test_batch_status_has_one_loaded_file_per_landed_batch(spark, small):
    from burdenmart import jobs

    status = jobs.batch_status_report(spark, small)
    per_batch = (status.groupBy("state", "batch_year", "batch_month")
                 .agg(F.count_if(F.col("status") == "loaded").alias("loaded"),
                      F.sum("rows_landed").alias("landed")))
    assert per_batch.filter((F.col("landed") > 0) & (F.col("loaded") != 1)).count() == 0
