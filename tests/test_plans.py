"""The physical plans are the intended ones: pushed filters, broadcast joins, no Python."""

from burdenmart.plans import inputs
from burdenmart.plans.reports import write_denormalized
from burdenmart.plans.staging import stage_admissions
from burdenmart.plans.study import star_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_scan_is_pruned_and_filter_compiled(spark, small):
    plan = _plan(stage_admissions(inputs.landed_admissions(spark, small)))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "DIAG_PRINC" in line]
    assert scans and all("UTI_MES_TO" not in line and "PROC_REA" not in line for line in scans)
    assert "INSET" in plan.upper() or "IN (" in plan.upper()
    assert "Python" not in plan


def test_fact_joins_broadcast_and_stay_in_the_jvm(spark, small, tmp_path):
    star = star_of(spark, small)
    from burdenmart.plans.star import fact_admissions
    fact = fact_admissions(star.staged, star.calendar, star.patient, star.locality,
                           star.diagnosis, star.facility, sizes=star.sizes)
    plan = _plan(fact)
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_fact_is_summed_before_it_is_copied_to_each_state_of_a_facility(spark, small):
    from burdenmart.plans.star import fact_admissions
    star = star_of(spark, small)
    fact = fact_admissions(star.staged, star.calendar, star.patient, star.locality,
                           star.diagnosis, star.facility, sizes=star.sizes)
    shuffles = [line for line in _plan(fact).splitlines() if "hashpartitioning" in line]
    assert len(shuffles) == 1
    assert "CNES" in shuffles[0] and "MUNIC_RES" in shuffles[0]


def test_flat_export_is_written_where_its_rows_are(spark, tmp_path):
    rows = spark.range(0, 8, 1, 2).selectExpr("id", "CAST(2011 + id % 2 AS INT) AS nu_ano")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_denormalized(rows, str(tmp_path / "flat"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    # one file per task and year
    assert len(list((tmp_path / "flat").glob("nu_ano=*/*.parquet"))) == 4
    assert sorted(spark.read.parquet(str(tmp_path / "flat")).collect()) == sorted(rows.collect())
