from pyspark.sql import functions as F

from burdenmart.operators.filters import (
    drop_null_keys,
    drop_sentinels,
    filter_any_code,
    filter_code_prefix,
    select_present,
    stamp_load_time,
)
from burdenmart.sources.admissions import scan_batches
from burdenmart.study import STUDY_PREFIXES
from tests.builders import GOLDEN, landed_df


def test_select_present_keeps_list_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c int, a int, b int")
    assert select_present(df, ["a", "x", "c"]).columns == ["a", "c"]


def test_batch_without_secondary_column_uses_principal_only(spark):
    df = spark.createDataFrame([("C349",), ("A419",), (None,)], "DIAG_PRINC string")
    kept = filter_any_code(df, "DIAG_PRINC", ["DIAG_SECUN"], STUDY_PREFIXES)
    assert [r.DIAG_PRINC for r in kept.collect()] == ["C349"]


def test_batches_union_with_missing_columns(spark):
    full = spark.createDataFrame([("A419", "F172")], "DIAG_PRINC string, DIAG_SECUN string")
    lacking = spark.createDataFrame([("C349",)], "DIAG_PRINC string")
    both = full.unionByName(lacking, allowMissingColumns=True)
    kept = filter_any_code(both, "DIAG_PRINC", ["DIAG_SECUN"], STUDY_PREFIXES)
    assert sorted(r.DIAG_PRINC for r in kept.collect()) == ["A419", "C349"]


def test_prefix_filter_on_golden_rows(spark):
    landed = landed_df(spark, GOLDEN)
    kept = filter_code_prefix(landed, "DIAG_PRINC", STUDY_PREFIXES)
    assert kept.count() == 10  # J459 and A419 fail on the principal code


def test_sentinels_and_null_keys(spark):
    df = spark.createDataFrame([("1", "10"), ("2", "..."), ("3", None), (None, "5"), ("", "7")],
                               "k string, v string")
    assert [r.k for r in drop_sentinels(df, "v", ["..."]).collect()] == ["1", None, ""]
    assert [r.k for r in drop_null_keys(df, ["k"]).collect()] == ["1", "2", "3", ""]


def test_scan_batches_and_load_time(spark):
    landed = landed_df(spark, GOLDEN[:2], state="ES").unionByName(
        landed_df(spark, GOLDEN[2:4], state="DF", batch_month=2))
    assert scan_batches(landed, states=["DF"], months=[2]).count() == 2
    assert scan_batches(landed, years=[2011]).count() == 0
    stamped = stamp_load_time(landed, "2024-01-01 00:00:00")
    assert dict(stamped.dtypes)["data_carga"] == "timestamp_ntz"
    assert stamped.select(F.countDistinct("data_carga")).first()[0] == 1
