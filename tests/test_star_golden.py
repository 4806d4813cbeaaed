import decimal

from pyspark.sql import functions as F

from burdenmart.plans import reports as R
from burdenmart.plans.integrity import fact_key_integrity, reconcile_staging_to_fact
from burdenmart.plans.staging import stage_admissions, stage_population
from burdenmart.plans.star import build_star
from tests.builders import GOLDEN, GOLDEN_POPULATION, landed_df, population_body, responses_df

D = decimal.Decimal


def _star(spark, tmp_path):
    landed = landed_df(spark, GOLDEN)
    responses = responses_df(spark, [(1, "2011,2012", 200, population_body(GOLDEN_POPULATION))])
    return build_star(stage_admissions(landed), stage_population(responses), str(tmp_path))


def test_golden_fact_and_population(spark, tmp_path):
    star = _star(spark, tmp_path)
    assert star.staged.count() == 11
    assert star.sizes == {"calendar": 4, "locality": 5, "patient": 7, "diagnosis": 7,
                          "facility": 5}
    flat = R.denormalized_admissions(star)
    got = sorted((r.no_uf_estabelecimento, r.qt_internacoes, r.qt_mortes, r.qt_dias_permanencia,
                  r.vl_total) for r in flat.collect())
    expected = sorted([
        ("ES", 2, 1, 8, D("1170.00")), ("DF", 1, 0, 2, D("0.13")), ("RO", 1, None, None, None),
        ("ES", 1, 1, 10, D("0.00")), ("DF", 1, 0, 4, D("200.00")), ("ES", 1, 0, 4, D("200.00")),
        ("DF", 1, 0, 6, D("300.00")), ("ES", 1, 0, 6, D("300.00")), ("ES", 0, 0, 7, D("15.00")),
    ], key=lambda t: tuple((x is None, x) for x in t))
    assert got == expected
    assert star.population_fact.count() == 7
    py = R.person_years(star).agg(F.sum("person_years")).first()[0]
    assert py == 3_220_000


def test_golden_reports_and_laws(spark, tmp_path):
    star = _star(spark, tmp_path)
    overview = {(r.desc_doenca, r.is_total): r for r in R.report_overview(star).collect()}
    total = overview[(None, True)]
    assert (total.admissions, total.deaths, total.cost) == (9, 2, D("2185.13"))
    groups = [r for k, r in overview.items() if not k[1]]
    assert sum(r.admissions for r in groups) == total.admissions
    for dim in ("sexo", "faixa_etaria", "raca"):
        rows = R.report_demographics(star).filter(F.col("dimension") == dim).collect()
        assert sum(r.admissions for r in rows) == 9
    integrity = fact_key_integrity(star).collect()
    assert len(integrity) == 7
    assert all(r.null_keys == 0 and r.unresolved == 0 and r.repeated_dimension_keys == 0
               for r in integrity)
    for r in reconcile_staging_to_fact(star).collect():
        assert r.fact_admissions == r.eligible - r.lost + r.multiplied


def test_one_month_gives_same_person_years_as_twelve(spark, tmp_path):
    # Same yearly value, one calendar month versus twelve.
    one = [("1", "2011", "01", "320530", "320530", "1", "60", "01", "1", "0", "C349", None,
            "10.00", "0000001")]
    twelve = [(str(m), "2011", f"{m:02d}", "320530", "320530", "1", "60", "01", "1", "0",
               "C349", None, "10.00", "0000001") for m in range(1, 13)]
    responses = responses_df(spark, [(1, "2011", 200, population_body(GOLDEN_POPULATION))])
    results = []
    for i, rows in enumerate((one, twelve)):
        star = build_star(stage_admissions(landed_df(spark, rows)), stage_population(responses),
                          str(tmp_path / str(i)))
        results.append(R.person_years(star).collect())
    assert results[0] == results[1] == [results[0][0]]
    assert results[0][0].person_years == 300_000


def test_latest_version_replaces_batch(spark):
    v1 = landed_df(spark, GOLDEN[:2], version=1)
    v2 = landed_df(spark, GOLDEN[2:4], version=2)
    staged = stage_admissions(v1.unionByName(v2))
    assert sorted(r.N_AIH for r in staged.collect()) == ["3", "4"]


def test_invalid_chosen_body_fails(spark):
    import pytest

    # A cut-short body, made up for the test.
    responses = responses_df(spark, [(1, "2011", 200, population_body(GOLDEN_POPULATION)[:50])])
    with pytest.raises(Exception):
        stage_population(responses).collect()


def test_staging_rerun_replaces_batches(spark, tmp_path):
    from burdenmart.plans.staging import write_staged_admissions

    path = str(tmp_path / "raw_sih")
    v1 = stage_admissions(landed_df(spark, GOLDEN, version=1), load_time=None)
    write_staged_admissions(v1, path)
    write_staged_admissions(v1, path)
    assert spark.read.parquet(path).count() == 11
    # A re-sent version of the same batch replaces its rows.
    v2 = stage_admissions(landed_df(spark, GOLDEN[:3], version=2))
    write_staged_admissions(v2, path)
    assert sorted(r.N_AIH for r in spark.read.parquet(path).collect()) == ["1", "2", "3"]
