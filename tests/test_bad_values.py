"""Rows that must be rejected, flagged or counted whatever their surroundings. All are made up."""

import datetime as dt

import pytest
from burdenmart.plans.quality import invalid_field
from burdenmart.plans.star import fact_population
from burdenmart.sources.population import parse_body
from burdenmart.streaming.ingest import on_time_counts
from builders import landed_df


def test_values_that_only_look_valid(spark):
    df = spark.createDataFrame([("99999999999", "5\n"), ("12", "5")], "MES_CMPT string, "
                               "DIAS_PERM string")
    got = df.select(invalid_field("MES_CMPT").alias("m")).collect()
    assert [r.m for r in got] == [True, False]


@pytest.mark.parametrize("body", ['{"error": "quota exceeded"}', "", "[{}] and more", None])
def test_population_body_must_be_an_array(spark, body):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.filter(parse_body(strict=False).isNotNull()).count() == 0
    with pytest.raises(Exception, match="not a JSON array"):
        df.select(parse_body()).collect()


@pytest.mark.parametrize("body", ['[{"V": "1"}, {"V": "2"}] [{"V": "3"}]', '[{"V": "1"}] error: timeout [1]',
                                  '[{"V": "1"}, {"V": ]'])
def test_nothing_may_follow_the_array(spark, body):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.filter(parse_body(strict=False).isNotNull()).count() == 0
    with pytest.raises(Exception):
        df.select(parse_body()).collect()


def test_population_values_of_unmatched_places_are_checked(spark):
    population = spark.createDataFrame([("3205309", "2011", "5"), ("9999999", "2011", "n/a")],
                                       "D1C string, D2C string, V string")
    calendar = spark.createDataFrame([(1, 2011)], "sk_calendario long, nu_ano int")
    locality = spark.createDataFrame([(1, "320530")], "sk_localidade long, cd_municipio string")
    sizes = {"calendar": 1, "locality": 1}
    with pytest.raises(ValueError, match="n/a"):
        fact_population(population, calendar, locality, sizes)
    sound = population.filter("V <> 'n/a'")
    assert [tuple(r) for r in fact_population(sound, calendar, locality, sizes).collect()] == [(1, 1, 5)]


def test_deadline_is_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = ("1", "2015", "12", "320530", "320530", "1", "60", "01", "5", "0", "C349", None, "1.00",
           "0000001")
    landed = [dt.datetime(2016, 3, 30, 23, 59, tzinfo=dt.timezone.utc),
              dt.datetime(2016, 3, 31, 0, 0, tzinfo=dt.timezone.utc)]
    df = landed_df(spark, [row], landed_at=landed[0]).unionByName(
        landed_df(spark, [row], landed_at=landed[1]))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = on_time_counts(df).select("on_time_rows", "late_rows").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [(1, 1)]
