"""Municipality labels with their years of validity, and facts joined to the label of their year.

The star's locality dimension has a member for every label a municipality ever had, so the
admissions of a renamed municipality join twice. Here each year of a municipality has one label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenmart import study as S
from burdenmart.functions import (
    attributable_fraction,
    cast_blank_safe,
    is_digits,
    override_by_prefix,
    place_name,
    place_state,
    truncate_code,
)
from burdenmart.plans.analytics import eligible_rows
from burdenmart.plans.star import STAR_SQL_CTES, diagnosis_case_sql
from burdenmart.study import SMOKING, Study


def locality_history(population: DataFrame) -> DataFrame:
    """(cd_municipio, no_municipio, no_uf, valid_from, valid_to): one row per period in which a
    municipality kept its label, from all staged population elements.

    A period starts in a code's first year and wherever the label differs from that of the last
    listed year before. It ends in the year before the next one; the last is open. Of several
    labels in one year the first in text order holds. A window holds the years of one code.
    """
    code = truncate_code("D1C")
    name = override_by_prefix(code, S.FEDERAL_DISTRICT_PREFIX, S.FEDERAL_DISTRICT_NAME,
                              place_name("D1N"))
    state = override_by_prefix(code, S.FEDERAL_DISTRICT_PREFIX, S.FEDERAL_DISTRICT_STATE,
                               place_state("D1N"))
    yearly = (population.dropna(subset=["D1C", "D1N", "D2C"])
              .groupBy(code.alias("cd_municipio"), F.col("D2C").cast("int").alias("valid_from"))
              .agg(F.min(F.struct(name.alias("no_municipio"), state.alias("no_uf"))).alias("label")))
    by_year = Window.partitionBy("cd_municipio").orderBy("valid_from")
    changed = ~F.col("label").eqNullSafe(F.lag("label").over(by_year))
    return (yearly.withColumn("changed", changed).filter("changed")
            .select("cd_municipio", "label.*", "valid_from",
                    (F.lead("valid_from").over(by_year) - 1).alias("valid_to")))


def newest_labels(population: DataFrame) -> DataFrame:
    """(cd_municipio, no_municipio, no_uf): the label that each municipality has today."""
    return locality_history(population).filter("valid_to IS NULL").drop("valid_from", "valid_to")


def _code_label(code: str, label: str, forced: str) -> Column:
    """A joined label; codes of the Federal District have one without any period too."""
    district = F.col(code).startswith(S.FEDERAL_DISTRICT_PREFIX)
    return F.coalesce(label, F.when(district, F.lit(forced)))


def municipal_burden(staged: DataFrame, population: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Admissions, deaths, attributable cost and population per year and residence municipality,
    with the label valid in that year.

    Every eligible admission counts once, also without a known municipality. Both sides are
    reduced to one row per year and code before they meet.
    """
    fraction = F.coalesce(attributable_fraction("DIAG_PRINC", study.rules), F.lit(0))
    cost = F.sum(cast_blank_safe("VAL_TOT", "decimal(15,2)") * fraction)
    burden = eligible_rows(staged, study).groupBy(
        cast_blank_safe("ANO_CMPT", "int").alias("nu_ano"), F.col("MUNIC_RES").alias("cd_municipio")
    ).agg(F.count("N_AIH").alias("admissions"),
          F.sum(cast_blank_safe("MORTE", "long")).alias("deaths"), cost.alias("cost"))
    people = (population.filter(is_digits("V") & F.col("D1C").isNotNull())
              .groupBy(F.col("D2C").cast("int").alias("year"), truncate_code("D1C").alias("code"))
              .agg(F.max(F.col("V").cast("long")).alias("population"))
              .filter(F.col("year").between(study.first_year, study.last_year)))
    both = burden.join(people, (F.col("nu_ano") == F.col("year"))
                       & (F.col("cd_municipio") == F.col("code")), "full").select(
        F.coalesce("nu_ano", "year").alias("nu_ano"),
        F.coalesce("cd_municipio", "code").alias("cd_municipio"),
        F.coalesce("admissions", F.lit(0)).alias("admissions"),
        F.coalesce("deaths", F.lit(0)).cast("long").alias("deaths"),
        F.coalesce("cost", F.lit(0)).cast("decimal(25,2)").alias("cost"), "population")
    periods = locality_history(population).withColumnRenamed("cd_municipio", "code")
    valid = (F.col("cd_municipio") == F.col("code")) & (F.col("nu_ano") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("nu_ano") <= F.col("valid_to")))
    return both.join(periods, valid, "left").select(
        "nu_ano", "cd_municipio",
        _code_label("cd_municipio", "no_municipio", S.FEDERAL_DISTRICT_NAME).alias("no_municipio"),
        _code_label("cd_municipio", "no_uf", S.FEDERAL_DISTRICT_STATE).alias("no_uf"),
        "admissions", "deaths", "cost", "population")


# ---------------------------------------------------------------- reference SQL

_PERIODS = STAR_SQL_CTES + """,
years AS (
  SELECT cd, y, min({'n': CASE WHEN cd LIKE '530%' THEN 'Brasília' ELSE n END,
                     'u': CASE WHEN cd LIKE '530%' THEN 'DF' ELSE u END}) AS label
  FROM (SELECT substr(D1C, 1, 6) AS cd, CAST(D2C AS INTEGER) AS y,
          trim(split_part(D1N, ' - ', 1)) AS n, trim(split_part(D1N, ' - ', 2)) AS u
        FROM pop WHERE D1C IS NOT NULL AND D1N IS NOT NULL AND D2C IS NOT NULL) t
  GROUP BY cd, y),
starts AS (
  SELECT * FROM years now WHERE NOT EXISTS (
    SELECT 1 FROM years old WHERE old.cd = now.cd AND old.label = now.label AND old.y = (
      SELECT max(y) FROM years o WHERE o.cd = now.cd AND o.y < now.y))),
periods AS (
  SELECT cd AS cd_municipio, label.n AS no_municipio, label.u AS no_uf, y AS valid_from,
    CAST((SELECT min(y) FROM starts s WHERE s.cd = starts.cd AND s.y > starts.y) - 1 AS INTEGER)
      AS valid_to
  FROM starts)
"""

LOCALITY_HISTORY_SQL = _PERIODS + "SELECT * FROM periods"

MUNICIPAL_BURDEN_SQL = _PERIODS + f""",
burden AS (
  SELECT nu_ano, MUNIC_RES AS cd, count(N_AIH) AS admissions, sum(morte) AS deaths,
    sum(valor * coalesce({diagnosis_case_sql("DIAG_PRINC", what="fraction")}, 0)) AS cost
  FROM rows WHERE nu_ano BETWEEN {SMOKING.first_year} AND {SMOKING.last_year}
    AND nu_idade >= {SMOKING.min_age} GROUP BY ALL),
people AS (
  SELECT CAST(D2C AS INTEGER) AS y, substr(D1C, 1, 6) AS cd, max(CAST(V AS BIGINT)) AS population
  FROM pop WHERE regexp_full_match(V, '[0-9]+') AND D1C IS NOT NULL
    AND CAST(D2C AS INTEGER) BETWEEN {SMOKING.first_year} AND {SMOKING.last_year} GROUP BY ALL),
met AS (
  SELECT coalesce(b.nu_ano, p.y) AS nu_ano, coalesce(b.cd, p.cd) AS cd_municipio, admissions,
    deaths, cost, population
  FROM burden b FULL JOIN people p ON b.nu_ano = p.y AND b.cd = p.cd)
SELECT m.nu_ano, m.cd_municipio,
  coalesce(h.no_municipio, CASE WHEN m.cd_municipio LIKE '530%' THEN 'Brasília' END) AS no_municipio,
  coalesce(h.no_uf, CASE WHEN m.cd_municipio LIKE '530%' THEN 'DF' END) AS no_uf,
  coalesce(admissions, 0) AS admissions, CAST(coalesce(deaths, 0) AS BIGINT) AS deaths,
  CAST(coalesce(cost, 0) AS DECIMAL(25,2)) AS cost, population
FROM met m LEFT JOIN periods h ON h.cd_municipio = m.cd_municipio
  AND m.nu_ano BETWEEN h.valid_from AND coalesce(h.valid_to, 9999)
"""
