"""Checks of a built star: fact keys resolve, and staging reconciles with the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart.operators.keys import broadcast_if_bounded
from burdenmart.plans.star import STAR_SQL_CTES, Star, admission_measures
from burdenmart.study import SMOKING, Study

#: Key columns of each fact with the dimension they point to and its own key.
FACT_KEYS = {
    "f_internacao": {"Id_calendario": ("calendar", "sk_calendario"),
                     "Id_paciente": ("patient", "sk_paciente"),
                     "Id_localidade": ("locality", "sk_localidade"),
                     "Id_diagnostico": ("diagnosis", "sk_diagnostico"),
                     "Id_estabelecimento": ("facility", "sk_estabelecimento")},
    "f_populacao": {"Id_calendario": ("calendar", "sk_calendario"),
                    "Id_localidade": ("locality", "sk_localidade")},
}


def fact_key_integrity(star: Star) -> DataFrame:
    """Per (fact, key column): rows, NULL keys, keys with no dimension member, and
    dimension keys that occur more than once. Each fact is read once for all of its keys."""
    parts = []
    for table, fact in (("f_internacao", star.admissions), ("f_populacao", star.population_fact)):
        keys = FACT_KEYS[table]
        found, repeated, counts = fact.select(*keys), [], [F.count(F.lit(1)).alias("fact_rows")]
        for key, (name, own_key) in keys.items():
            members = getattr(star, name).groupBy(F.col(own_key).alias(key)).agg(
                F.count(F.lit(1)).alias(f"{key}_members"))
            found = found.join(broadcast_if_bounded(members, star.sizes.get(name)), key, "left")
            counts += [F.count_if(F.col(key).isNull()).alias(f"{key}_nulls"),
                       F.count_if(F.col(key).isNotNull() & F.col(f"{key}_members").isNull())
                       .alias(f"{key}_unresolved")]
            repeated.append(members.agg(
                F.lit(key).alias("key_column"),
                F.count_if(F.col(f"{key}_members") > 1).alias("repeated_dimension_keys")))
        entries = ", ".join(f"'{key}', {key}_nulls, {key}_unresolved" for key in keys)
        stacked = found.agg(*counts).selectExpr(
            f"'{table}' AS fact_table", "fact_rows",
            f"stack({len(keys)}, {entries}) AS (key_column, null_keys, unresolved)")
        parts.append(stacked.join(reduce(DataFrame.unionByName, repeated), "key_column"))
    return reduce(DataFrame.unionByName, parts).select(
        "fact_table", "key_column", "fact_rows", "null_keys", "unresolved", "repeated_dimension_keys")


def reconcile_staging_to_fact(star: Star, study: Study = SMOKING) -> DataFrame:
    """Per year: eligible staged rows, rows lost in the fact joins, extra rows made by
    repeated dimension members, and the fact's admissions (= eligible - lost + multiplied).

    Each dimension is reduced to a member count per natural key and joined once, so the
    number of matches of a row is a product of counts, never an exploded join.
    """
    rows = (admission_measures(star.staged)
            .filter(F.col("N_AIH").isNotNull()
                    & (F.col("nu_idade") >= study.min_age)
                    & F.col("nu_ano").between(study.first_year, study.last_year)))

    def counts(dim_name, keys, renames):
        dim = getattr(star, dim_name)
        c = dim.groupBy(*[F.col(k).alias(renames.get(k, k)) for k in keys]).agg(
            F.count(F.lit(1)).alias(f"_n_{dim_name}"))
        return broadcast_if_bounded(c, star.sizes.get(dim_name))

    joins = (
        ("calendar", ["nu_ano", "nu_mes"], {}),
        ("patient", ["nu_idade", "desc_sexo", "desc_raca"], {}),
        ("locality", ["cd_municipio"], {"cd_municipio": "MUNIC_RES"}),
        ("diagnosis", ["cd_cid"], {"cd_cid": "DIAG_PRINC"}),
        ("facility", ["cd_cnes"], {"cd_cnes": "CNES"}),
    )
    matches = F.lit(1).cast("long")
    for name, keys, renames in joins:
        on = [renames.get(k, k) for k in keys]
        rows = rows.join(counts(name, keys, renames), on, "left")
        matches = matches * F.coalesce(F.col(f"_n_{name}"), F.lit(0))
    per_year = (rows.withColumn("_m", matches).groupBy("nu_ano").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if(F.col("_m") == 0).alias("lost"),
        F.sum(F.when(F.col("_m") > 0, F.col("_m") - 1).otherwise(0)).cast("long")
        .alias("multiplied")))
    cal = broadcast_if_bounded(star.calendar.select("sk_calendario", "nu_ano"),
                               star.sizes.get("calendar"))
    fact_years = (star.admissions.join(cal, F.col("Id_calendario") == F.col("sk_calendario"))
                  .groupBy("nu_ano").agg(F.sum("qt_internacoes").cast("long")
                                         .alias("fact_admissions")))
    return (per_year.join(fact_years, ["nu_ano"], "left")
            .withColumn("fact_admissions", F.coalesce("fact_admissions", F.lit(0)).cast("long"))
            .select("nu_ano", "eligible", "lost", "multiplied", "fact_admissions"))


# ---------------------------------------------------------------- reference SQL

FACT_KEY_INTEGRITY_SQL = STAR_SQL_CTES + " " + " UNION ALL ".join(
    f"SELECT '{table}' AS fact_table, '{key}' AS key_column, "
    f"(SELECT count(*) FROM {'fact' if table == 'f_internacao' else 'popfact'}) AS fact_rows, "
    "0::BIGINT AS null_keys, 0::BIGINT AS unresolved, 0::BIGINT AS repeated_dimension_keys"
    for table, keys in FACT_KEYS.items() for key in keys)

RECONCILE_STAGING_TO_FACT_SQL = STAR_SQL_CTES + """,
e AS (SELECT r.nu_ano,
        coalesce(c.n, 0) * coalesce(p.n, 0) * coalesce(l.n, 0) * coalesce(d.n, 0)
          * coalesce(f.n, 0) AS m
      FROM rows r
      LEFT JOIN (SELECT nu_ano, nu_mes, count(*) AS n FROM cal GROUP BY ALL) c
        ON r.nu_ano = c.nu_ano AND r.nu_mes = c.nu_mes
      LEFT JOIN (SELECT nu_idade, desc_sexo, desc_raca, count(*) AS n FROM pat GROUP BY ALL) p
        ON r.nu_idade = p.nu_idade AND r.desc_sexo = p.desc_sexo AND r.desc_raca = p.desc_raca
      LEFT JOIN (SELECT cd_municipio, count(*) AS n FROM loc GROUP BY ALL) l
        ON r.MUNIC_RES = l.cd_municipio
      LEFT JOIN (SELECT cd_cid, count(*) AS n FROM dia GROUP BY ALL) d ON r.DIAG_PRINC = d.cd_cid
      LEFT JOIN (SELECT cd_cnes, count(*) AS n FROM fac GROUP BY ALL) f ON r.CNES = f.cd_cnes
      WHERE r.N_AIH IS NOT NULL AND r.nu_ano BETWEEN 2011 AND 2021 AND r.nu_idade >= 35),
y AS (SELECT nu_ano, count(*) AS eligible, count(*) FILTER (WHERE m = 0) AS lost,
        CAST(coalesce(sum(m - 1) FILTER (WHERE m > 0), 0) AS BIGINT) AS multiplied
      FROM e GROUP BY nu_ano),
fy AS (SELECT nu_ano, CAST(sum(qt_internacoes) AS BIGINT) AS fact_admissions FROM fact
       GROUP BY nu_ano)
SELECT y.nu_ano, eligible, lost, multiplied, coalesce(fact_admissions, 0) AS fact_admissions
FROM y LEFT JOIN fy USING (nu_ano)
"""
