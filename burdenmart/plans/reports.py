"""Measures and the report tables behind the study's dashboards.

Each report aggregates one fact at a time down to the attributes it shows and only then
combines facts, so the admission fact and the population fact never multiply each other.
Population is read only through person-years: the yearly value repeats on every month
of the fact, so it is taken once per (locality member, year) with ``max`` and then summed.
Ratios use ``try_divide``: an empty or zero denominator gives NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenmart.operators.keys import broadcast_if_bounded
from burdenmart.plans.star import STAR_SQL_CTES, Star, _sql_list, diagnosis_case_sql
from burdenmart.study import REGIONAL, Study

PER_100K = 100_000


# ---------------------------------------------------------------- measures

def total_admissions() -> Column:
    return F.sum("qt_internacoes").cast("long").alias("admissions")


def total_deaths() -> Column:
    return F.sum("qt_mortes").cast("long").alias("deaths")


def total_days() -> Column:
    return F.sum("qt_dias_permanencia").cast("long").alias("days")


def total_cost() -> Column:
    return F.sum("vl_total").cast("decimal(25,2)").alias("cost")


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """scale x num / den as double; NULL when a part is NULL or den is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double") * F.lit(scale), d.cast("double"))


def previous_year_value(value: str, partition: list[str] | None = None,
                        year: str = "nu_ano") -> Column:
    """The value of year ``year - 1`` in the same partition; NULL if that year has no row."""
    w = Window.orderBy(year).rangeBetween(-1, -1)
    if partition:
        w = Window.partitionBy(*partition).orderBy(year).rangeBetween(-1, -1)
    return F.max(value).over(w)


# ---------------------------------------------------------------- star helpers

def admissions_with(star: Star, *dims: str) -> DataFrame:
    """The admission fact joined to the named dimensions (by surrogate key)."""
    fact = star.admissions
    keys = {"calendar": ("Id_calendario", "sk_calendario"),
            "patient": ("Id_paciente", "sk_paciente"),
            "locality": ("Id_localidade", "sk_localidade"),
            "diagnosis": ("Id_diagnostico", "sk_diagnostico"),
            "facility": ("Id_estabelecimento", "sk_estabelecimento")}
    for d in dims:
        fk, sk = keys[d]
        dim = getattr(star, d)
        if d in ("locality", "facility"):
            dim = dim.withColumnRenamed("no_uf", f"no_uf_{d}")
        dim = broadcast_if_bounded(dim, star.sizes.get(d))
        fact = fact.join(dim, fact[fk] == dim[sk]).drop(sk)
    return fact


def member_years(star: Star) -> DataFrame:
    """Person-years per (locality member, year): the largest monthly value of the year."""
    pop = star.population_fact.join(
        broadcast_if_bounded(star.calendar.select("sk_calendario", "nu_ano"),
                             star.sizes.get("calendar")),
        F.col("Id_calendario") == F.col("sk_calendario"))
    return (pop.groupBy("Id_localidade", "nu_ano")
            .agg(F.max("nu_populacao_estimada").alias("person_years")))


def person_years_by(star: Star, by: list[str], years: Iterable[int] | None = None,
                    states: Iterable[str] | None = None) -> DataFrame:
    """Person-years summed over locality members, grouped by locality columns and/or year."""
    my = member_years(star)
    if years is not None:
        my = my.filter(F.col("nu_ano").isin(list(years)))
    loc = star.locality
    if states is not None:
        loc = loc.filter(F.col("no_uf").isin(list(states)))
    loc = broadcast_if_bounded(loc, star.sizes.get("locality"))
    joined = my.join(loc, F.col("Id_localidade") == F.col("sk_localidade"))
    return joined.groupBy(*by).agg(F.sum("person_years").cast("long").alias("person_years"))


def null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL matches NULL; key columns coalesced."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "full")
    out = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns
                                                         if c not in keys]
    return joined.select(*out, *rest)


# ---------------------------------------------------------------- reports

def burden_by_state_and_group(star: Star) -> DataFrame:
    """Admissions, deaths and attributable cost by residence state and disease group."""
    rows = (star.admissions
            .join(star.locality, F.col("Id_localidade") == F.col("sk_localidade"))
            .join(star.diagnosis, F.col("Id_diagnostico") == F.col("sk_diagnostico")))
    return rows.groupBy("no_uf", "desc_doenca").agg(
        F.sum("qt_internacoes").alias("admissions"), F.sum("qt_mortes").alias("deaths"),
        F.sum("vl_total").cast("decimal(25,2)").alias("cost"))


def report_overview(star: Star) -> DataFrame:
    """Admissions, deaths and attributable cost by disease group, plus a total row."""
    fact = admissions_with(star, "diagnosis")
    return (fact.rollup("desc_doenca")
            .agg(F.grouping("desc_doenca").cast("boolean").alias("is_total"),
                 total_admissions(), total_deaths(), total_cost())
            .select("desc_doenca", "is_total", "admissions", "deaths", "cost"))


def report_severity(star: Star) -> DataFrame:
    """Lethality (deaths per 100 admissions) and mean length of stay by disease group."""
    agg = (admissions_with(star, "diagnosis").groupBy("desc_doenca")
           .agg(total_admissions(), total_deaths(), total_days()))
    return agg.select("desc_doenca", "admissions", "deaths", "days",
                      ratio("deaths", "admissions", 100.0).alias("lethality"),
                      ratio("days", "admissions").alias("mean_stay"))


DEMOGRAPHIC_DIMENSIONS = (("sexo", "desc_sexo"), ("faixa_etaria", "desc_faixa_etaria"),
                          ("raca", "desc_raca"))


def report_demographics(star: Star) -> DataFrame:
    """Admissions, deaths and cost by sex, by age band and by race, as one grouping-sets pass."""
    fact = admissions_with(star, "patient")
    cols = [c for _, c in DEMOGRAPHIC_DIMENSIONS]
    agg = fact.groupingSets([[c] for c in cols], *cols).agg(
        F.grouping_id().alias("_gid"), total_admissions(), total_deaths(), total_cost())
    n = len(cols)
    dim_expr, val_expr = None, None
    for i, (label, c) in enumerate(DEMOGRAPHIC_DIMENSIONS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        dim_expr = F.when(cond, label) if dim_expr is None else dim_expr.when(cond, label)
        val_expr = F.when(cond, F.col(c)) if val_expr is None else val_expr.when(cond, F.col(c))
    return agg.select(dim_expr.alias("dimension"), val_expr.alias("value"),
                      "admissions", "deaths", "cost")


def report_geography(star: Star) -> DataFrame:
    """Admission and mortality rates per 100,000 person-years by state and municipality,
    ranked within each state. Members with equal labels merge."""
    keys = ["no_uf", "no_municipio"]
    adm = (admissions_with(star, "locality").withColumnRenamed("no_uf_locality", "no_uf")
           .groupBy(*keys).agg(total_admissions(), total_deaths()))
    pop = person_years_by(star, keys)
    both = null_safe_full_join(adm, pop, keys)
    rated = both.select(*keys, "admissions", "deaths", "person_years",
                        ratio("admissions", "person_years", PER_100K).alias("admission_rate"),
                        ratio("deaths", "person_years", PER_100K).alias("mortality_rate"))
    w = Window.partitionBy("no_uf").orderBy(F.col("admission_rate").desc_nulls_last())
    return rated.withColumn("rank_in_state", F.rank().over(w).cast("int"))


def report_per_capita(star: Star) -> DataFrame:
    """Attributable cost per person-year by residence state and year."""
    keys = ["no_uf", "nu_ano"]
    adm = (admissions_with(star, "locality", "calendar")
           .withColumnRenamed("no_uf_locality", "no_uf")
           .groupBy(*keys).agg(total_cost()))
    pop = person_years_by(star, keys)
    both = null_safe_full_join(adm, pop, keys)
    return both.select(*keys, "cost", "person_years",
                       ratio("cost", "person_years").alias("cost_per_capita"))


def yearly_totals(star: Star) -> DataFrame:
    """Admissions, deaths and cost per year of the admission fact."""
    return (admissions_with(star, "calendar").groupBy("nu_ano")
            .agg(total_admissions(), total_deaths(), total_cost()))


def report_trend(star: Star) -> DataFrame:
    """Yearly admissions, deaths, cost and admission rate, with the change from year - 1."""
    years = yearly_totals(star)
    pop = person_years_by(star, ["nu_ano"])
    t = (years.join(pop, ["nu_ano"], "left")
         .withColumn("admission_rate",
                     ratio("admissions", "person_years", PER_100K)))
    out = t
    for c in ("admissions", "deaths", "cost", "admission_rate"):
        out = out.withColumn(f"{c}_change", F.col(c) - previous_year_value(c))
    return out.select("nu_ano", "admissions", "deaths", "cost", "person_years",
                      "admission_rate", "admissions_change", "deaths_change",
                      F.col("cost_change").cast("decimal(26,2)").alias("cost_change"),
                      "admission_rate_change")


def slice_star(star: Star, years: Iterable[int] = (), states: Iterable[str] = (),
               groups: Iterable[str] = (), sexes: Iterable[str] = (),
               hospital_state: bool = False) -> DataFrame:
    """The headline measures under dashboard filters (an empty set means all).

    Year and state filter both facts; disease group and sex filter only admissions. The
    state is the residence's unless ``hospital_state``. Filters apply to the dimensions,
    which are then broadcast, so the fact scans see only semi-join filters.
    """
    years, states, groups, sexes = list(years), list(states), list(groups), list(sexes)
    fact = star.admissions

    def semi(fact, dim_name, fk, sk, cond):
        if cond is None:
            return fact
        keep = getattr(star, dim_name).filter(cond).select(F.col(sk).alias(fk))
        return fact.join(broadcast_if_bounded(keep, star.sizes.get(dim_name)), [fk],
                         "left_semi")

    fact = semi(fact, "calendar", "Id_calendario", "sk_calendario",
                F.col("nu_ano").isin(years) if years else None)
    fact = semi(fact, "diagnosis", "Id_diagnostico", "sk_diagnostico",
                F.col("desc_doenca").isin(groups) if groups else None)
    fact = semi(fact, "patient", "Id_paciente", "sk_paciente",
                F.col("desc_sexo").isin(sexes) if sexes else None)
    if hospital_state:
        fact = semi(fact, "facility", "Id_estabelecimento", "sk_estabelecimento",
                    F.col("no_uf").isin(states) if states else None)
    else:
        fact = semi(fact, "locality", "Id_localidade", "sk_localidade",
                    F.col("no_uf").isin(states) if states else None)
    adm = fact.agg(total_admissions(), total_deaths(), total_cost())
    pop = person_years_by(star, [], years or None, states or None)
    # Two one-row aggregates side by side: stack them and take each column's only value.
    one = adm.unionByName(pop, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("admissions", "deaths", "cost", "person_years")])
    return one.select(
        "admissions", "deaths", "cost", "person_years",
        ratio("admissions", "person_years", PER_100K).alias("admission_rate"))


def person_years(star: Star) -> DataFrame:
    """Person-years per residence state and year, each member counted once per year."""
    return person_years_by(star, ["no_uf", "nu_ano"])


def rates_by_state_year(star: Star) -> DataFrame:
    """All headline measures side by side per residence state and year."""
    keys = ["no_uf", "nu_ano"]
    adm = (admissions_with(star, "locality", "calendar")
           .withColumnRenamed("no_uf_locality", "no_uf")
           .groupBy(*keys).agg(total_admissions(), total_deaths(), total_days(), total_cost()))
    both = null_safe_full_join(adm, person_years_by(star, keys), keys)
    return both.select(
        *keys, "admissions", "deaths", "days", "cost", "person_years",
        ratio("admissions", "person_years", PER_100K).alias("admission_rate"),
        ratio("deaths", "person_years", PER_100K).alias("mortality_rate"),
        ratio("deaths", "admissions", 100.0).alias("lethality"),
        ratio("days", "admissions").alias("mean_stay"),
        ratio("cost", "person_years").alias("cost_per_capita"))


def yearly_change_by_group(star: Star) -> DataFrame:
    """Year-over-year change of admissions and attributable cost per disease group."""
    t = (admissions_with(star, "calendar", "diagnosis").groupBy("desc_doenca", "nu_ano")
         .agg(total_admissions(), total_cost()))
    prev_adm = previous_year_value("admissions", ["desc_doenca"])
    prev_cost = previous_year_value("cost", ["desc_doenca"])
    return t.select(
        "desc_doenca", "nu_ano", "admissions", "cost",
        (F.col("admissions") - prev_adm).alias("admissions_change"),
        ratio(F.col("admissions") - prev_adm, prev_adm, 100.0).alias("admissions_pct_change"),
        (F.col("cost") - prev_cost).cast("decimal(26,2)").alias("cost_change"))


def rolling_12_month_admissions(star: Star) -> DataFrame:
    """Admissions per residence state and month, with the sum over the trailing 12 months
    (months without rows count 0; gaps are not skipped over)."""
    monthly = (admissions_with(star, "locality", "calendar")
               .withColumnRenamed("no_uf_locality", "no_uf")
               .filter(F.col("nu_mes").between(1, 12))
               .groupBy("no_uf", "nu_ano", "nu_mes").agg(total_admissions()))
    idx = F.col("nu_ano") * 12 + F.col("nu_mes") - 1
    w = Window.partitionBy("no_uf").orderBy("_m").rangeBetween(-11, 0)
    return (monthly.withColumn("_m", idx)
            .withColumn("rolling_12", F.sum("admissions").over(w).cast("long"))
            .select("no_uf", "nu_ano", "nu_mes", "admissions", "rolling_12"))


def seasonality_by_group(star: Star) -> DataFrame:
    """Each disease group's admissions by month of year as a share of its total."""
    t = (admissions_with(star, "calendar", "diagnosis").groupBy("desc_doenca", "nu_mes")
         .agg(total_admissions()))
    total = F.sum("admissions").over(Window.partitionBy("desc_doenca"))
    return t.select("desc_doenca", "nu_mes", "admissions",
                    ratio("admissions", total).alias("share"))


def state_year_group_cube(star: Star) -> DataFrame:
    """All subtotals over residence state, year and disease group, with rolled-up flags."""
    fact = (admissions_with(star, "locality", "calendar", "diagnosis")
            .withColumnRenamed("no_uf_locality", "no_uf"))
    return (fact.cube("no_uf", "nu_ano", "desc_doenca")
            .agg(F.grouping("no_uf").cast("boolean").alias("g_uf"),
                 F.grouping("nu_ano").cast("boolean").alias("g_ano"),
                 F.grouping("desc_doenca").cast("boolean").alias("g_doenca"),
                 total_admissions(), total_deaths(), total_cost()))


def top_facilities_by_cost(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` facility members with the highest attributable cost in each state;
    ties at the boundary all stay."""
    t = (admissions_with(star, "facility").withColumnRenamed("no_uf_facility", "no_uf")
         .groupBy("Id_estabelecimento", "cd_cnes", "no_uf")
         .agg(total_cost(), total_admissions())
         .filter(F.col("cost").isNotNull()))
    w = Window.partitionBy("no_uf").orderBy(F.col("cost").desc())
    return (t.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("no_uf", "cd_cnes", "cost", "admissions", "rank"))


def denormalized_admissions(star: Star) -> DataFrame:
    """The admission fact with every dimension attribute instead of surrogate keys."""
    fact = admissions_with(star, "calendar", "patient", "locality", "diagnosis", "facility")
    return fact.select(
        "nu_ano", "nu_mes", "no_mes", "nu_trimestre",
        "nu_idade", "desc_sexo", "desc_raca", "desc_faixa_etaria",
        "cd_municipio", "no_municipio",
        F.col("no_uf_locality").alias("no_uf_residencia"),
        "cd_cid", "desc_doenca", "nu_fap",
        "cd_cnes", F.col("no_uf_facility").alias("no_uf_estabelecimento"),
        "qt_internacoes", "qt_mortes", "qt_dias_permanencia", "vl_total")


def write_denormalized(df: DataFrame, path: str, open_years: int = 32) -> None:
    """Write the flat export partitioned by year.

    Each task keeps one file per year open, up to ``open_years``, so the wide rows are neither
    shuffled nor sorted before they are written; only a task with more years sorts the rest.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(open_years))
    try:
        df.write.mode("overwrite").partitionBy("nu_ano").parquet(path)
    finally:
        conf.set(name, before)


# ---------------------------------------------------------------- reference SQL
# Each constant states one report in SQL over the raw tables (after the star's CTEs).

_SUMS = ("CAST(sum(qt_internacoes) AS BIGINT) AS admissions, "
         "CAST(sum(qt_mortes) AS BIGINT) AS deaths, "
         "CAST(sum(vl_total) AS DECIMAL(25,2)) AS cost")

REPORT_OVERVIEW_SQL = STAR_SQL_CTES + f"""
SELECT desc_doenca, false AS is_total, {_SUMS} FROM fact GROUP BY desc_doenca
UNION ALL
SELECT NULL, true, {_SUMS} FROM fact
"""

REPORT_SEVERITY_SQL = STAR_SQL_CTES + """
SELECT desc_doenca, admissions, deaths, days,
  100.0 * deaths / nullif(admissions, 0) AS lethality,
  CAST(days AS DOUBLE) / nullif(admissions, 0) AS mean_stay
FROM (SELECT desc_doenca, CAST(sum(qt_internacoes) AS BIGINT) AS admissions,
        CAST(sum(qt_mortes) AS BIGINT) AS deaths,
        CAST(sum(qt_dias_permanencia) AS BIGINT) AS days
      FROM fact GROUP BY desc_doenca) t
"""

REPORT_DEMOGRAPHICS_SQL = STAR_SQL_CTES + f"""
SELECT 'sexo' AS dimension, desc_sexo AS value, {_SUMS} FROM fact GROUP BY desc_sexo
UNION ALL
SELECT 'faixa_etaria', desc_faixa_etaria, {_SUMS} FROM fact GROUP BY desc_faixa_etaria
UNION ALL
SELECT 'raca', desc_raca, {_SUMS} FROM fact GROUP BY desc_raca
"""

REPORT_GEOGRAPHY_SQL = STAR_SQL_CTES + """,
a AS (SELECT no_uf_res AS no_uf, no_municipio, CAST(sum(qt_internacoes) AS BIGINT) AS admissions,
        CAST(sum(qt_mortes) AS BIGINT) AS deaths FROM fact GROUP BY ALL),
p AS (SELECT no_uf, no_municipio, CAST(sum(person_years) AS BIGINT) AS person_years
      FROM member_years GROUP BY ALL),
j AS (SELECT coalesce(a.no_uf, p.no_uf) AS no_uf,
        coalesce(a.no_municipio, p.no_municipio) AS no_municipio,
        admissions, deaths, person_years,
        100000.0 * admissions / nullif(person_years, 0) AS admission_rate,
        100000.0 * deaths / nullif(person_years, 0) AS mortality_rate
      FROM a FULL JOIN p ON a.no_uf IS NOT DISTINCT FROM p.no_uf
                        AND a.no_municipio IS NOT DISTINCT FROM p.no_municipio)
SELECT *, CAST(rank() OVER (PARTITION BY no_uf ORDER BY admission_rate DESC NULLS LAST)
               AS INTEGER) AS rank_in_state
FROM j
"""

REPORT_PER_CAPITA_SQL = STAR_SQL_CTES + """,
a AS (SELECT no_uf_res AS no_uf, nu_ano, CAST(sum(vl_total) AS DECIMAL(25,2)) AS cost
      FROM fact GROUP BY ALL),
p AS (SELECT no_uf, nu_ano, CAST(sum(person_years) AS BIGINT) AS person_years
      FROM member_years GROUP BY ALL)
SELECT coalesce(a.no_uf, p.no_uf) AS no_uf, coalesce(a.nu_ano, p.nu_ano) AS nu_ano, cost,
  person_years, CAST(cost AS DOUBLE) / nullif(person_years, 0) AS cost_per_capita
FROM a FULL JOIN p ON a.no_uf IS NOT DISTINCT FROM p.no_uf AND a.nu_ano = p.nu_ano
"""

REPORT_TREND_SQL = STAR_SQL_CTES + f""",
y AS (SELECT nu_ano, {_SUMS} FROM fact GROUP BY nu_ano),
p AS (SELECT nu_ano, CAST(sum(person_years) AS BIGINT) AS person_years
      FROM member_years GROUP BY nu_ano),
t AS (SELECT y.*, p.person_years,
        100000.0 * y.admissions / nullif(p.person_years, 0) AS admission_rate
      FROM y LEFT JOIN p USING (nu_ano))
SELECT t.nu_ano, t.admissions, t.deaths, t.cost, t.person_years, t.admission_rate,
  t.admissions - o.admissions AS admissions_change, t.deaths - o.deaths AS deaths_change,
  CAST(t.cost - o.cost AS DECIMAL(26,2)) AS cost_change,
  t.admission_rate - o.admission_rate AS admission_rate_change
FROM t LEFT JOIN t o ON o.nu_ano = t.nu_ano - 1
"""

SLICE_STAR_SQL = STAR_SQL_CTES + f""",
a AS (SELECT {_SUMS} FROM fact
      WHERE nu_ano BETWEEN 2015 AND 2017 AND no_uf_res IN ('SP', 'MG')
        AND desc_sexo = 'Feminino'),
p AS (SELECT CAST(sum(person_years) AS BIGINT) AS person_years FROM member_years
      WHERE nu_ano BETWEEN 2015 AND 2017 AND no_uf IN ('SP', 'MG'))
SELECT a.*, p.person_years,
  100000.0 * a.admissions / nullif(p.person_years, 0) AS admission_rate
FROM a, p
"""

PERSON_YEARS_SQL = STAR_SQL_CTES + """
SELECT no_uf, nu_ano, CAST(sum(person_years) AS BIGINT) AS person_years
FROM member_years GROUP BY ALL
"""

RATES_BY_STATE_YEAR_SQL = STAR_SQL_CTES + f""",
a AS (SELECT no_uf_res AS no_uf, nu_ano, CAST(sum(qt_internacoes) AS BIGINT) AS admissions,
        CAST(sum(qt_mortes) AS BIGINT) AS deaths,
        CAST(sum(qt_dias_permanencia) AS BIGINT) AS days,
        CAST(sum(vl_total) AS DECIMAL(25,2)) AS cost FROM fact GROUP BY ALL),
p AS (SELECT no_uf, nu_ano, CAST(sum(person_years) AS BIGINT) AS person_years
      FROM member_years GROUP BY ALL)
SELECT coalesce(a.no_uf, p.no_uf) AS no_uf, coalesce(a.nu_ano, p.nu_ano) AS nu_ano,
  admissions, deaths, days, cost, person_years,
  100000.0 * admissions / nullif(person_years, 0) AS admission_rate,
  100000.0 * deaths / nullif(person_years, 0) AS mortality_rate,
  100.0 * deaths / nullif(admissions, 0) AS lethality,
  CAST(days AS DOUBLE) / nullif(admissions, 0) AS mean_stay,
  CAST(cost AS DOUBLE) / nullif(person_years, 0) AS cost_per_capita
FROM a FULL JOIN p ON a.no_uf IS NOT DISTINCT FROM p.no_uf AND a.nu_ano = p.nu_ano
"""

YEARLY_CHANGE_BY_GROUP_SQL = STAR_SQL_CTES + """,
t AS (SELECT desc_doenca, nu_ano, CAST(sum(qt_internacoes) AS BIGINT) AS admissions,
        CAST(sum(vl_total) AS DECIMAL(25,2)) AS cost FROM fact GROUP BY ALL)
SELECT t.desc_doenca, t.nu_ano, t.admissions, t.cost,
  t.admissions - o.admissions AS admissions_change,
  100.0 * (t.admissions - o.admissions) / nullif(o.admissions, 0) AS admissions_pct_change,
  CAST(t.cost - o.cost AS DECIMAL(26,2)) AS cost_change
FROM t LEFT JOIN t o ON o.desc_doenca = t.desc_doenca AND o.nu_ano = t.nu_ano - 1
"""

ROLLING_12_MONTH_ADMISSIONS_SQL = STAR_SQL_CTES + """,
m AS (SELECT no_uf_res AS no_uf, nu_ano, nu_mes, CAST(sum(qt_internacoes) AS BIGINT) AS admissions
      FROM fact WHERE nu_mes BETWEEN 1 AND 12 GROUP BY ALL)
SELECT no_uf, nu_ano, nu_mes, admissions,
  CAST(sum(admissions) OVER (PARTITION BY no_uf ORDER BY nu_ano * 12 + nu_mes - 1
       RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_12
FROM m
"""

SEASONALITY_BY_GROUP_SQL = STAR_SQL_CTES + """,
t AS (SELECT desc_doenca, nu_mes, CAST(sum(qt_internacoes) AS BIGINT) AS admissions
      FROM fact GROUP BY ALL)
SELECT desc_doenca, nu_mes, admissions,
  CAST(admissions AS DOUBLE) / nullif(sum(admissions) OVER (PARTITION BY desc_doenca), 0)
    AS share
FROM t
"""

STATE_YEAR_GROUP_CUBE_SQL = STAR_SQL_CTES + f"""
SELECT no_uf_res AS no_uf, nu_ano, desc_doenca,
  grouping(no_uf_res) = 1 AS g_uf, grouping(nu_ano) = 1 AS g_ano,
  grouping(desc_doenca) = 1 AS g_doenca, {_SUMS}
FROM fact GROUP BY CUBE (no_uf_res, nu_ano, desc_doenca)
"""

TOP_FACILITIES_BY_COST_SQL = STAR_SQL_CTES + """,
t AS (SELECT no_uf_fac AS no_uf, cd_cnes, CAST(sum(vl_total) AS DECIMAL(25,2)) AS cost,
        CAST(sum(qt_internacoes) AS BIGINT) AS admissions FROM fact GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY no_uf ORDER BY cost DESC) AS INTEGER) AS rank
      FROM t WHERE cost IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

DENORMALIZED_ADMISSIONS_SQL = STAR_SQL_CTES + """,
c AS (SELECT nu_ano, nu_mes,
        CASE nu_mes WHEN 1 THEN 'Janeiro' WHEN 2 THEN 'Fevereiro' WHEN 3 THEN 'Março'
          WHEN 4 THEN 'Abril' WHEN 5 THEN 'Maio' WHEN 6 THEN 'Junho' WHEN 7 THEN 'Julho'
          WHEN 8 THEN 'Agosto' WHEN 9 THEN 'Setembro' WHEN 10 THEN 'Outubro'
          WHEN 11 THEN 'Novembro' WHEN 12 THEN 'Dezembro' ELSE 'Desconhecido' END AS no_mes,
        CASE WHEN nu_mes BETWEEN 1 AND 12 THEN (nu_mes - 1) // 3 + 1 ELSE 0 END AS nu_trimestre
      FROM cal)
SELECT f.nu_ano, f.nu_mes, c.no_mes, CAST(c.nu_trimestre AS INTEGER) AS nu_trimestre,
  nu_idade, desc_sexo, desc_raca, desc_faixa_etaria, cd_municipio, no_municipio,
  no_uf_res AS no_uf_residencia, cd_cid, desc_doenca, nu_fap, cd_cnes,
  no_uf_fac AS no_uf_estabelecimento, qt_internacoes, qt_mortes, qt_dias_permanencia, vl_total
FROM fact f JOIN c ON f.nu_ano = c.nu_ano AND f.nu_mes = c.nu_mes
"""


def regional_burden_sql(study: Study) -> str:
    """Reference SQL of :func:`burden_by_state_and_group` for a study that counts admissions once."""
    prefixes = " OR ".join(f"starts_with({c}, '{p}')" for c in ("DIAG_PRINC", "DIAG_SECUN")
                           for p in study.prefixes)
    return STAR_SQL_CTES + f""",
chosen_rows AS (
  SELECT *, CAST(nullif(trim(ANO_CMPT), '') AS INTEGER) AS y, CAST(nullif(trim(IDADE), '') AS INTEGER) AS age,
    {diagnosis_case_sql("DIAG_PRINC", study)} AS desc_doenca,
    CAST(nullif(trim(VAL_TOT), '') AS DECIMAL(15,2))
      * {diagnosis_case_sql("DIAG_PRINC", study, "fraction")} AS cost
  FROM landed_latest WHERE ({prefixes}) AND state IN ({_sql_list(study.states)})
    AND batch_year BETWEEN {min(study.batch_years)} AND {max(study.batch_years)}),
newest AS (
  SELECT substr(D1C, 1, 6) AS cd, arg_min(trim(split_part(D1N, ' - ', 2)),
    [CAST(10000 - CAST(D2C AS INTEGER) AS VARCHAR), trim(split_part(D1N, ' - ', 1)),
     trim(split_part(D1N, ' - ', 2))]) AS uf
  FROM pop WHERE D1C IS NOT NULL AND D1N IS NOT NULL AND D2C IS NOT NULL GROUP BY ALL),
facts AS (
  SELECT y, trim(MES_CMPT) AS m, age, CASE WHEN SEXO IN ('1', '3') THEN SEXO END AS sex,
    CASE WHEN RACA_COR IN ('01', '02', '03', '04', '05') THEN RACA_COR END AS race, MUNIC_RES,
    DIAG_PRINC, CNES, desc_doenca, count(N_AIH) AS admissions,
    sum(CAST(nullif(trim(MORTE), '') AS INTEGER)) AS deaths, CAST(sum(cost) AS DECIMAL(15,2)) AS cost
  FROM chosen_rows WHERE y BETWEEN {study.first_year} AND {study.last_year} AND age >= {study.min_age}
    AND MUNIC_RES IS NOT NULL AND DIAG_PRINC IS NOT NULL AND CNES IS NOT NULL
    AND nullif(trim(MES_CMPT), '') IS NOT NULL GROUP BY ALL)
SELECT CASE WHEN MUNIC_RES LIKE '530%' THEN 'DF' ELSE uf END AS no_uf, desc_doenca,
  CAST(sum(admissions) AS BIGINT) AS admissions, CAST(sum(deaths) AS BIGINT) AS deaths,
  CAST(sum(cost) AS DECIMAL(25,2)) AS cost
FROM facts LEFT JOIN newest ON MUNIC_RES = cd GROUP BY ALL
"""


REGIONAL_BURDEN_SQL = regional_burden_sql(REGIONAL)
