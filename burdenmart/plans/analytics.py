"""Analyses over staged admission rows: travel and flows, cost and stay distributions,
facility lethality, procedure mix, stays presented over several months, small-area rates,
approximate monitoring and audit samples.

Rows are reduced by map-side partial aggregation before every shuffle; distributions are
computed from (group, value) histograms rather than by sorting rows, so a group holding a
large share of the rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenmart.functions import (
    attributable_fraction,
    cast_blank_safe,
    classify_diagnosis,
    is_digits,
    truncate_code,
)
from burdenmart.operators.filters import eligible
from burdenmart.plans.staging import STAGED_COLUMNS, kept_by_diagnosis
from burdenmart.plans.star import STAR_SQL_CTES, diagnosis_case_sql
from burdenmart.sources.admissions import BATCH
from burdenmart.study import SMOKING, Study


def diagnosis_group(c: str = "DIAG_PRINC", study: Study = SMOKING) -> Column:
    """Disease group of a principal code as the diagnosis dimension assigns it; NULL code,
    NULL group."""
    return F.when(F.col(c).isNotNull(), classify_diagnosis(c, study.rules))


def eligible_rows(staged: DataFrame, study: Study = SMOKING) -> DataFrame:
    return eligible(staged, study.min_age, study.first_year, study.last_year)


# ---------------------------------------------------------------- flows

def travel_share_by_municipality(staged: DataFrame) -> DataFrame:
    """Per residence municipality: share of admissions treated elsewhere and the main
    destination (most rows, ties to the smallest code)."""
    pairs = (staged.filter(F.col("MUNIC_RES").isNotNull())
             .groupBy("MUNIC_RES", "MUNIC_MOV").agg(F.count(F.lit(1)).alias("_n")))
    away = ~F.coalesce(F.col("MUNIC_MOV") == F.col("MUNIC_RES"), F.lit(False))
    dest = F.when(F.col("MUNIC_MOV").isNotNull() & away,
                  F.struct((-F.col("_n")).alias("neg"), F.col("MUNIC_MOV").alias("code")))
    t = pairs.groupBy("MUNIC_RES").agg(
        F.sum("_n").cast("long").alias("admissions"),
        F.sum(F.when(away, F.col("_n")).otherwise(0)).cast("long").alias("treated_elsewhere"),
        F.min(dest).alias("_top"))
    return t.select("MUNIC_RES", "admissions", "treated_elsewhere",
                    (F.col("treated_elsewhere") / F.col("admissions")).alias("share_elsewhere"),
                    F.col("_top.code").alias("top_destination"))


def patient_flow_matrix(staged: DataFrame) -> DataFrame:
    """Admissions by hospital file state and residence state code, with the share of the
    hospital state's admissions."""
    t = (staged.filter(F.col("MUNIC_RES").isNotNull())
         .groupBy(F.col("state").alias("hospital_state"),
                  F.substring("MUNIC_RES", 1, 2).alias("residence_code"))
         .agg(F.count(F.lit(1)).alias("admissions")))
    total = F.sum("admissions").over(Window.partitionBy("hospital_state"))
    return t.withColumn("share", F.col("admissions") / total)


# ---------------------------------------------------------------- distributions

def icu_days_by_group(landed: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Intensive-care days by disease group and reporting year, from the kept rows of the
    latest file versions (intensive-care days are not staged)."""
    rows = kept_by_diagnosis(landed, study)
    uti = cast_blank_safe("UTI_MES_TO", "long")
    t = (rows.select(diagnosis_group("DIAG_PRINC", study).alias("desc_doenca"),
                     cast_blank_safe("ANO_CMPT", "int").alias("year"), uti.alias("_uti"))
         .filter(F.col("year").isNotNull())
         .groupBy("desc_doenca", "year")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.count("_uti").alias("rows_reported"),
              F.sum("_uti").cast("long").alias("icu_days"),
              F.count_if(F.col("_uti") > 0).alias("_positive")))
    return t.select("desc_doenca", "year", "rows", "rows_reported", "icu_days",
                    F.try_divide(F.col("_positive").cast("double"),
                                 F.col("rows_reported").cast("double")).alias("icu_share"))


def paid_rows(staged: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Eligible rows with a non-blank amount: (desc_doenca, year, paid, nu_fap)."""
    return (eligible_rows(staged, study)
            .select(diagnosis_group("DIAG_PRINC", study).alias("desc_doenca"),
                    cast_blank_safe("ANO_CMPT", "int").alias("year"),
                    cast_blank_safe("VAL_TOT", "decimal(15,2)").alias("paid"),
                    attributable_fraction("DIAG_PRINC", study.rules).alias("nu_fap"))
            .filter(F.col("paid").isNotNull()))


def exact_quantiles(df: DataFrame, group: str, value: str,
                    percents: tuple[int, ...] = (50, 90, 99),
                    bucket_width: int = 100) -> DataFrame:
    """Nearest-rank quantiles per group: the smallest value with at least q x n values at
    or below it (rank r = ceil(n x q), integer arithmetic), plus n and the mean.

    Two passes, neither of which orders a group's rows in one task:

    1. a histogram of (group, value // bucket_width) with counts and sums gives n, the mean
       and, for every quantile, the bucket holding rank r and the count before it;
    2. only the rows of those buckets are counted per distinct value, and a running count
       inside the bucket finds the value.

    Windows run over buckets and over the distinct values of one bucket, both bounded by
    the value range and the bucket width, however many rows a group holds.
    """
    bucket = F.floor(F.col(value) / F.lit(bucket_width))
    h1 = df.groupBy(group, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c"),
                                                  F.sum(value).alias("_s"))
    w_cum = (Window.partitionBy(group).orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (h1.withColumn("_cum", F.sum("_c").over(w_cum))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
           .withColumn("_p", F.explode(F.array(*[F.lit(p) for p in percents]))))
    rank = F.floor((F.col("_n") * F.col("_p") + 99) / 100)
    targets = (cum.filter((F.col("_cum") - F.col("_c") < rank) & (F.col("_cum") >= rank))
               .select(F.col(group).alias("_g"), "_b", "_p",
                       (F.col("_cum") - F.col("_c")).alias("_before"), rank.alias("_r")))
    rows = df.select(F.col(group).alias("_g"), F.col(value), bucket.alias("_b"))
    in_targets = rows.join(F.broadcast(targets),
                           rows._g.eqNullSafe(targets._g) & (rows._b == targets._b))
    h2 = in_targets.groupBy(rows._g, targets._p, targets._before, targets._r, value).agg(
        F.count(F.lit(1)).alias("_c2"))
    w2 = (Window.partitionBy("_g", "_p").orderBy(value)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (h2.withColumn("_at", F.col("_before") + F.sum("_c2").over(w2))
             .filter(F.col("_at") >= F.col("_r"))
             .groupBy("_g", "_p").agg(F.min(value).alias("_v")))
    wide = found.groupBy("_g").agg(*[F.max(F.when(F.col("_p") == p, F.col("_v")))
                                     .alias(f"p{p}") for p in percents])
    totals = h1.groupBy(group).agg(F.sum("_c").alias("n"),
                                   (F.sum("_s") / F.sum("_c")).cast("double").alias("_mean"))
    return (totals.join(wide, totals[group].eqNullSafe(wide._g))
            .select(group, "n", *[f"p{p}" for p in percents], "_mean"))


def cost_quantiles_by_group(staged: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Median, 90th and 99th percentile (nearest rank) and mean of the amount paid per
    eligible admission, by disease group."""
    q = exact_quantiles(paid_rows(staged, study), "desc_doenca", "paid")
    return q.select("desc_doenca", "n", "p50", "p90", "p99", F.col("_mean").alias("mean_paid"))


def approx_cost_quantiles(staged: DataFrame, study: Study = SMOKING,
                          accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles of the amount paid by disease group: each value's rank
    is within n / accuracy of the exact one (a mergeable quantile sketch per group)."""
    rows = paid_rows(staged, study)
    t = rows.groupBy("desc_doenca").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("paid", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return t.select("desc_doenca", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


STAY_BUCKETS = ((0, "0"), (1, "1"), (2, "2-3"), (4, "4-7"), (8, "8-14"), (15, "15-30"),
                (31, "31+"))


def stay_bucket(days: Column) -> Column:
    """Length-of-stay bucket; negative days fall in '0'."""
    expr = None
    for lo, label in reversed(STAY_BUCKETS[1:]):
        expr = F.when(days >= lo, label) if expr is None else expr.when(days >= lo, label)
    return expr.otherwise(STAY_BUCKETS[0][1])


def stay_length_histogram(staged: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Eligible admissions with a stay, by disease group and length-of-stay bucket."""
    days = cast_blank_safe("DIAS_PERM", "int")
    return (eligible_rows(staged, study).filter(days.isNotNull())
            .groupBy(diagnosis_group("DIAG_PRINC", study).alias("desc_doenca"),
                     stay_bucket(days).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def cost_per_stay_day(staged: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Amount paid per day of stay by reporting year and disease group, over eligible rows
    with both an amount and a stay; bed-day cost is what hospital budgets plan on."""
    rows = (eligible_rows(staged, study)
            .select(diagnosis_group("DIAG_PRINC", study).alias("desc_doenca"),
                    cast_blank_safe("ANO_CMPT", "int").alias("year"),
                    cast_blank_safe("DIAS_PERM", "long").alias("days"),
                    cast_blank_safe("VAL_TOT", "decimal(15,2)").alias("paid"))
            .filter(F.col("days").isNotNull() & F.col("paid").isNotNull()))
    t = rows.groupBy("year", "desc_doenca").agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("days").cast("long").alias("days"),
        F.sum("paid").cast("decimal(25,2)").alias("paid"))
    return t.withColumn("paid_per_day", F.try_divide(F.col("paid").cast("double"),
                                                     F.col("days").cast("double")))


def lethality_by_facility(staged: DataFrame, study: Study = SMOKING,
                          min_admissions: int = 50) -> DataFrame:
    """In-hospital lethality per facility with at least ``min_admissions`` eligible
    admissions, ranked (1 + facilities with a strictly higher lethality)."""
    t = (eligible_rows(staged, study).filter(F.col("CNES").isNotNull())
         .groupBy(F.col("CNES").alias("cd_cnes"))
         .agg(F.count("N_AIH").alias("admissions"),
              F.count_if(F.coalesce(F.trim("MORTE") == "1", F.lit(False))).alias("deaths"))
         .filter(F.col("admissions") >= min_admissions)
         .withColumn("lethality", F.col("deaths") * 100.0 / F.col("admissions")))
    return t.withColumn("rank", F.rank().over(Window.orderBy(F.col("lethality").desc()))
                        .cast("int"))


def attributable_vs_total_cost(staged: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Amount paid and its smoking-attributable part by reporting year and disease group;
    the attributable sum is exact and rounded once per output row."""
    t = (paid_rows(staged, study).groupBy("year", "desc_doenca")
         .agg(F.sum("paid").cast("decimal(25,2)").alias("paid"),
              F.sum(F.col("paid") * F.col("nu_fap")).cast("decimal(25,2)")
              .alias("attributable")))
    return t.withColumn("share", F.try_divide(F.col("attributable").cast("double"),
                                              F.col("paid").cast("double")))


def procedure_mix_by_group(landed: DataFrame, study: Study = SMOKING, k: int = 5) -> DataFrame:
    """The ``k`` most frequent procedures per disease group (ties to the smaller code)."""
    t = (kept_by_diagnosis(landed, study).filter(F.col("PROC_REA").isNotNull())
         .groupBy(diagnosis_group("DIAG_PRINC", study).alias("desc_doenca"), "PROC_REA")
         .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("desc_doenca").orderBy(F.col("rows").desc(), F.col("PROC_REA"))
    return (t.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("desc_doenca", "rank", "PROC_REA", "rows"))


def stay_continuations(staged: DataFrame) -> DataFrame:
    """Record numbers presented in two or more reporting months, linked into one stay.

    Those are found by three columns; only their rows, few among all, are then compared in full.
    """
    month = cast_blank_safe("ANO_CMPT", "int") * 12 + cast_blank_safe("MES_CMPT", "int") - 1
    known = staged.filter(F.col("N_AIH").isNotNull())
    several = (known.groupBy("N_AIH").agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
               .filter("_first < _last").select("N_AIH"))
    rows = (known.join(several, "N_AIH", "left_semi")
            .select(*[c for c in STAGED_COLUMNS if c not in BATCH]).distinct())
    t = (rows.select("N_AIH", month.alias("_m"),
                     cast_blank_safe("DIAS_PERM", "long").alias("_days"),
                     cast_blank_safe("VAL_TOT", "decimal(15,2)").alias("_paid"),
                     F.coalesce(F.trim("MORTE") == "1", F.lit(False)).alias("_died"))
         .filter(F.col("_m").isNotNull())
         .groupBy("N_AIH")
         .agg(F.count_distinct("_m").alias("months"), F.min("_m").alias("_first"),
              F.max("_m").alias("_last"), F.sum("_days").cast("long").alias("total_days"),
              F.sum("_paid").cast("decimal(25,2)").alias("total_paid"),
              F.max(F.col("_died").cast("int")).alias("died")))
    return t.select(
        "N_AIH", "months",
        F.floor(F.col("_first") / 12).cast("int").alias("first_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("first_month"),
        F.floor(F.col("_last") / 12).cast("int").alias("last_year"),
        (F.col("_last") % 12 + 1).cast("int").alias("last_month"),
        "total_days", "total_paid", "died")


# ---------------------------------------------------------------- small-area rates

def municipal_person_years(population: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per 6-character code: sum over the study years of the largest all-digit value."""
    usable = population.filter(F.coalesce(is_digits("V"), F.lit(False))
                               & F.col("D1C").isNotNull())
    per_year = (usable.withColumn("_y", F.col("D2C").try_cast("int"))
                .filter(F.col("_y").between(first_year, last_year))
                .groupBy(truncate_code("D1C").alias("cd_municipio"), "_y")
                .agg(F.max(F.col("V").cast("long")).alias("_v")))
    return per_year.groupBy("cd_municipio").agg(F.sum("_v").cast("long").alias("person_years"))


def smoothed_municipal_rates(staged: DataFrame, population: DataFrame,
                             study: Study = SMOKING, per: int = 100_000) -> DataFrame:
    """Admission rates per municipality shrunk toward the national rate by global
    empirical Bayes (method of moments). Only codes with person-years are rated."""
    counts = (eligible_rows(staged, study).filter(F.col("N_AIH").isNotNull())
              .groupBy(F.col("MUNIC_RES").alias("cd_municipio"))
              .agg(F.count(F.lit(1)).alias("admissions")))
    py = municipal_person_years(population, study.first_year, study.last_year).filter(
        F.col("person_years") > 0)
    t = (py.join(counts, ["cd_municipio"], "left")
         .withColumn("admissions", F.coalesce("admissions", F.lit(0)).cast("long"))
         .withColumn("_r", F.col("admissions") / F.col("person_years")))
    # One pass gives every moment: sum P (r - m)^2 = sum A^2 / P - 2 m sum A + m^2 sum P.
    totals = t.agg(F.sum("admissions").alias("a"), F.sum("person_years").alias("p"),
                   F.count(F.lit(1)).alias("n"),
                   F.sum(F.col("admissions").cast("double") ** 2 / F.col("person_years"))
                   .alias("a2p")).first()
    if not totals["p"]:
        return t.select("cd_municipio", "admissions", "person_years",
                        (F.col("_r") * per).alias("raw_rate"),
                        (F.col("_r") * per).alias("smoothed_rate"))
    m = totals["a"] / totals["p"]
    s2 = max(0.0, totals["a2p"] - 2 * m * totals["a"] + m * m * totals["p"]) / totals["p"]
    k = max(0.0, s2 - m * totals["n"] / totals["p"])
    if k == 0.0:
        smoothed = F.lit(m)
    else:
        weight = F.lit(k) / (F.lit(k) + F.lit(m) / F.col("person_years"))
        smoothed = F.lit(m) + weight * (F.col("_r") - F.lit(m))
    return t.select("cd_municipio", "admissions", "person_years",
                    (F.col("_r") * per).alias("raw_rate"),
                    (smoothed * per).alias("smoothed_rate"))


# ---------------------------------------------------------------- approximate monitoring

#: Registers of a distinct-count sketch, as a power of two: a standard error of about 0.8 %.
SKETCH_BITS = 14


def approx_distinct_records_per_batch(staged: DataFrame) -> DataFrame:
    """Staged rows per batch (exact) and distinct record numbers (HyperLogLog++)."""
    return staged.groupBy("state", "batch_year", "batch_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("N_AIH", SKETCH_BITS)).alias("approx_distinct_records"))


def approx_facility_catchment(staged: DataFrame) -> DataFrame:
    """Admissions per facility (exact) and distinct residence municipalities (HLL++)."""
    return (staged.filter(F.col("CNES").isNotNull()).groupBy(F.col("CNES").alias("cd_cnes"))
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("MUNIC_RES", SKETCH_BITS)).alias("approx_residences")))


def approx_heavy_facilities(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Facilities holding at least ``min_share`` of their state's staged admissions.

    Counts per (state, facility) come from a partially aggregated group-by, so they are
    exact at the cost of one small shuffle; the state totals are a window over them.
    """
    per = (staged.filter(F.col("CNES").isNotNull())
           .groupBy("state", F.col("CNES").alias("cd_cnes"))
           .agg(F.count(F.lit(1)).alias("approx_rows")))
    total = F.sum("approx_rows").over(Window.partitionBy("state"))
    return (per.withColumn("_total", total)
            .filter(F.col("approx_rows") >= F.col("_total") * F.lit(min_share))
            .select("state", "cd_cnes", "approx_rows"))


def audit_sample_by_batch(staged: DataFrame, fraction: float = 0.01, seed: int = 20240301
                          ) -> DataFrame:
    """A reproducible sample: each staged row chosen on its own with probability ``fraction``.

    ``staged`` are rows read from Parquet, filtered or not. The choice depends on the seed, the batch and
    the row's place in its file, so exact copies are chosen apart, and tasks may split files as they like.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), *BATCH, F.col("_metadata.file_name"),
                              F.col("_metadata.row_index")), F.lit(1_000_000))
    return staged.select(*STAGED_COLUMNS).filter(place < F.lit(int(fraction * 1_000_000)))


def write_audit_sample(sample: DataFrame, path: str) -> None:
    """Write the sample to an audit folder per batch, whose rows are gathered first: one file for most."""
    sample.hint("rebalance", *BATCH).write.mode("overwrite").partitionBy("state", "batch_year", "batch_month").parquet(path)



# ---------------------------------------------------------------- reference SQL
# Each constant states one analysis in SQL over the raw tables (after the star's CTEs).

def _i(c: str, t: str = "INTEGER") -> str:
    return f"CAST(nullif(trim({c}), '') AS {t})"


_GROUP = f"CASE WHEN DIAG_PRINC IS NOT NULL THEN {diagnosis_case_sql('DIAG_PRINC')} END"
_ELIGIBLE = f"{_i('ANO_CMPT')} BETWEEN 2011 AND 2021 AND {_i('IDADE')} >= 35"

TRAVEL_SHARE_BY_MUNICIPALITY_SQL = STAR_SQL_CTES + """,
p AS (SELECT MUNIC_RES, MUNIC_MOV, count(*) AS n FROM staged WHERE MUNIC_RES IS NOT NULL
      GROUP BY ALL),
top AS (SELECT MUNIC_RES, MUNIC_MOV AS top_destination FROM (
          SELECT *, row_number() OVER (PARTITION BY MUNIC_RES ORDER BY n DESC, MUNIC_MOV) AS r
          FROM p WHERE MUNIC_MOV IS NOT NULL AND MUNIC_MOV <> MUNIC_RES) x WHERE r = 1)
SELECT p.MUNIC_RES, CAST(sum(n) AS BIGINT) AS admissions,
  CAST(coalesce(sum(n) FILTER (WHERE MUNIC_MOV IS NULL OR MUNIC_MOV <> p.MUNIC_RES), 0)
    AS BIGINT) AS treated_elsewhere,
  coalesce(sum(n) FILTER (WHERE MUNIC_MOV IS NULL OR MUNIC_MOV <> p.MUNIC_RES), 0)
    / CAST(sum(n) AS DOUBLE) AS share_elsewhere,
  max(top.top_destination) AS top_destination
FROM p LEFT JOIN top USING (MUNIC_RES) GROUP BY p.MUNIC_RES
"""

PATIENT_FLOW_MATRIX_SQL = STAR_SQL_CTES + """
SELECT hospital_state, residence_code, admissions,
  CAST(admissions AS DOUBLE) / sum(admissions) OVER (PARTITION BY hospital_state) AS share
FROM (SELECT state AS hospital_state, substr(MUNIC_RES, 1, 2) AS residence_code,
        count(*) AS admissions FROM staged WHERE MUNIC_RES IS NOT NULL GROUP BY ALL) t
"""

ICU_DAYS_BY_GROUP_SQL = STAR_SQL_CTES + f"""
SELECT desc_doenca, year, count(*) AS rows, count(u) AS rows_reported,
  CAST(sum(u) AS BIGINT) AS icu_days,
  CAST(count(*) FILTER (WHERE u > 0) AS DOUBLE) / nullif(count(u), 0) AS icu_share
FROM (SELECT {_GROUP} AS desc_doenca, {_i('ANO_CMPT')} AS year,
        {_i('UTI_MES_TO', 'BIGINT')} AS u FROM staged) t
WHERE year IS NOT NULL GROUP BY ALL
"""

_PAID = STAR_SQL_CTES + f""",
paid AS (SELECT {_GROUP} AS desc_doenca, {_i('ANO_CMPT')} AS year,
           {_i('VAL_TOT', 'DECIMAL(15,2)')} AS v,
           {diagnosis_case_sql('DIAG_PRINC', what='fraction')} AS f
         FROM staged WHERE {_ELIGIBLE} AND nullif(trim(VAL_TOT), '') IS NOT NULL)"""

COST_QUANTILES_BY_GROUP_SQL = _PAID + """,
r AS (SELECT desc_doenca, v, row_number() OVER (PARTITION BY desc_doenca ORDER BY v) AS k,
        count(*) OVER (PARTITION BY desc_doenca) AS n FROM paid)
SELECT desc_doenca, max(n) AS n,
  min(v) FILTER (WHERE k * 100 >= n * 50) AS p50,
  min(v) FILTER (WHERE k * 100 >= n * 90) AS p90,
  min(v) FILTER (WHERE k * 100 >= n * 99) AS p99,
  CAST(avg(v) AS DOUBLE) AS mean_paid
FROM r GROUP BY desc_doenca
"""

STAY_LENGTH_HISTOGRAM_SQL = STAR_SQL_CTES + f"""
SELECT desc_doenca, bucket, count(*) AS rows FROM (
  SELECT {_GROUP} AS desc_doenca,
    CASE WHEN d >= 31 THEN '31+' WHEN d >= 15 THEN '15-30' WHEN d >= 8 THEN '8-14'
         WHEN d >= 4 THEN '4-7' WHEN d >= 2 THEN '2-3' WHEN d >= 1 THEN '1' ELSE '0' END
      AS bucket
  FROM (SELECT *, {_i('DIAS_PERM')} AS d FROM staged) s
  WHERE {_ELIGIBLE} AND d IS NOT NULL) t
GROUP BY ALL
"""

LETHALITY_BY_FACILITY_SQL = STAR_SQL_CTES + f""",
t AS (SELECT CNES AS cd_cnes, count(N_AIH) AS admissions,
        count(*) FILTER (WHERE trim(MORTE) = '1') AS deaths
      FROM staged WHERE {_ELIGIBLE} AND CNES IS NOT NULL GROUP BY CNES
      HAVING count(N_AIH) >= 50)
SELECT *, 100.0 * deaths / admissions AS lethality,
  CAST(rank() OVER (ORDER BY 100.0 * deaths / admissions DESC) AS INTEGER) AS rank
FROM t
"""

ATTRIBUTABLE_VS_TOTAL_COST_SQL = _PAID + """
SELECT year, desc_doenca, CAST(sum(v) AS DECIMAL(25,2)) AS paid,
  CAST(sum(v * f) AS DECIMAL(25,2)) AS attributable,
  CAST(CAST(sum(v * f) AS DECIMAL(25,2)) AS DOUBLE) / nullif(CAST(sum(v) AS DOUBLE), 0)
    AS share
FROM paid GROUP BY ALL
"""

PROCEDURE_MIX_BY_GROUP_SQL = STAR_SQL_CTES + f"""
SELECT desc_doenca, CAST(rank AS INTEGER) AS rank, PROC_REA, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY desc_doenca ORDER BY rows DESC, PROC_REA) AS rank
  FROM (SELECT {_GROUP} AS desc_doenca, PROC_REA, count(*) AS rows FROM staged
        WHERE PROC_REA IS NOT NULL GROUP BY ALL) t) r
WHERE rank <= 5
"""

STAY_CONTINUATIONS_SQL = STAR_SQL_CTES + f""",
d AS (SELECT DISTINCT N_AIH, UF_ZI, ANO_CMPT, MES_CMPT, MUNIC_RES, MUNIC_MOV, SEXO, NASC, IDADE,
        COD_IDADE, RACA_COR, DIAS_PERM, MORTE, DIAG_PRINC, DIAG_SECUN, VAL_TOT, CNES, DT_INTER
      FROM staged WHERE N_AIH IS NOT NULL),
m AS (SELECT N_AIH, {_i('ANO_CMPT')} * 12 + {_i('MES_CMPT')} - 1 AS mi,
        {_i('DIAS_PERM', 'BIGINT')} AS days, {_i('VAL_TOT', 'DECIMAL(15,2)')} AS paid,
        coalesce(trim(MORTE) = '1', false) AS died FROM d),
g AS (SELECT N_AIH, count(DISTINCT mi) AS months, min(mi) AS f, max(mi) AS l,
        CAST(sum(days) AS BIGINT) AS total_days,
        CAST(sum(paid) AS DECIMAL(25,2)) AS total_paid,
        CAST(max(CAST(died AS INTEGER)) AS INTEGER) AS died
      FROM m WHERE mi IS NOT NULL GROUP BY N_AIH HAVING count(DISTINCT mi) >= 2)
SELECT N_AIH, months, CAST(f // 12 AS INTEGER) AS first_year,
  CAST(f % 12 + 1 AS INTEGER) AS first_month, CAST(l // 12 AS INTEGER) AS last_year,
  CAST(l % 12 + 1 AS INTEGER) AS last_month, total_days, total_paid, died
FROM g
"""

SMOOTHED_MUNICIPAL_RATES_SQL = STAR_SQL_CTES + f""",
py AS (SELECT cd, CAST(sum(v) AS BIGINT) AS p FROM (
         SELECT substr(D1C, 1, 6) AS cd, CAST(D2C AS INTEGER) AS y, max(CAST(V AS BIGINT)) AS v
         FROM pop WHERE regexp_full_match(V, '[0-9]+') AND D1C IS NOT NULL
           AND TRY_CAST(D2C AS INTEGER) BETWEEN 2011 AND 2021 GROUP BY ALL) t
       GROUP BY cd HAVING sum(v) > 0),
a AS (SELECT MUNIC_RES AS cd, count(*) AS a FROM staged
      WHERE {_ELIGIBLE} AND N_AIH IS NOT NULL GROUP BY 1),
t AS (SELECT py.cd, coalesce(a.a, 0) AS a, py.p, coalesce(a.a, 0) / CAST(py.p AS DOUBLE) AS r
      FROM py LEFT JOIN a USING (cd)),
g AS (SELECT sum(a) / CAST(sum(p) AS DOUBLE) AS m, CAST(sum(p) AS DOUBLE) AS sp,
        count(*) AS n FROM t),
k AS (SELECT greatest(0.0, sum(t.p * (t.r - g.m) * (t.r - g.m)) / max(g.sp)
                          - max(g.m) * max(g.n) / max(g.sp)) AS k,
        max(g.m) AS m FROM t, g)
SELECT t.cd AS cd_municipio, CAST(t.a AS BIGINT) AS admissions, t.p AS person_years,
  100000 * t.r AS raw_rate,
  100000 * CASE WHEN k.k = 0 THEN k.m ELSE k.m + k.k / (k.k + k.m / t.p) * (t.r - k.m) END
    AS smoothed_rate
FROM t, k
"""

APPROX_HEAVY_FACILITIES_SQL = STAR_SQL_CTES + """,
p AS (SELECT state, CNES AS cd_cnes, count(*) AS approx_rows FROM staged
      WHERE CNES IS NOT NULL GROUP BY ALL)
SELECT state, cd_cnes, approx_rows FROM (
  SELECT *, sum(approx_rows) OVER (PARTITION BY state) AS total FROM p) t
WHERE approx_rows >= total * 0.01
"""

COST_PER_STAY_DAY_SQL = STAR_SQL_CTES + f"""
SELECT year, desc_doenca, count(*) AS admissions, CAST(sum(d) AS BIGINT) AS days,
  CAST(sum(v) AS DECIMAL(25,2)) AS paid,
  CAST(sum(v) AS DOUBLE) / nullif(CAST(sum(d) AS DOUBLE), 0) AS paid_per_day
FROM (SELECT {_GROUP} AS desc_doenca, {_i('ANO_CMPT')} AS year,
        {_i('DIAS_PERM', 'BIGINT')} AS d, {_i('VAL_TOT', 'DECIMAL(15,2)')} AS v
      FROM staged WHERE {_ELIGIBLE}) t
WHERE d IS NOT NULL AND v IS NOT NULL
GROUP BY ALL
"""
