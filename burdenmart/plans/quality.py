"""Source and staging quality checks: batch status, late rows, duplicates, completeness,
validation with quarantine, cohort funnel and population profiling.

Each check is one or two aggregations that reduce rows map-side before any shuffle; the
per-file and per-batch results are bounded by the number of files, not their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burdenmart import schemas
from burdenmart import study as S
from burdenmart.functions import (
    blank_to_null,
    cast_blank_safe,
    is_blank,
    is_digits,
    place_state,
    truncate_code,
)
from burdenmart.operators.filters import cohort_predicate, prefix_predicate
from burdenmart.plans.staging import STAGED_COLUMNS, diagnosis_kept
from burdenmart.plans.star import _FIELDS, STAR_SQL_CTES, _sql_list, place_labels
from burdenmart.sources.admissions import latest_versions_only
from burdenmart.sources.population import parse_body, spread_bodies
from burdenmart.study import SMOKING, Study

BATCH = list(schemas.BATCH_COLUMNS)


def _flag(cond) -> F.Column:
    return F.coalesce(cond, F.lit(False))


# ---------------------------------------------------------------- landed files

def batch_status_report(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Each listed file as 'loaded', 'superseded' (a higher listed version of its batch
    landed) or 'missing' (no rows landed). Landed files not listed are ignored."""
    per_file = landed.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows_landed"),
                                              F.max("landed_at").alias("landed_at"))
    files = (listing.select("file_name", *BATCH, "file_version")
             .join(per_file, F.col("file_name") == F.col("src_file"), "left")
             .drop("src_file")
             .withColumn("rows_landed", F.coalesce("rows_landed", F.lit(0)).cast("long")))
    newest_landed = F.max(F.when(F.col("rows_landed") > 0, F.col("file_version"))).over(
        Window.partitionBy(*BATCH))
    status = (F.when(F.col("rows_landed") == 0, "missing")
              .when(newest_landed > F.col("file_version"), "superseded")
              .otherwise("loaded"))
    return files.select("file_name", *BATCH, "file_version", "rows_landed", "landed_at",
                        status.alias("status"))


def late_rows_report(landed: DataFrame) -> DataFrame:
    """Rows of each batch's latest version whose reporting month differs from the batch
    month, counted by months of lag (negative lags included)."""
    rows = latest_versions_only(landed)
    year = cast_blank_safe("ANO_CMPT", "int")
    month = cast_blank_safe("MES_CMPT", "int")
    lag = (F.col("batch_year") * 12 + F.col("batch_month")) - (year * 12 + month)
    return (rows.select(*BATCH, lag.alias("lag_months"))
            .filter(F.col("lag_months").isNotNull() & (F.col("lag_months") != 0))
            .groupBy(*BATCH, "lag_months").agg(F.count(F.lit(1)).alias("rows")))


def duplicate_records_report(landed: DataFrame) -> DataFrame:
    """Exact repeated rows and record numbers repeated on distinct rows, per landed file.

    Distinct rows come from one aggregation over all columns, whose map-side partial
    aggregate collapses copies before the shuffle, so a hot group of copies stays cheap. They are
    counted by record number and those counts by file.
    """
    distinct_rows = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_record = distinct_rows.groupBy("src_file", "N_AIH").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    per_file = per_record.groupBy("src_file").agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"),
        F.count_if(F.col("N_AIH").isNotNull() & (F.col("_distinct") >= 2)).alias("repeated_record_numbers"))
    return per_file.select("src_file", "rows", "distinct_rows",
                           (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                           "repeated_record_numbers")


def field_completeness_by_year(landed: DataFrame) -> DataFrame:
    """Null, blank and padded values of every source column per batch year.

    One wide aggregation (four counters per column), then the small result is unpivoted.
    """
    rows = latest_versions_only(landed)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in schemas.SOURCE_COLUMNS:
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"{c}__nulls"),
                 F.count_if(col.isNotNull() & is_blank(col)).alias(f"{c}__blanks"),
                 F.count_if(~is_blank(col) & (col != F.trim(col))).alias(f"{c}__padded")]
    wide = rows.groupBy("batch_year").agg(*aggs)
    entries = ", ".join(f"'{c}', `{c}__nulls`, `{c}__blanks`, `{c}__padded`"
                        for c in schemas.SOURCE_COLUMNS)
    stacked = wide.selectExpr(
        "batch_year", "rows",
        f"stack({len(schemas.SOURCE_COLUMNS)}, {entries}) AS (column, nulls, blanks, padded)")
    return stacked.select("batch_year", "column", "rows", "nulls", "blanks", "padded")


def cohort_funnel(landed: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Per batch year: rows landed (latest versions), kept by diagnosis, eligible by age and
    year, and eligible with a record number. One pass, four counters."""
    rows = latest_versions_only(landed)
    kept = _flag(diagnosis_kept(landed, study))
    elig = kept & _flag(cohort_predicate(cast_blank_safe("ANO_CMPT", "int"),
                                         cast_blank_safe("IDADE", "int"),
                                         study.min_age, study.first_year, study.last_year))
    return rows.groupBy("batch_year").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(kept).alias("kept"),
        F.count_if(elig).alias("eligible"),
        F.count_if(elig & F.col("N_AIH").isNotNull()).alias("eligible_with_record"))


# ---------------------------------------------------------------- staged admissions

QUARANTINE_CHECKS = ("ANO_CMPT", "MES_CMPT", "IDADE", "DIAS_PERM", "MORTE", "VAL_TOT")


def invalid_field(c: str) -> F.Column:
    """True when a non-blank trimmed value does not parse for its field."""
    value = blank_to_null(c)
    if c == "VAL_TOT":
        bad = ~value.rlike(r"^[0-9]+(\.[0-9]{1,2})?\z")
    elif c == "MES_CMPT":
        bad = ~is_digits(value) | ~_flag(value.try_cast("int").between(1, 12))
    else:
        bad = ~is_digits(value)
    return F.when(value.isNull(), F.lit(False)).otherwise(_flag(bad))


def quarantine_reason(df: DataFrame) -> F.Column:
    """Names of the failing fields joined by ',' in check order; NULL for a valid row."""
    return F.nullif(F.concat_ws(",", *[F.when(invalid_field(c), F.lit(c))
                                       for c in QUARANTINE_CHECKS]), F.lit(""))


def quarantine_invalid_staged(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into (passing rows, quarantined rows with ``reason``)."""
    tagged = staged.withColumn("reason", quarantine_reason(staged))
    passing = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull()).select(*STAGED_COLUMNS, "reason")
    return passing, quarantined


def secondary_only_share(staged: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Per reporting year, staged rows that entered only through the secondary diagnosis."""
    principal = _flag(prefix_predicate("DIAG_PRINC", study.prefixes))
    t = (staged.groupBy(cast_blank_safe("ANO_CMPT", "int").alias("year"))
         .agg(F.count(F.lit(1)).alias("staged"), F.count_if(principal).alias("principal")))
    return t.select("year", "staged", "principal",
                    (F.col("staged") - F.col("principal")).alias("secondary_only"),
                    F.try_divide((F.col("staged") - F.col("principal")).cast("double"),
                                 F.col("staged").cast("double")).alias("share_secondary_only"))


def facility_state_conflicts(staged: DataFrame, population: DataFrame) -> DataFrame:
    """Facilities seen under hospital municipalities of two or more states (NULL counts as
    a state): the states, their rows and the rows outside the majority state."""
    pairs = (staged.filter(F.col("CNES").isNotNull())
             .groupBy("CNES", "MUNIC_MOV").agg(F.count(F.lit(1)).alias("_n")))
    states = place_labels(population).select("code6", place_state("D1N").alias("_st")).distinct()
    label = F.when(F.col("MUNIC_MOV").startswith(S.FEDERAL_DISTRICT_PREFIX),
                   F.lit(S.FEDERAL_DISTRICT_STATE)).otherwise(F.col("_st"))
    labelled = (pairs.join(F.broadcast(states), pairs.MUNIC_MOV == states.code6, "left")
                .select("CNES", "MUNIC_MOV", "_n", label.alias("label")).distinct())
    per_label = labelled.groupBy("CNES", "label").agg(F.sum("_n").alias("_rows"))
    totals = pairs.groupBy("CNES").agg(F.sum("_n").cast("long").alias("rows"))
    w = Window.partitionBy("CNES").orderBy(F.col("_rows").desc(), F.col("label").asc_nulls_last())
    ranked = per_label.withColumn("_r", F.row_number().over(w))
    summary = ranked.groupBy("CNES").agg(
        F.count(F.lit(1)).alias("n_states"),
        F.array_sort(F.collect_list("label")).alias("states"),
        F.max(F.when(F.col("_r") == 1, F.col("_rows"))).alias("_majority"))
    return (summary.filter(F.col("n_states") >= 2).join(totals, ["CNES"])
            .select(F.col("CNES").alias("cd_cnes"), "n_states", "states", "rows",
                    (F.col("rows") - F.col("_majority")).cast("long").alias("minority_rows")))


def unmatched_residence_codes(staged: DataFrame, population: DataFrame) -> DataFrame:
    """Residence codes with no population element, with their staged row counts."""
    codes = (staged.filter(F.col("MUNIC_RES").isNotNull())
             .groupBy(F.col("MUNIC_RES").alias("cd_municipio"))
             .agg(F.count(F.lit(1)).alias("rows")))
    known = place_labels(population).select(F.col("code6").alias("cd_municipio")).distinct()
    return (codes.join(F.broadcast(known), ["cd_municipio"], "left_anti")
            .withColumn("forced_df", F.col("cd_municipio").startswith(
                S.FEDERAL_DISTRICT_PREFIX)))


# ---------------------------------------------------------------- staged population

def locality_label_conflicts(population: DataFrame) -> DataFrame:
    """Municipality codes whose population labels differ between elements."""
    t = (population.filter(F.col("D1C").isNotNull())
         .groupBy(truncate_code("D1C").alias("cd_municipio"))
         .agg(F.count_distinct("D1N").alias("n_labels"),
              F.array_sort(F.collect_set("D1N")).alias("labels"),
              F.count(F.lit(1)).alias("elements")))
    return t.filter(F.col("n_labels") >= 2)


def population_quality_report(population: DataFrame) -> DataFrame:
    """Per year (D2C text): usable numbers, sentinels, missing and other values, and
    municipality codes repeated within the year."""
    v = F.col("V")
    per_code = population.groupBy("D2C", "D1C").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(_flag(is_digits(v))).alias("_numeric"),
        F.count_if(_flag(v == "...")).alias("_na"),
        F.count_if(v.isNull()).alias("_missing"))
    t = per_code.groupBy("D2C").agg(
        F.sum("_n").cast("long").alias("elements"),
        F.sum("_numeric").cast("long").alias("numeric"),
        F.sum("_na").cast("long").alias("not_available"),
        F.sum("_missing").cast("long").alias("missing"),
        F.count("D1C").alias("municipalities"),
        F.count_if(F.col("D1C").isNotNull() & (F.col("_n") >= 2)).alias("repeated_codes"))
    other = F.col("elements") - F.col("numeric") - F.col("not_available") - F.col("missing")
    return t.select("D2C", "elements", "numeric", "not_available", "missing",
                    other.alias("other"), "municipalities", "repeated_codes")


def population_by_state_year(population: DataFrame) -> DataFrame:
    """Total population per state and year from staged elements, with yearly growth.

    A repeated (code, year) counts once with its largest value.
    """
    usable = population.filter(_flag(is_digits("V")))
    per_code = (usable.groupBy(place_state("D1N").alias("no_uf"),
                               F.col("D2C").cast("int").alias("year"), "D1C")
                .agg(F.max(F.col("V").cast("long")).alias("_v")))
    t = per_code.groupBy("no_uf", "year").agg(
        F.count_distinct("D1C").alias("municipalities"),
        F.sum("_v").cast("long").alias("population"))
    prev = F.max("population").over(
        Window.partitionBy("no_uf").orderBy("year").rangeBetween(-1, -1))
    growth = F.try_multiply(F.lit(100.0),
                            F.try_divide(F.col("population").cast("double"),
                                         prev.cast("double")) - F.lit(1.0))
    return t.select("no_uf", "year", "municipalities", "population", growth.alias("growth_pct"))


def population_revisions(responses: DataFrame) -> DataFrame:
    """Values revised, added or removed between the last two valid responses of each
    period list (elements matched on code and year, first element in body order)."""
    parsed = (spread_bodies(responses.filter(F.col("http_status") == 200))
              .select("periods", "fetched_at", "response_id",
                      parse_body("body", strict=False).alias("_elements"))
              .filter(F.col("_elements").isNotNull()))
    w = Window.partitionBy("periods").orderBy(F.col("fetched_at").desc(),
                                              F.col("response_id").desc())
    ranked = parsed.withColumn("_age", F.row_number().over(w)).filter(F.col("_age") <= 2)
    with_pair = ranked.withColumn("_pairs", F.count(F.lit(1)).over(Window.partitionBy("periods")))
    pairs = with_pair.filter(F.col("_pairs") == 2)
    exploded = pairs.select("periods", "_age", F.posexplode("_elements").alias("pos", "_e"))
    elements = exploded.filter(F.col("pos") > 0).select(
        "periods", "_age", "pos", *[F.col("_e")[f].alias(f) for f in schemas.POPULATION_FIELDS])
    first = (elements.withColumn("_k", F.row_number().over(
        Window.partitionBy("periods", "_age", "D1C", "D2C").orderBy("pos")))
        .filter(F.col("_k") == 1).select("periods", "_age", "D1C", "D2C", "V", "D1N"))
    new = first.filter(F.col("_age") == 1).select(
        "periods", "D1C", "D2C", F.col("V").alias("new_v"), F.col("D1N").alias("new_name"),
        F.lit(True).alias("_in_new"))
    old = first.filter(F.col("_age") == 2).select(
        F.col("periods").alias("o_periods"), F.col("D1C").alias("o_D1C"),
        F.col("D2C").alias("o_D2C"), F.col("V").alias("old_v"),
        F.col("D1N").alias("old_name"), F.lit(True).alias("_in_old"))
    cond = ((new.periods == old.o_periods) & new.D1C.eqNullSafe(old.o_D1C)
            & new.D2C.eqNullSafe(old.o_D2C))
    j = new.join(old, cond, "full")
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~F.col("old_v").eqNullSafe(F.col("new_v"))
                    | ~F.col("old_name").eqNullSafe(F.col("new_name")), "revised"))
    return (j.select(F.coalesce("periods", "o_periods").alias("periods"),
                     F.when(F.col("_in_new"), F.col("D1C")).otherwise(F.col("o_D1C")).alias("D1C"),
                     F.when(F.col("_in_new"), F.col("D2C")).otherwise(F.col("o_D2C")).alias("D2C"),
                     "old_v", "new_v", "old_name", "new_name", change.alias("change"))
            .filter(F.col("change").isNotNull()))


# ---------------------------------------------------------------- reference SQL
# Each constant states one check in SQL over the raw tables (after the star's CTEs).

def _i(c: str) -> str:
    return f"CAST(nullif(trim({c}), '') AS INTEGER)"


_KEPT = (f"(substr(DIAG_PRINC, 1, 3) IN ({_sql_list(S.STUDY_PREFIXES)}) "
         f"OR substr(DIAG_SECUN, 1, 3) IN ({_sql_list(S.STUDY_PREFIXES)}))")

BATCH_AUDIT_SQL = f"""
SELECT src_file, max(state) AS state, max(batch_year) AS batch_year,
  max(batch_month) AS batch_month, max(file_version) AS file_version,
  count(*) AS rows_read, count(*) FILTER (WHERE coalesce({_KEPT}, false)) AS rows_kept
FROM admission_records GROUP BY src_file
"""

BATCH_STATUS_REPORT_SQL = """
WITH per AS (SELECT src_file, count(*) AS n, max(landed_at) AS landed_at
             FROM admission_records GROUP BY src_file),
f AS (SELECT s.file_name, s.state, s.batch_year, s.batch_month, s.file_version,
        coalesce(per.n, 0) AS rows_landed, per.landed_at
      FROM source_files s LEFT JOIN per ON per.src_file = s.file_name)
SELECT f.*, CASE WHEN rows_landed = 0 THEN 'missing'
  WHEN max(CASE WHEN rows_landed > 0 THEN file_version END)
       OVER (PARTITION BY state, batch_year, batch_month) > file_version THEN 'superseded'
  ELSE 'loaded' END AS status
FROM f
"""

LATE_ROWS_REPORT_SQL = STAR_SQL_CTES + f"""
SELECT state, batch_year, batch_month, lag_months, count(*) AS rows FROM (
  SELECT state, batch_year, batch_month,
    (batch_year * 12 + batch_month) - ({_i("ANO_CMPT")} * 12 + {_i("MES_CMPT")}) AS lag_months
  FROM landed_latest) t
WHERE lag_months IS NOT NULL AND lag_months <> 0 GROUP BY ALL
"""

DUPLICATE_RECORDS_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM admission_records GROUP BY ALL),
pf AS (SELECT src_file, sum(n) AS rows, count(*) AS distinct_rows FROM d GROUP BY src_file),
rr AS (SELECT src_file, count(*) AS k FROM (
         SELECT src_file, N_AIH FROM d WHERE N_AIH IS NOT NULL
         GROUP BY ALL HAVING count(*) >= 2) x GROUP BY src_file)
SELECT pf.src_file, CAST(rows AS BIGINT) AS rows, distinct_rows,
  CAST(rows - distinct_rows AS BIGINT) AS repeated_rows,
  coalesce(rr.k, 0) AS repeated_record_numbers
FROM pf LEFT JOIN rr USING (src_file)
"""

FIELD_COMPLETENESS_BY_YEAR_SQL = STAR_SQL_CTES + " " + " UNION ALL ".join(
    f"""SELECT batch_year, '{c}' AS column, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') AS blanks,
  count(*) FILTER (WHERE trim({c}) <> '' AND {c} <> trim({c})) AS padded
FROM landed_latest GROUP BY batch_year""" for c in schemas.SOURCE_COLUMNS)

COHORT_FUNNEL_SQL = STAR_SQL_CTES + f"""
SELECT batch_year, count(*) AS landed,
  count(*) FILTER (WHERE k) AS kept, count(*) FILTER (WHERE k AND e) AS eligible,
  count(*) FILTER (WHERE k AND e AND N_AIH IS NOT NULL) AS eligible_with_record
FROM (SELECT batch_year, N_AIH, coalesce({_KEPT}, false) AS k,
        coalesce({_i("ANO_CMPT")} BETWEEN 2011 AND 2021 AND {_i("IDADE")} >= 35, false) AS e
      FROM landed_latest) t
GROUP BY batch_year
"""

QUARANTINE_INVALID_STAGED_SQL = STAR_SQL_CTES + """,
c AS (SELECT *,
  nullif(trim(ANO_CMPT), '') IS NOT NULL AND NOT regexp_full_match(trim(ANO_CMPT), '[0-9]+')
    AS b1,
  nullif(trim(MES_CMPT), '') IS NOT NULL AND (NOT regexp_full_match(trim(MES_CMPT), '[0-9]+')
    OR TRY_CAST(trim(MES_CMPT) AS INTEGER) NOT BETWEEN 1 AND 12) AS b2,
  nullif(trim(IDADE), '') IS NOT NULL AND NOT regexp_full_match(trim(IDADE), '[0-9]+') AS b3,
  nullif(trim(DIAS_PERM), '') IS NOT NULL AND NOT regexp_full_match(trim(DIAS_PERM), '[0-9]+')
    AS b4,
  nullif(trim(MORTE), '') IS NOT NULL AND NOT regexp_full_match(trim(MORTE), '[0-9]+') AS b5,
  nullif(trim(VAL_TOT), '') IS NOT NULL
    AND NOT regexp_full_match(trim(VAL_TOT), '[0-9]+(\\.[0-9]{1,2})?') AS b6
  FROM staged)
SELECT N_AIH, UF_ZI, ANO_CMPT, MES_CMPT, MUNIC_RES, MUNIC_MOV, SEXO, NASC, IDADE, COD_IDADE,
  RACA_COR, DIAS_PERM, MORTE, DIAG_PRINC, DIAG_SECUN, VAL_TOT, CNES, DT_INTER,
  state, batch_year, batch_month,
  concat_ws(',', CASE WHEN b1 THEN 'ANO_CMPT' END, CASE WHEN b2 THEN 'MES_CMPT' END,
    CASE WHEN b3 THEN 'IDADE' END, CASE WHEN b4 THEN 'DIAS_PERM' END,
    CASE WHEN b5 THEN 'MORTE' END, CASE WHEN b6 THEN 'VAL_TOT' END) AS reason
FROM c WHERE b1 OR b2 OR b3 OR b4 OR b5 OR b6
"""

SECONDARY_ONLY_SHARE_SQL = STAR_SQL_CTES + f"""
SELECT year, staged, principal, staged - principal AS secondary_only,
  CAST(staged - principal AS DOUBLE) / staged AS share_secondary_only
FROM (SELECT {_i("ANO_CMPT")} AS year, count(*) AS staged,
        count(*) FILTER (WHERE substr(DIAG_PRINC, 1, 3) IN ({_sql_list(S.STUDY_PREFIXES)}))
          AS principal
      FROM staged GROUP BY 1) t
"""

LOCALITY_LABEL_CONFLICTS_SQL = STAR_SQL_CTES + """
SELECT substr(D1C, 1, 6) AS cd_municipio, count(DISTINCT D1N) AS n_labels,
  list_sort(list_distinct(list(D1N))) AS labels, count(*) AS elements
FROM pop WHERE D1C IS NOT NULL GROUP BY 1 HAVING count(DISTINCT D1N) >= 2
"""

FACILITY_STATE_CONFLICTS_SQL = STAR_SQL_CTES + """,
st AS (SELECT DISTINCT code6, trim(split_part(D1N, ' - ', 2)) AS s FROM labels),
rl AS (SELECT DISTINCT r.rid, r.CNES,
         CASE WHEN r.MUNIC_MOV LIKE '530%' THEN 'DF' ELSE st.s END AS label
       FROM (SELECT row_number() OVER () AS rid, CNES, MUNIC_MOV FROM staged
             WHERE CNES IS NOT NULL) r
       LEFT JOIN st ON r.MUNIC_MOV = st.code6),
pl AS (SELECT CNES, label, count(*) AS n FROM rl GROUP BY ALL),
tot AS (SELECT CNES, count(*) AS rows FROM staged WHERE CNES IS NOT NULL GROUP BY CNES),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CNES ORDER BY n DESC,
             label ASC NULLS LAST) AS r FROM pl)
SELECT k.CNES AS cd_cnes, count(*) AS n_states,
  list_sort(list(label) FILTER (WHERE label IS NOT NULL)) AS states, max(tot.rows) AS rows,
  max(tot.rows) - max(CASE WHEN r = 1 THEN n END) AS minority_rows
FROM ranked k JOIN tot USING (CNES) GROUP BY k.CNES HAVING count(*) >= 2
"""

UNMATCHED_RESIDENCE_CODES_SQL = STAR_SQL_CTES + """
SELECT MUNIC_RES AS cd_municipio, count(*) AS rows, MUNIC_RES LIKE '530%' AS forced_df
FROM staged WHERE MUNIC_RES IS NOT NULL
  AND MUNIC_RES NOT IN (SELECT code6 FROM labels WHERE code6 IS NOT NULL)
GROUP BY MUNIC_RES
"""

POPULATION_QUALITY_REPORT_SQL = STAR_SQL_CTES + """,
pc AS (SELECT D2C, D1C, count(*) AS n FROM pop GROUP BY ALL)
SELECT p.D2C, count(*) AS elements,
  count(*) FILTER (WHERE regexp_full_match(V, '[0-9]+')) AS numeric,
  count(*) FILTER (WHERE V = '...') AS not_available,
  count(*) FILTER (WHERE V IS NULL) AS missing,
  count(*) FILTER (WHERE V IS NOT NULL AND V <> '...' AND NOT regexp_full_match(V, '[0-9]+'))
    AS other,
  count(DISTINCT D1C) AS municipalities,
  (SELECT count(*) FROM pc WHERE pc.D2C IS NOT DISTINCT FROM p.D2C AND pc.D1C IS NOT NULL
     AND pc.n >= 2) AS repeated_codes
FROM pop p GROUP BY p.D2C
"""

POPULATION_BY_STATE_YEAR_SQL = STAR_SQL_CTES + """,
pc AS (SELECT trim(split_part(D1N, ' - ', 2)) AS no_uf, CAST(D2C AS INTEGER) AS year, D1C,
         max(CAST(V AS BIGINT)) AS v
       FROM pop WHERE regexp_full_match(V, '[0-9]+') GROUP BY ALL),
t AS (SELECT no_uf, year, count(DISTINCT D1C) AS municipalities,
        CAST(sum(v) AS BIGINT) AS population FROM pc GROUP BY ALL)
SELECT t.*, 100.0 * (CAST(t.population AS DOUBLE) / o.population - 1) AS growth_pct
FROM t LEFT JOIN t o ON o.no_uf IS NOT DISTINCT FROM t.no_uf AND o.year = t.year - 1
"""

POPULATION_REVISIONS_SQL = f"""
WITH v AS (
  SELECT periods, response_id, body,
    row_number() OVER (PARTITION BY periods ORDER BY fetched_at DESC, response_id DESC) AS age,
    count(*) OVER (PARTITION BY periods) AS k
  FROM population_responses WHERE http_status = 200 AND json_valid(body)),
chosen AS MATERIALIZED (SELECT * FROM v WHERE age <= 2 AND k >= 2),
parsed AS (SELECT periods, age, from_json(body, '[{{{_FIELDS}}}]') AS arr FROM chosen),
el AS (SELECT periods, age, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos FROM parsed),
first AS (SELECT periods, age, e.D1C AS D1C, e.D2C AS D2C, e.V AS V, e.D1N AS D1N FROM (
  SELECT *, row_number() OVER (PARTITION BY periods, age, e.D1C, e.D2C ORDER BY pos) AS r
  FROM el WHERE pos > 1) t WHERE r = 1),
n AS (SELECT * FROM first WHERE age = 1), o AS (SELECT * FROM first WHERE age = 2)
SELECT coalesce(n.periods, o.periods) AS periods, coalesce(n.D1C, o.D1C) AS D1C,
  coalesce(n.D2C, o.D2C) AS D2C, o.V AS old_v, n.V AS new_v, o.D1N AS old_name,
  n.D1N AS new_name,
  CASE WHEN o.periods IS NULL THEN 'added' WHEN n.periods IS NULL THEN 'removed'
       ELSE 'revised' END AS change
FROM n FULL JOIN o ON n.periods = o.periods AND n.D1C IS NOT DISTINCT FROM o.D1C
  AND n.D2C IS NOT DISTINCT FROM o.D2C
WHERE o.periods IS NULL OR n.periods IS NULL OR o.V IS DISTINCT FROM n.V
  OR o.D1N IS DISTINCT FROM n.D1N
"""
