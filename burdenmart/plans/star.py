"""The star schema: five dimensions and two facts built from the two staging tables.

Dimensions are distinct members of staged attributes plus a dense surrogate key. They are
small and bounded by their domains, so they are counted when materialised and then
broadcast into the fact joins: the admission fact is one scan of staging with map-side hash
joins around one aggregation.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart import schemas
from burdenmart import study as S
from burdenmart.functions import (
    age_band,
    attributable_fraction,
    cast_blank_safe,
    classify_diagnosis,
    decode_race,
    decode_sex,
    month_name,
    month_quarter,
    override_by_prefix,
    place_name,
    place_state,
    truncate_code,
)
from burdenmart.operators.filters import cohort_predicate, drop_sentinels
from burdenmart.operators.keys import broadcast_if_bounded, surrogate_keys
from burdenmart.sources.tables import materialize, write_typed
from burdenmart.study import SMOKING, Study


# ---------------------------------------------------------------- dimensions

def calendar_members(staged: DataFrame) -> DataFrame:
    """Distinct reporting (year, month) pairs of staged rows; blanks dropped, junk fails."""
    return (staged.select(cast_blank_safe("ANO_CMPT", "int").alias("nu_ano"),
                          cast_blank_safe("MES_CMPT", "int").alias("nu_mes"))
            .na.drop(how="any").distinct())


def _keyed(members: DataFrame, name: str, keyed: bool) -> DataFrame:
    if not keyed:
        return members
    key, order = DIMENSION_KEYS[name]
    return surrogate_keys(members, key, order)


def dim_calendar(staged: DataFrame, keyed: bool = True) -> DataFrame:
    """Calendar dimension: the months seen in staging (no gap filling), keyed chronologically."""
    members = calendar_members(staged).select(
        "nu_ano", "nu_mes", month_name("nu_mes").alias("no_mes"),
        month_quarter("nu_mes").alias("nu_trimestre"))
    return _keyed(members, "calendar", keyed)


def place_labels(population: DataFrame, newest: bool = False) -> DataFrame:
    """Distinct (6-character municipality code, label) pairs of staged population elements; with
    ``newest`` only the label of each code's latest year, the first in text order.

    Bounded by municipalities x label variants; deduplicated before any join so each
    admission code meets each label once instead of once per year.
    """
    if newest:
        year = -F.col("D2C").cast("int")
        return (population.dropna(subset=["D1C", "D1N", "D2C"])
                .groupBy(truncate_code("D1C").alias("code6"))
                .agg(F.min(F.struct(year, place_name("D1N"), place_state("D1N"), "D1N"))["D1N"]
                     .alias("D1N")))
    return (population.filter(F.col("D1C").isNotNull())
            .select(truncate_code("D1C").alias("code6"), "D1N").distinct())


def locality_members(staged: DataFrame, population: DataFrame,
                     study: Study = SMOKING) -> DataFrame:
    """Residence codes with the name and state of every population label they match, or of the
    newest one if the study counts each admission once."""
    codes = (staged.select(F.col("MUNIC_RES").alias("cd_municipio"))
             .filter(F.col("cd_municipio").isNotNull()).distinct())
    labels = place_labels(population, study.count_once)
    joined = codes.join(F.broadcast(labels), codes.cd_municipio == labels.code6, "left")
    df_prefix = S.FEDERAL_DISTRICT_PREFIX
    return joined.select(
        "cd_municipio",
        override_by_prefix("cd_municipio", df_prefix, S.FEDERAL_DISTRICT_NAME,
                           place_name("D1N")).alias("no_municipio"),
        override_by_prefix("cd_municipio", df_prefix, S.FEDERAL_DISTRICT_STATE,
                           place_state("D1N")).alias("no_uf"),
    ).distinct()


def dim_locality(staged: DataFrame, population: DataFrame, study: Study = SMOKING,
                 keyed: bool = True) -> DataFrame:
    """Locality dimension: one member per (code, name, state); a renamed code gets two unless the
    study counts each admission once."""
    return _keyed(locality_members(staged, population, study), "locality", keyed)


def patient_attributes(df: DataFrame) -> list:
    """Age, decoded sex and decoded race of staged rows, as the patient dimension keys them."""
    return [cast_blank_safe("IDADE", "int").alias("nu_idade"),
            decode_sex("SEXO").alias("desc_sexo"),
            decode_race("RACA_COR").alias("desc_raca")]


def dim_patient(staged: DataFrame, study: Study = SMOKING, keyed: bool = True) -> DataFrame:
    """Patient-profile dimension: distinct (age, sex, race) of staged rows aged min_age+."""
    members = (staged.select(*patient_attributes(staged))
               .filter(F.col("nu_idade") >= study.min_age).distinct()
               .withColumn("desc_faixa_etaria", age_band("nu_idade")))
    return _keyed(members, "patient", keyed)


def dim_diagnosis(staged: DataFrame, study: Study = SMOKING, keyed: bool = True) -> DataFrame:
    """Diagnosis dimension: distinct principal codes with disease group and fraction.

    The rules run on the distinct codes, not on every admission.
    """
    codes = (staged.select(F.col("DIAG_PRINC").alias("cd_cid"))
             .filter(F.col("cd_cid").isNotNull()).distinct())
    members = codes.select("cd_cid",
                           classify_diagnosis("cd_cid", study.rules).alias("desc_doenca"),
                           attributable_fraction("cd_cid", study.rules).alias("nu_fap"))
    return _keyed(members, "diagnosis", keyed)


def facility_states(staged: DataFrame, population: DataFrame) -> DataFrame:
    """(CNES, state of the hospital's municipality) for staged rows with a facility.

    Distinct (CNES, MUNIC_MOV) pairs are looked up, not the rows themselves.
    """
    pairs = (staged.filter(F.col("CNES").isNotNull())
             .select("CNES", "MUNIC_MOV").distinct())
    labels = place_labels(population)
    joined = pairs.join(F.broadcast(labels), pairs.MUNIC_MOV == labels.code6, "left")
    state = F.when(F.col("MUNIC_MOV").startswith(S.FEDERAL_DISTRICT_PREFIX),
                   F.lit(S.FEDERAL_DISTRICT_STATE)).otherwise(place_state("D1N"))
    return joined.select("CNES", "MUNIC_MOV", state.alias("no_uf"))


def dim_facility(staged: DataFrame, population: DataFrame, study: Study = SMOKING,
                 keyed: bool = True) -> DataFrame:
    """Facility dimension: one member per (CNES, hospital state); two states give two rows, or the
    first of them if the study counts each admission once."""
    members = (facility_states(staged, population)
               .select(F.col("CNES").alias("cd_cnes"), "no_uf").distinct())
    if study.count_once:
        members = members.groupBy("cd_cnes").agg(F.min("no_uf").alias("no_uf"))
    return _keyed(members, "facility", keyed)


# ---------------------------------------------------------------- facts

def admission_measures(staged: DataFrame) -> DataFrame:
    """Staged rows with cleaned integers and amounts (trimmed, blank is NULL)."""
    return staged.select(
        "N_AIH", "MUNIC_RES", "DIAG_PRINC", "CNES",
        cast_blank_safe("ANO_CMPT", "int").alias("nu_ano"),
        cast_blank_safe("MES_CMPT", "int").alias("nu_mes"),
        *patient_attributes(staged),
        cast_blank_safe("DIAS_PERM", "int").alias("dias"),
        cast_blank_safe("MORTE", "int").alias("morte"),
        cast_blank_safe("VAL_TOT", "decimal(15,2)").alias("valor"),
    )


def admissions_by_code(staged: DataFrame, calendar: DataFrame, patient: DataFrame,
                       diagnosis: DataFrame, study: Study = SMOKING,
                       sizes: dict[str, int] | None = None) -> DataFrame:
    """The measures of the eligible staged rows per calendar month, patient profile, diagnosis,
    residence code (MUNIC_RES) and facility code (CNES); unmatched rows drop out.

    qt_internacoes counts non-NULL record numbers; deaths and days are sums that skip
    NULLs; vl_total is the exact decimal sum of amount x fraction, rounded half-up to cents
    once per row.
    """
    sizes = sizes or {}
    rows = admission_measures(staged).filter(
        cohort_predicate(F.col("nu_ano"), F.col("nu_idade"), study.min_age,
                         study.first_year, study.last_year))

    def bc(name, df):
        return broadcast_if_bounded(df, sizes.get(name))

    cal = bc("calendar", calendar.select("sk_calendario", "nu_ano", "nu_mes"))
    pat = bc("patient", patient.select("sk_paciente", "nu_idade", "desc_sexo", "desc_raca"))
    dia = bc("diagnosis", diagnosis.select("sk_diagnostico", "nu_fap",
                                           F.col("cd_cid").alias("DIAG_PRINC")))
    return (rows.join(cal, ["nu_ano", "nu_mes"])
            .join(pat, ["nu_idade", "desc_sexo", "desc_raca"])
            .join(dia, ["DIAG_PRINC"])
            .groupBy(F.col("sk_calendario").alias("Id_calendario"),
                     F.col("sk_paciente").alias("Id_paciente"), "MUNIC_RES",
                     F.col("sk_diagnostico").alias("Id_diagnostico"), "CNES")
            .agg(F.count("N_AIH").alias("qt_internacoes"),
                 F.sum("morte").cast("long").alias("qt_mortes"),
                 F.sum("dias").cast("long").alias("qt_dias_permanencia"),
                 F.sum(F.col("valor") * F.col("nu_fap")).cast("decimal(15,2)").alias("vl_total")))


def copied_to_members(by_code: DataFrame, locality: DataFrame, facility: DataFrame,
                      sizes: dict[str, int] | None = None) -> DataFrame:
    """The admission fact from sums per code: each counts for every member that its residence code and
    its facility code have."""
    sizes = sizes or {}
    loc = locality.select(F.col("sk_localidade").alias("Id_localidade"),
                          F.col("cd_municipio").alias("MUNIC_RES"))
    fac = facility.select(F.col("sk_estabelecimento").alias("Id_estabelecimento"),
                          F.col("cd_cnes").alias("CNES"))
    return (by_code.join(broadcast_if_bounded(loc, sizes.get("locality")), ["MUNIC_RES"])
            .join(broadcast_if_bounded(fac, sizes.get("facility")), ["CNES"])
            .select(*schemas.ddl_columns(schemas.FACT_ADMISSIONS)))


def fact_admissions(staged: DataFrame, calendar: DataFrame, patient: DataFrame,
                    locality: DataFrame, diagnosis: DataFrame, facility: DataFrame,
                    study: Study = SMOKING, sizes: dict[str, int] | None = None) -> DataFrame:
    """Admission fact at the grain of the five keys, from the eligible staged rows.

    A residence or facility code can have several members, and a large facility gathers more the more
    rows there are. So rows are summed per code, and only the sums are copied to the code's members:
    the shuffle grows with the staged rows, not with the copies.
    """
    return copied_to_members(admissions_by_code(staged, calendar, patient, diagnosis, study, sizes),
                             locality, facility, sizes)


def population_values(population: DataFrame) -> DataFrame:
    """Usable population elements: NULL and '...' dropped, other non-integers fail."""
    return (drop_sentinels(population, "V", S.POPULATION_SENTINELS)
            .select(truncate_code("D1C").alias("code6"),
                    F.col("D2C").cast("int").alias("nu_ano"),
                    F.col("V").cast("long").alias("nu_populacao_estimada")))


def fact_population(population: DataFrame, calendar: DataFrame, locality: DataFrame,
                    sizes: dict[str, int] | None = None) -> DataFrame:
    """Population fact: each yearly estimate copied, undivided, to every calendar month of
    its year and to every locality member of its municipality (inner joins).

    All values are checked first: in the joins, a value of an unmatched municipality is never read.
    """
    junk = drop_sentinels(population, "V", S.POPULATION_SENTINELS).filter(
        F.col("V").try_cast("long").isNull()).select("V").first()
    if junk is not None:
        raise ValueError(f"a population value is not an integer: {junk.V!r}")
    sizes = sizes or {}
    cal = broadcast_if_bounded(calendar.select("sk_calendario", "nu_ano"),
                               sizes.get("calendar"))
    loc = broadcast_if_bounded(locality.select("sk_localidade",
                                               F.col("cd_municipio").alias("code6")),
                               sizes.get("locality"))
    return (population_values(population).join(cal, ["nu_ano"]).join(loc, ["code6"])
            .select(F.col("sk_calendario").alias("Id_calendario"),
                    F.col("sk_localidade").alias("Id_localidade"),
                    "nu_populacao_estimada"))


# ---------------------------------------------------------------- the star

DIMENSIONS = ("calendar", "locality", "patient", "diagnosis", "facility")
TABLE_NAMES = {
    "staged": "raw_sih", "population": "raw_ibge",
    "calendar": "d_calendario", "locality": "d_localidade", "patient": "d_paciente",
    "diagnosis": "d_diagnostico", "facility": "d_estabelecimento",
    "admissions": "f_internacao", "population_fact": "f_populacao",
}
DIMENSION_DDL = {
    "calendar": schemas.DIM_CALENDAR, "locality": schemas.DIM_LOCALITY,
    "patient": schemas.DIM_PATIENT, "diagnosis": schemas.DIM_DIAGNOSIS,
    "facility": schemas.DIM_FACILITY,
}


@dataclass
class Star:
    """Staging, dimensions and facts of one run."""

    staged: DataFrame
    population: DataFrame
    calendar: DataFrame
    locality: DataFrame
    patient: DataFrame
    diagnosis: DataFrame
    facility: DataFrame
    admissions: DataFrame
    population_fact: DataFrame
    sizes: dict[str, int] = field(default_factory=dict)
    folder: str | None = None


DIMENSION_KEYS = {
    "calendar": ("sk_calendario", ["nu_ano", "nu_mes"]),
    "locality": ("sk_localidade", ["cd_municipio", "no_municipio", "no_uf"]),
    "patient": ("sk_paciente", ["nu_idade", "desc_sexo", "desc_raca"]),
    "diagnosis": ("sk_diagnostico", ["cd_cid"]),
    "facility": ("sk_estabelecimento", ["cd_cnes", "no_uf"]),
}


def dimension_members(staged: DataFrame, population: DataFrame,
                      study: Study = SMOKING) -> dict[str, DataFrame]:
    """The five dimensions' members (attributes, no keys) of a staging pair."""
    return {name: df.drop(DIMENSION_KEYS[name][0])
            for name, df in build_dimensions(staged, population, study, keyed=False).items()}


def build_dimensions(staged: DataFrame, population: DataFrame,
                     study: Study = SMOKING, keyed: bool = True) -> dict[str, DataFrame]:
    """The five dimension DataFrames of a staging pair."""
    dims = {
        "calendar": dim_calendar(staged, keyed),
        "locality": dim_locality(staged, population, study, keyed),
        "patient": dim_patient(staged, study, keyed),
        "diagnosis": dim_diagnosis(staged, study, keyed),
        "facility": dim_facility(staged, population, study, keyed),
    }
    return dims


def build_star(staged: DataFrame, population: DataFrame, folder: str | None = None,
               study: Study = SMOKING, copy_staging: bool = True) -> Star:
    """Build the star of one run.

    With ``folder``, both staging tables, the dimensions and the facts are written there
    in dependency order (each read back before the next step uses it) and dimension sizes
    are counted so the fact joins broadcast only dimensions of a checked size. Without a
    folder the star stays a set of lazy plans. ``copy_staging=False`` skips writing the
    staging tables when they are already materialised.
    """
    sizes: dict[str, int] = {}
    if folder is not None and copy_staging:
        staged = materialize(staged, os.path.join(folder, TABLE_NAMES["staged"]))
        population = materialize(population, os.path.join(folder, TABLE_NAMES["population"]))
    if folder is None:
        dims = build_dimensions(staged, population, study)
    else:
        dims = {}
        for name, members in build_dimensions(staged, population, study, keyed=False).items():
            # Members are written and counted first; the count picks the numbering method
            # and later bounds the broadcast of the keyed dimension.
            members = materialize(members, os.path.join(folder, "_members", name))
            sizes[name] = members.count()
            key, order = DIMENSION_KEYS[name]
            path = os.path.join(folder, TABLE_NAMES[name])
            write_typed(surrogate_keys(members, key, order), path,
                        DIMENSION_DDL[name])
            dims[name] = members.sparkSession.read.parquet(path)
    adm = fact_admissions(staged, dims["calendar"], dims["patient"], dims["locality"],
                          dims["diagnosis"], dims["facility"], study, sizes)
    pop = fact_population(population, dims["calendar"], dims["locality"], sizes)
    if folder is not None:
        for name, df, ddl in (("admissions", adm, schemas.FACT_ADMISSIONS),
                              ("population_fact", pop, schemas.FACT_POPULATION)):
            path = os.path.join(folder, TABLE_NAMES[name])
            write_typed(df, path, ddl)
            if name == "admissions":
                adm = df.sparkSession.read.parquet(path)
            else:
                pop = df.sparkSession.read.parquet(path)
    return Star(staged, population, dims["calendar"], dims["locality"], dims["patient"],
                dims["diagnosis"], dims["facility"], adm, pop, sizes, folder)


# ---------------------------------------------------------------- reference SQL

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def diagnosis_case_sql(col: str, study: Study = SMOKING, what: str = "group") -> str:
    """SQL CASE giving a code's disease group (or fraction) by its first characters."""
    arms = []
    for r in sorted(study.rules, key=lambda r: -len(r.first)):
        p = f"substr({col}, 1, {len(r.first)})"
        cond = f"{p} = '{r.first}'" if r.first == r.last else \
            f"{p} BETWEEN '{r.first}' AND '{r.last}'"
        val = f"'{r.group}'" if what == "group" else f"CAST({r.fraction} AS DECIMAL(3,2))"
        arms.append(f"WHEN {cond} THEN {val}")
    other = f"'{S.OTHER_GROUP}'" if what == "group" else \
        f"CAST({S.OTHER_FRACTION} AS DECIMAL(3,2))"
    return "CASE " + " ".join(arms) + f" ELSE {other} END"


def _int(c: str) -> str:
    return f"CAST(nullif(trim({c}), '') AS INTEGER)"


def _decode_sql(col: str, mapping: dict[str, str], default: str) -> str:
    arms = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {arms} ELSE '{default}' END"


_PREFIXES = _sql_list(S.STUDY_PREFIXES)
_FIELDS = ", ".join(f'"{f}": "VARCHAR"' for f in schemas.POPULATION_FIELDS)

# Staging, population staging, the five dimensions (attributes only) and both facts at
# attribute grain, as SQL common table expressions over the raw tables. Reference SQL of the
# star's reports starts with these.
STAR_SQL_CTES = f"""
WITH latest AS (
  SELECT state, batch_year, batch_month, max(file_version) AS file_version
  FROM admission_records GROUP BY state, batch_year, batch_month),
landed_latest AS (
  SELECT a.* FROM admission_records a
  JOIN latest l ON a.state = l.state AND a.batch_year = l.batch_year
   AND a.batch_month = l.batch_month AND a.file_version = l.file_version),
staged AS (
  SELECT * FROM landed_latest
  WHERE substr(DIAG_PRINC, 1, 3) IN ({_PREFIXES})
     OR substr(DIAG_SECUN, 1, 3) IN ({_PREFIXES})),
chosen AS MATERIALIZED (
  SELECT response_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY periods
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM population_responses WHERE http_status = 200) t WHERE rn = 1),
parsed AS (
  SELECT response_id, from_json(body, '[{{{_FIELDS}}}]') AS arr FROM chosen),
elements AS (
  SELECT response_id, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos FROM parsed),
pop AS (
  SELECT response_id, e.NC, e.NN, e.MC, e.MN, e.V, e.D1C, e.D1N, e.D2C, e.D2N, e.D3C, e.D3N
  FROM elements WHERE pos > 1),
labels AS (
  SELECT DISTINCT substr(D1C, 1, 6) AS code6, D1N FROM pop WHERE D1C IS NOT NULL),
cal AS (
  SELECT DISTINCT {_int("ANO_CMPT")} AS nu_ano, {_int("MES_CMPT")} AS nu_mes FROM staged
  WHERE {_int("ANO_CMPT")} IS NOT NULL AND {_int("MES_CMPT")} IS NOT NULL),
loc AS (
  SELECT DISTINCT c.cd AS cd_municipio,
    CASE WHEN c.cd LIKE '530%' THEN 'Brasília' ELSE trim(split_part(l.D1N, ' - ', 1)) END
      AS no_municipio,
    CASE WHEN c.cd LIKE '530%' THEN 'DF' ELSE trim(split_part(l.D1N, ' - ', 2)) END AS no_uf
  FROM (SELECT DISTINCT MUNIC_RES AS cd FROM staged WHERE MUNIC_RES IS NOT NULL) c
  LEFT JOIN labels l ON c.cd = l.code6),
prof AS (
  SELECT {_int("IDADE")} AS nu_idade,
    {_decode_sql("SEXO", S.SEX_LABELS, S.UNKNOWN_SEX)} AS desc_sexo,
    {_decode_sql("RACA_COR", S.RACE_LABELS, S.UNKNOWN_RACE)} AS desc_raca
  FROM staged),
pat AS (
  SELECT DISTINCT nu_idade, desc_sexo, desc_raca,
    CASE WHEN nu_idade >= 80 THEN '80 anos ou mais' WHEN nu_idade >= 70 THEN '70 a 79 anos'
         WHEN nu_idade >= 60 THEN '60 a 69 anos' WHEN nu_idade >= 50 THEN '50 a 59 anos'
         WHEN nu_idade >= 40 THEN '40 a 49 anos' ELSE '35 a 39 anos' END AS desc_faixa_etaria
  FROM prof WHERE nu_idade >= 35),
dia AS (
  SELECT DISTINCT DIAG_PRINC AS cd_cid, {diagnosis_case_sql("DIAG_PRINC")} AS desc_doenca,
    {diagnosis_case_sql("DIAG_PRINC", what="fraction")} AS nu_fap
  FROM staged WHERE DIAG_PRINC IS NOT NULL),
fac AS (
  SELECT DISTINCT s.CNES AS cd_cnes,
    CASE WHEN s.MUNIC_MOV LIKE '530%' THEN 'DF' ELSE trim(split_part(l.D1N, ' - ', 2)) END
      AS no_uf
  FROM staged s LEFT JOIN labels l ON s.MUNIC_MOV = l.code6 WHERE s.CNES IS NOT NULL),
rows AS (
  SELECT N_AIH, MUNIC_RES, DIAG_PRINC, CNES, {_int("ANO_CMPT")} AS nu_ano,
    {_int("MES_CMPT")} AS nu_mes, {_int("IDADE")} AS nu_idade,
    {_decode_sql("SEXO", S.SEX_LABELS, S.UNKNOWN_SEX)} AS desc_sexo,
    {_decode_sql("RACA_COR", S.RACE_LABELS, S.UNKNOWN_RACE)} AS desc_raca,
    {_int("DIAS_PERM")} AS dias, {_int("MORTE")} AS morte,
    CAST(nullif(trim(VAL_TOT), '') AS DECIMAL(15,2)) AS valor
  FROM staged),
fact AS (
  SELECT r.nu_ano, r.nu_mes, p.nu_idade, p.desc_sexo, p.desc_raca, p.desc_faixa_etaria,
    lo.cd_municipio, lo.no_municipio, lo.no_uf AS no_uf_res, d.cd_cid, d.desc_doenca, d.nu_fap,
    f.cd_cnes, f.no_uf AS no_uf_fac,
    count(r.N_AIH) AS qt_internacoes, CAST(sum(r.morte) AS BIGINT) AS qt_mortes,
    CAST(sum(r.dias) AS BIGINT) AS qt_dias_permanencia,
    CAST(sum(r.valor * d.nu_fap) AS DECIMAL(15,2)) AS vl_total
  FROM rows r
  JOIN cal c ON r.nu_ano = c.nu_ano AND r.nu_mes = c.nu_mes
  JOIN pat p ON r.nu_idade = p.nu_idade AND r.desc_sexo = p.desc_sexo
            AND r.desc_raca = p.desc_raca
  JOIN loc lo ON r.MUNIC_RES = lo.cd_municipio
  JOIN dia d ON r.DIAG_PRINC = d.cd_cid
  JOIN fac f ON r.CNES = f.cd_cnes
  WHERE r.nu_ano BETWEEN {SMOKING.first_year} AND {SMOKING.last_year}
    AND r.nu_idade >= {SMOKING.min_age}
  GROUP BY ALL),
popfact AS (
  SELECT c.nu_ano, c.nu_mes, lo.cd_municipio, lo.no_municipio, lo.no_uf,
    CAST(v.V AS BIGINT) AS nu_populacao_estimada
  FROM pop v
  JOIN cal c ON CAST(v.D2C AS INTEGER) = c.nu_ano
  JOIN loc lo ON substr(v.D1C, 1, 6) = lo.cd_municipio
  WHERE v.V IS NOT NULL AND v.V <> '...'),
member_years AS (
  SELECT cd_municipio, no_municipio, no_uf, nu_ano,
    max(nu_populacao_estimada) AS person_years
  FROM popfact GROUP BY ALL)
"""
