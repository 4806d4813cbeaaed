"""Keeping a stored star current as admission files land, without rebuilding it.

The stored star lives in one folder: staging as a versioned table keyed by batch,
dimension tables that only grow, and the admission fact as a versioned table keyed by
calendar member. A facility code counts for each state it is staged with, and gathers states as
files land. So the fact is stored per residence and facility code, beside the facilities as of each
write, and copied to the codes' members when it is read. Applying newly landed files:

1. publishes their latest file versions into staging (a newer version replaces its batch);
2. appends new dimension members with new keys (existing members keep theirs);
3. notes the facilities with all their states, recomputes the fact rows of every calendar month
   that the new or replaced staged rows report, and publishes them as a new version of those
   months; the fact rows of other months are not touched.

Every step is idempotent for the same input and version number, so a replay after a
failure writes the same result. The months that staging held before a write are noted under ``pending``
until the fact includes that write, so a stop between the two loses no month to recompute.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burdenmart import schemas
from burdenmart.functions import age_band, attributable_fraction, cast_blank_safe, classify_diagnosis
from burdenmart.operators.keys import surrogate_keys
from burdenmart.plans.star import (
    admissions_by_code,
    calendar_members,
    copied_to_members,
    facility_states,
    locality_members,
    month_name,
    month_quarter,
    patient_attributes,
)
from burdenmart.sources import versioned
from burdenmart.sources.tables import file_names, work_dir
from burdenmart.sources.tables import path_exists as exists
from burdenmart.streaming.ingest import BATCH, publish_batches
from burdenmart.study import SMOKING, Study

FACT_KEY = ["Id_calendario"]
FACT_BY_CODE = ("Id_calendario long, Id_paciente long, MUNIC_RES string, Id_diagnostico long, CNES string, "
                "qt_internacoes long, qt_mortes long, qt_dias_permanencia long, vl_total decimal(15,2)")
DIMENSION_SPECS = {
    "calendar": ("d_calendario", "sk_calendario", ["nu_ano", "nu_mes"]),
    "locality": ("d_localidade", "sk_localidade", ["cd_municipio", "no_municipio", "no_uf"]),
    "patient": ("d_paciente", "sk_paciente", ["nu_idade", "desc_sexo", "desc_raca"]),
    "diagnosis": ("d_diagnostico", "sk_diagnostico", ["cd_cid"]),
    "facility": ("d_estabelecimento", "sk_estabelecimento", ["cd_cnes", "no_uf"]),
}


def members(staged: DataFrame, population: DataFrame, study: Study = SMOKING
            ) -> dict[str, DataFrame]:
    """Dimension members (attributes, no keys) implied by some staged rows."""
    cal = calendar_members(staged).select(
        "nu_ano", "nu_mes", month_name("nu_mes").alias("no_mes"),
        month_quarter("nu_mes").alias("nu_trimestre"))
    pat = (staged.select(*patient_attributes(staged))
           .filter(F.col("nu_idade") >= study.min_age).distinct()
           .withColumn("desc_faixa_etaria", age_band("nu_idade")))
    dia = (staged.select(F.col("DIAG_PRINC").alias("cd_cid")).filter(F.col("cd_cid").isNotNull())
           .distinct()
           .select("cd_cid", classify_diagnosis("cd_cid", study.rules).alias("desc_doenca"),
                   attributable_fraction("cd_cid", study.rules).alias("nu_fap")))
    fac = (facility_states(staged, population)
           .select(F.col("CNES").alias("cd_cnes"), "no_uf").distinct())
    return {"calendar": cal, "locality": locality_members(staged, population),
            "patient": pat, "diagnosis": dia, "facility": fac}


def _same(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``cols`` where NULL matches NULL (a state can be NULL)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how)


def add_members(spark: SparkSession, path: str, key: str, natural: list[str],
                candidates: DataFrame) -> DataFrame:
    """Append candidates not yet in the dimension, numbered after its largest key."""
    if exists(spark, path):
        current = spark.read.parquet(path)
        fresh = candidates.join(current, _same(candidates, current, natural), "left_anti")
        offset = current.agg(F.max(key)).first()[0] or 0
    else:
        fresh, offset = candidates, 0
    fresh = _snapshot(fresh)
    keyed = surrogate_keys(fresh, key, natural)
    keyed = keyed.withColumn(key, F.col(key) + F.lit(offset))
    keyed.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def stored_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(os.path.join(folder, t))
            for n, (t, _, _) in DIMENSION_SPECS.items()}


def staging_path(folder: str) -> str:
    return os.path.join(folder, "raw_sih")


def fact_path(folder: str) -> str:
    return os.path.join(folder, "f_internacao")


def _facilities_path(folder: str) -> str:
    return os.path.join(folder, "facilities")


def _facilities(spark: SparkSession, folder: str) -> DataFrame:
    """The facility members that the latest complete fact write noted."""
    path, last = _facilities_path(folder), versioned.next_version(spark, fact_path(folder)) - 1
    noted = [int(name) for name in file_names(spark, path) if name.isdigit() and int(name) <= last]
    if not noted:
        raise ValueError(f"{folder} holds no fact per facility code: load its files into a new folder")
    return spark.read.parquet(os.path.join(path, str(max(noted))))


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored admission fact: each month's current version."""
    by_code = versioned.read_current(spark, fact_path(folder), FACT_KEY, StructType.fromDDL(FACT_BY_CODE))
    return copied_to_members(by_code, stored_dimensions(spark, folder)["locality"], _facilities(spark, folder))


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    return versioned.read_current(spark, staging_path(folder), BATCH,
                                  schemas.STAGED_ADMISSIONS).select(
        *[c for c in schemas.STAGED_ADMISSIONS.fieldNames()])


def _reported_months(rows: DataFrame) -> DataFrame:
    return (rows.select(cast_blank_safe("ANO_CMPT", "int").alias("nu_ano"),
                        cast_blank_safe("MES_CMPT", "int").alias("nu_mes"))
            .na.drop().distinct())


def _active_facilities(staged: DataFrame, population: DataFrame) -> DataFrame:
    return (facility_states(staged, population)
            .select(F.col("CNES").alias("cd_cnes"), "no_uf").distinct())


def _snapshot(df: DataFrame) -> DataFrame:
    """Freeze ``df`` in the checkpoint folder.

    A cache would not do: writing to a table's path drops cached plans that read it, and
    these snapshots must keep showing the table as it was before the write.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _months_before(spark: SparkSession, folder: str, landed: DataFrame) -> DataFrame:
    """The months that replaced batches report.

    They are kept under the number of the fact write to come: a rerun after a stop finds them
    there, although staging has moved on.
    """
    write = versioned.next_version(spark, fact_path(folder))
    months = os.path.join(folder, "pending", str(write), "months")
    offered = landed.select(*BATCH).distinct()
    (_reported_months(read_staged(spark, folder).join(offered, BATCH, "left_semi"))
     .write.mode("append").parquet(months))
    return spark.read.schema("nu_ano int, nu_mes int").parquet(months).distinct()


def apply_landed(spark: SparkSession, folder: str, landed: DataFrame, population: DataFrame,
                 study: Study = SMOKING) -> None:
    """Apply landed admission rows (any files, any versions) to the stored star."""
    if versioned.has_ledger(spark, fact_path(folder)):
        _facilities(spark, folder)
    old_months = None
    if versioned.has_ledger(spark, staging_path(folder)):
        old_months = _months_before(spark, folder, landed)
    published = _snapshot(publish_batches(landed, staging_path(folder), study, by_batch=False))
    if published.isEmpty():
        return
    after = read_staged(spark, folder)
    touched = after.join(F.broadcast(published.select(*BATCH)), BATCH, "left_semi")
    months = _reported_months(touched)
    if old_months is not None:
        months = months.unionByName(old_months).distinct()

    dims = {}
    for name, cand in members(touched, population, study).items():
        table, key, natural = DIMENSION_SPECS[name]
        dims[name] = add_members(spark, os.path.join(folder, table), key, natural, cand)

    # no reader sees these before the fact write of this number is complete
    write = versioned.next_version(spark, fact_path(folder))
    (_null_safe(dims["facility"], _active_facilities(after, population), ["cd_cnes", "no_uf"], "left_semi")
     .write.mode("overwrite").parquet(os.path.join(_facilities_path(folder), str(write))))

    months = _snapshot(dims["calendar"].join(F.broadcast(months), ["nu_ano", "nu_mes"], "left_semi")
                       .select(F.col("sk_calendario").alias("Id_calendario"), "nu_ano", "nu_mes"))
    rows = (after.withColumn("nu_ano", cast_blank_safe("ANO_CMPT", "int"))
            .withColumn("nu_mes", cast_blank_safe("MES_CMPT", "int"))
            .join(F.broadcast(months), ["nu_ano", "nu_mes"], "left_semi")
            .drop("nu_ano", "nu_mes"))
    fact = admissions_by_code(rows, dims["calendar"], dims["patient"], dims["diagnosis"], study)
    # a write without months counts too, as it can bring new facilities
    no_month = spark.range(1).select(F.lit(None).cast("long").alias("Id_calendario"))
    versioned.write_versions(fact, months.select("Id_calendario").unionByName(no_month),
                             fact_path(folder), FACT_KEY)
