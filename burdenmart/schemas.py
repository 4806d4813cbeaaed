"""Declared schemas of the landed inputs, the staging tables, the dimensions and the facts."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 18 columns of an admission record that staging keeps, in source order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "N_AIH", "UF_ZI", "ANO_CMPT", "MES_CMPT", "MUNIC_RES", "MUNIC_MOV", "SEXO", "NASC",
    "IDADE", "COD_IDADE", "RACA_COR", "DIAS_PERM", "MORTE", "DIAG_PRINC", "DIAG_SECUN",
    "VAL_TOT", "CNES", "DT_INTER",
)
# Source columns that staging drops but some reports read.
EXTRA_SOURCE_COLUMNS: tuple[str, ...] = ("UTI_MES_TO", "PROC_REA")
BATCH_COLUMNS: tuple[str, ...] = ("state", "batch_year", "batch_month")
LANDING_COLUMNS: tuple[str, ...] = ("src_file", "state", "batch_year", "batch_month",
                                    "file_version", "landed_at")

LANDED_ADMISSIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS + EXTRA_SOURCE_COLUMNS]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("batch_year", T.IntegerType()),
        T.StructField("batch_month", T.IntegerType()),
        T.StructField("file_version", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

STAGED_ADMISSIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
    + [
        T.StructField("state", T.StringType()),
        T.StructField("batch_year", T.IntegerType()),
        T.StructField("batch_month", T.IntegerType()),
        T.StructField("data_carga", T.TimestampNTZType()),
    ]
)

SOURCE_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_group", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("batch_year", T.IntegerType()),
    T.StructField("batch_month", T.IntegerType()),
    T.StructField("file_version", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

POPULATION_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("periods", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Fields of one element of a population API response, all text.
POPULATION_FIELDS: tuple[str, ...] = ("NC", "NN", "MC", "MN", "V", "D1C", "D1N", "D2C",
                                      "D2N", "D3C", "D3N")
POPULATION_ELEMENT = T.StructType([T.StructField(f, T.StringType()) for f in POPULATION_FIELDS])
POPULATION_BODY = T.ArrayType(POPULATION_ELEMENT)

DIM_CALENDAR = "sk_calendario bigint, nu_ano int, nu_mes int, no_mes string, nu_trimestre int"
DIM_LOCALITY = "sk_localidade bigint, cd_municipio string, no_municipio string, no_uf string"
DIM_PATIENT = ("sk_paciente bigint, nu_idade int, desc_sexo string, desc_raca string, "
               "desc_faixa_etaria string")
DIM_DIAGNOSIS = "sk_diagnostico bigint, cd_cid string, desc_doenca string, nu_fap decimal(3,2)"
DIM_FACILITY = "sk_estabelecimento bigint, cd_cnes string, no_uf string"
FACT_ADMISSIONS = ("Id_calendario bigint, Id_paciente bigint, Id_localidade bigint, "
                   "Id_diagnostico bigint, Id_estabelecimento bigint, qt_internacoes bigint, "
                   "qt_mortes bigint, qt_dias_permanencia bigint, vl_total decimal(15,2)")
FACT_POPULATION = "Id_calendario bigint, Id_localidade bigint, nu_populacao_estimada bigint"
FACT_KEYS: tuple[str, ...] = ("Id_calendario", "Id_paciente", "Id_localidade",
                              "Id_diagnostico", "Id_estabelecimento")


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL string such as ``"a bigint, b decimal(15,2)"``."""
    parts = re.split(r",(?![^()]*\))", ddl)
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    return [name for name, _ in ddl_fields(ddl)]
