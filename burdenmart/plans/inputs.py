"""Where the study's raw inputs live: one Parquet table per input in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from burdenmart.sources.admissions import read_landed_admissions, read_source_files
from burdenmart.sources.population import read_population_responses

ADMISSIONS_TABLE = "admission_records"
POPULATION_TABLE = "population_responses"
SOURCE_FILES_TABLE = "source_files"
PATIENT_LINKS_TABLE = "patient_links"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def landed_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed_admissions(spark, table_path(folder, ADMISSIONS_TABLE))


def population_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_population_responses(spark, table_path(folder, POPULATION_TABLE))


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_files(spark, table_path(folder, SOURCE_FILES_TABLE))


def patient_links(spark: SparkSession, folder: str) -> DataFrame:
    """(N_AIH, patient_id): the patient of each admission record number."""
    return spark.read.schema("N_AIH string, patient_id long").parquet(
        table_path(folder, PATIENT_LINKS_TABLE))
