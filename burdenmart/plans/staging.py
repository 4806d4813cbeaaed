"""Staging jobs: admission files to ``raw_sih`` and population responses to ``raw_ibge``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenmart import schemas
from burdenmart.operators.filters import any_code_predicate, stamp_load_time
from burdenmart.sources.admissions import latest_versions_only
from burdenmart.sources.population import explode_elements, latest_successful
from burdenmart.sources.tables import overwrite_partitions, replace_table
from burdenmart.study import SMOKING, Study

STAGED_COLUMNS = list(schemas.SOURCE_COLUMNS) + list(schemas.BATCH_COLUMNS)


def diagnosis_kept(df: DataFrame, study: Study = SMOKING):
    """Predicate of the staging filter: principal or secondary code has a study prefix."""
    return any_code_predicate(df, "DIAG_PRINC", ["DIAG_SECUN"], study.prefixes)


def kept_by_diagnosis(landed: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Landed rows of each batch's latest file version that the diagnosis filter keeps.

    All landed columns stay, so reports can read source columns that staging drops.
    """
    return latest_versions_only(landed).filter(diagnosis_kept(landed, study))


def stage_admissions(landed: DataFrame, study: Study = SMOKING,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Stage landed admission records: the latest version of each batch, the 18 source
    columns unchanged, rows whose principal or secondary diagnosis has a study prefix,
    plus the batch columns and the load time ``data_carga``.

    One pass over the records with no shuffle: the prefix filter is pushed into the scan
    and the latest-version filter is a semi join against a broadcast list of batches.
    """
    kept = kept_by_diagnosis(landed, study)
    return stamp_load_time(kept.select(*STAGED_COLUMNS), load_time)


def write_staged_admissions(staged: DataFrame, path: str) -> None:
    """Write staging partitioned by batch; a rerun or a re-sent version replaces its batch."""
    overwrite_partitions(staged, path, list(schemas.BATCH_COLUMNS))


def stage_population(responses: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Stage population responses: the latest successful response per period list, its
    JSON body exploded to one row per element, the header element dropped.

    A chosen body that is not a JSON array of objects fails the job.
    """
    chosen = latest_successful(responses)
    elements = explode_elements(chosen, strict=True).drop("pos")
    return stamp_load_time(elements, load_time)


def write_staged_population(staged: DataFrame, path: str) -> None:
    """Replace the population staging table as a whole."""
    replace_table(staged, path)


def batch_audit(landed: DataFrame, study: Study = SMOKING) -> DataFrame:
    """Rows read and rows kept by the diagnosis filter for every landed file.

    Superseded versions are included. One aggregation with a map-side partial count.
    """
    kept = diagnosis_kept(landed, study)
    return (landed.groupBy("src_file")
            .agg(F.max("state").alias("state"),
                 F.max("batch_year").alias("batch_year"),
                 F.max("batch_month").alias("batch_month"),
                 F.max("file_version").alias("file_version"),
                 F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(F.coalesce(kept, F.lit(False))).alias("rows_kept")))
