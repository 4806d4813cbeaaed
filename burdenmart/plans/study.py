"""Running the whole study: stage, build the star, publish it, report on it."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from burdenmart.plans import inputs
from burdenmart.plans.reports import burden_by_state_and_group, report_overview
from burdenmart.plans.staging import stage_admissions, stage_population
from burdenmart.plans.star import TABLE_NAMES, Star, build_star
from burdenmart.sources.admissions import scan_batches
from burdenmart.sources.tables import files_state, materialize, new_run_dir, work_dir
from burdenmart.study import REGIONAL, SMOKING, Study

PUBLISHED_DIR = "published"

_STARS: dict[tuple, Star] = {}
_STAGED: dict[tuple, tuple[DataFrame, DataFrame]] = {}


def _inputs_key(spark: SparkSession, folder: str, study: Study) -> tuple:
    """Tells apart what an application has staged: by folder, study and the state of the input files."""
    tables = (inputs.ADMISSIONS_TABLE, inputs.POPULATION_TABLE)
    return (spark.sparkContext.applicationId, os.path.abspath(folder), study,
            files_state(spark, *[inputs.table_path(folder, name) for name in tables]))


def stage_inputs(spark: SparkSession, folder: str, study: Study = SMOKING,
                 load_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Lazy plans staging the admissions and the population responses in ``folder``.

    Only files of the study's states and batch years are read.
    """
    landed = scan_batches(inputs.landed_admissions(spark, folder), study.states, study.batch_years)
    staged = stage_admissions(landed, study, load_time)
    population = stage_population(inputs.population_responses(spark, folder), load_time)
    return staged, population


def staged_inputs(spark: SparkSession, folder: str, study: Study = SMOKING
                  ) -> tuple[DataFrame, DataFrame]:
    """Staged admissions and staged population of ``folder``, staged once per application
    and state of the input files.

    The first call writes both staging tables under the work folder; later calls read
    them back, so every analysis scans the staged columns it needs instead of re-reading
    the landed files and re-parsing the population responses.
    """
    key = _inputs_key(spark, folder, study)
    if key not in _STAGED:
        staged, population = stage_inputs(spark, folder, study)
        run = new_run_dir(spark, "staging")
        _STAGED[key] = (materialize(staged, os.path.join(run, TABLE_NAMES["staged"])),
                        materialize(population, os.path.join(run, TABLE_NAMES["population"])))
    return _STAGED[key]


def star_of(spark: SparkSession, folder: str, study: Study = SMOKING) -> Star:
    """The materialised star of the inputs in ``folder``, built once per Spark application and
    state of the input files.

    Reports of one application share it, as dashboards share one loaded model.
    """
    key = _inputs_key(spark, folder, study)
    if key not in _STARS:
        staged, population = staged_inputs(spark, folder, study)
        _STARS[key] = build_star(staged, population, new_run_dir(spark, "star"), study,
                                 copy_staging=False)
    return _STARS[key]


def published_star(spark: SparkSession, folder: str, warehouse: str, study: Study) -> Star:
    """Stage both inputs, build the five dimensions and the two facts in order and publish them.

    Every table of a run is written under ``<warehouse>/runs/<run id>/``; only when all
    of them are written is the run marked as published, and readers take the latest
    published run, so a failure in any step leaves the tables of earlier runs current.
    """
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + \
        uuid.uuid4().hex[:8]
    run_folder = os.path.join(warehouse, "runs", run_id)
    key = _inputs_key(spark, folder, study)
    staged, population = stage_inputs(spark, folder, study)
    star = build_star(staged, population, run_folder, study)
    publish_run(spark, warehouse, run_id)
    # Later reports of this application read the star just published.
    _STARS[key] = star
    _STAGED[key] = (star.staged, star.population)
    return star


def run_study(spark: SparkSession, folder: str, warehouse: str | None = None,
              study: Study = SMOKING) -> DataFrame:
    """Build and publish the study's star; return the flagship overview."""
    warehouse = warehouse or os.path.join(work_dir(spark), "warehouse")
    return report_overview(published_star(spark, folder, warehouse, study))


def run_regional_study(spark: SparkSession, folder: str, warehouse: str | None = None,
                       study: Study = REGIONAL) -> DataFrame:
    """Build and publish a regional study in a warehouse of its own, beside that of the main study;
    return its burden by residence state and disease group."""
    warehouse = warehouse or os.path.join(work_dir(spark), "warehouse-regional")
    return burden_by_state_and_group(published_star(spark, folder, warehouse, study))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish_run(spark: SparkSession, warehouse: str, run_id: str) -> None:
    """Mark a completed run as published by creating ``published/<run id>``.

    Markers are only ever added; the current run is the latest marked one, so a run that
    fails before its marker is never read.
    """
    fs, marker = _fs_path(spark, os.path.join(warehouse, PUBLISHED_DIR, run_id))
    fs.create(marker, False).close()


def current_run(spark: SparkSession, warehouse: str) -> str | None:
    """The latest published run id, or None before the first run."""
    fs, folder = _fs_path(spark, os.path.join(warehouse, PUBLISHED_DIR))
    if not fs.exists(folder):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(folder)]
    return max(names) if names else None


def published_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A table of the current run, by its warehouse name (e.g. ``f_internacao``)."""
    run_id = current_run(spark, warehouse)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {warehouse}")
    return spark.read.parquet(os.path.join(warehouse, "runs", run_id, name))


__all__ = ["run_study", "run_regional_study", "star_of", "stage_inputs", "staged_inputs", "published_table",
           "TABLE_NAMES"]
