"""Ready-to-run jobs over a folder of raw input tables.

Each job takes a Spark session and the folder holding ``admission_records``,
``population_responses`` and ``source_files`` (one Parquet table each), runs the study's
staging and, where needed, the star of that folder, and returns its result as a DataFrame.
Jobs with a side effect (a written table) write under the session's work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.plans import analytics as A
from burdenmart.plans import flows as FL
from burdenmart.plans import history as H
from burdenmart.plans import inputs
from burdenmart.plans import integrity as I
from burdenmart.plans import models as M
from burdenmart.plans import patients as P
from burdenmart.plans import quality as Q
from burdenmart.plans import reports as R
from burdenmart.plans import staging as ST
from burdenmart.plans.study import run_regional_study as _run_regional_study
from burdenmart.plans.study import run_study as _run_study
from burdenmart.plans.study import staged_inputs, star_of
from burdenmart.sources.admissions import checked_files, read_sound_files
from burdenmart.sources.tables import new_run_dir, replace_table
from burdenmart.streaming.ingest import publish_batches, read_staging


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staged_inputs(spark, folder)[0]


def _population(spark: SparkSession, folder: str) -> DataFrame:
    return staged_inputs(spark, folder)[1]


# ---------------------------------------------------------------- staging

def stage_admissions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Stage admissions into a staging table partitioned by batch and return it.

    ``table`` is the folder of the staging table, a new one by default. In a table that exists
    every batch offered replaces its earlier rows, also when none of its rows are kept.
    Every landed file is read through first and damaged ones are left out whole. Beside the staging
    table stand ``batch_audit``, the rows read and kept per landed file, and ``files_without_rows``,
    the damaged or empty files.
    """
    out = table or new_run_dir(spark, "raw_sih")
    path = inputs.table_path(folder, inputs.ADMISSIONS_TABLE)
    checked = checked_files(spark, path)
    landed = read_sound_files(spark, path, checked)
    publish_batches(landed, os.path.join(out, "staging"))
    ST.batch_audit(landed).write.mode("overwrite").parquet(os.path.join(out, "batch_audit"))
    checked.filter("rows IS NULL").select("file", "size_bytes").write.mode("overwrite").parquet(
        os.path.join(out, "files_without_rows"))
    return read_staging(spark, os.path.join(out, "staging"))


def stage_population(spark: SparkSession, folder: str) -> DataFrame:
    """Stage population responses, replace the staging table, return it."""
    out = new_run_dir(spark, "raw_ibge")
    ST.write_staged_population(_population(spark, folder), out)
    return spark.read.parquet(out)


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows kept by the diagnosis filter for every landed file."""
    return ST.batch_audit(inputs.landed_admissions(spark, folder))


# ---------------------------------------------------------------- star

def build_dim_calendar(spark, folder):
    """Calendar dimension: reporting months seen in staging, keyed chronologically."""
    return star_of(spark, folder).calendar


def build_dim_locality(spark, folder):
    """Locality dimension: residence codes with name and state from population labels."""
    return star_of(spark, folder).locality


def build_dim_patient(spark, folder):
    """Patient-profile dimension: age, decoded sex and race, age band (35+)."""
    return star_of(spark, folder).patient


def build_dim_diagnosis(spark, folder):
    """Diagnosis dimension: principal codes with disease group and attributable fraction."""
    return star_of(spark, folder).diagnosis


def build_dim_facility(spark, folder):
    """Facility dimension: facility codes with the state of the hospital's municipality."""
    return star_of(spark, folder).facility


def build_fact_admissions(spark, folder):
    """Admission fact: admissions, deaths, days and attributable cost per five keys."""
    return star_of(spark, folder).admissions


def build_fact_population(spark, folder):
    """Population fact: yearly estimates copied to each calendar month and locality member."""
    return star_of(spark, folder).population_fact


def run_study(spark, folder):
    """Stage, build and publish the whole star; return the flagship overview."""
    return _run_study(spark, folder)


def run_regional_study(spark, folder):
    """The study for four states and finer diagnosis codes, each admission counted once."""
    return _run_regional_study(spark, folder)


def report_overview(spark, folder):
    """Admissions, deaths and attributable cost by disease group, with a total row."""
    return R.report_overview(star_of(spark, folder))


def report_severity(spark, folder):
    """Lethality and mean length of stay by disease group."""
    return R.report_severity(star_of(spark, folder))


def report_demographics(spark, folder):
    """Admissions, deaths and cost by sex, by age band and by race."""
    return R.report_demographics(star_of(spark, folder))


def report_geography(spark, folder):
    """Admission and mortality rates per 100,000 person-years by state and municipality."""
    return R.report_geography(star_of(spark, folder))


def report_per_capita(spark, folder):
    """Attributable cost per person-year by residence state and year."""
    return R.report_per_capita(star_of(spark, folder))


def report_trend(spark, folder):
    """Yearly totals and admission rate with the change from the previous year."""
    return R.report_trend(star_of(spark, folder))


def slice_star(spark, folder):
    """The dashboard slice for 2015-2017, residents of SP and MG, women, all groups."""
    return R.slice_star(star_of(spark, folder), years=range(2015, 2018), states=["SP", "MG"],
                        groups=[], sexes=["Feminino"], hospital_state=False)


def rates_by_state_year(spark, folder):
    """All headline measures per residence state and year."""
    return R.rates_by_state_year(star_of(spark, folder))


def person_years(spark, folder):
    """Person-years per residence state and year."""
    return R.person_years(star_of(spark, folder))


def yearly_change_by_group(spark, folder):
    """Year-over-year change of admissions and cost per disease group."""
    return R.yearly_change_by_group(star_of(spark, folder))


def rolling_12_month_admissions(spark, folder):
    """Trailing twelve-month admissions per residence state, month by month."""
    return R.rolling_12_month_admissions(star_of(spark, folder))


def seasonality_by_group(spark, folder):
    """Each disease group's admissions by month of year as a share of its total."""
    return R.seasonality_by_group(star_of(spark, folder))


def state_year_group_cube(spark, folder):
    """All subtotals over residence state, year and disease group."""
    return R.state_year_group_cube(star_of(spark, folder))


def top_facilities_by_cost(spark, folder):
    """The ten facility members with the highest attributable cost per state."""
    return R.top_facilities_by_cost(star_of(spark, folder))


def denormalized_admissions(spark, folder):
    """Flatten the admission fact, write it partitioned by year, return what was written."""
    flat = R.denormalized_admissions(star_of(spark, folder))
    out = new_run_dir(spark, "denormalized_admissions")
    R.write_denormalized(flat, out)
    return spark.read.parquet(out).select(*flat.columns)


def fact_key_integrity(spark, folder):
    """Fact keys that are NULL, unresolved, or repeated in their dimension."""
    return I.fact_key_integrity(star_of(spark, folder))


def reconcile_staging_to_fact(spark, folder):
    """Eligible staged rows against fact admissions per year."""
    return I.reconcile_staging_to_fact(star_of(spark, folder))


# ---------------------------------------------------------------- quality

def batch_status_report(spark, folder):
    """Each listed source file as loaded, superseded or missing."""
    return Q.batch_status_report(inputs.source_files(spark, folder),
                                 inputs.landed_admissions(spark, folder))


def late_rows_report(spark, folder):
    """Rows reporting a month other than their batch month, by months of lag."""
    return Q.late_rows_report(inputs.landed_admissions(spark, folder))


def duplicate_records_report(spark, folder):
    """Exact repeated rows and repeated record numbers per landed file."""
    return Q.duplicate_records_report(inputs.landed_admissions(spark, folder))


def field_completeness_by_year(spark, folder):
    """Null, blank and padded values of every source column per batch year."""
    return Q.field_completeness_by_year(inputs.landed_admissions(spark, folder))


def cohort_funnel(spark, folder):
    """Rows landed, kept, eligible and eligible with a record number per batch year."""
    return Q.cohort_funnel(inputs.landed_admissions(spark, folder))


def quarantine_invalid_staged(spark, folder):
    """Write passing rows to a clean staging table and quarantined rows with reasons;
    return the quarantined rows."""
    passing, quarantined = Q.quarantine_invalid_staged(_staged(spark, folder))
    base = new_run_dir(spark, "quarantine")
    passing.write.mode("overwrite").parquet(os.path.join(base, "clean"))
    quarantined.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    return spark.read.parquet(os.path.join(base, "quarantine")).select(*quarantined.columns)


def secondary_only_share(spark, folder):
    """Staged rows admitted only by their secondary diagnosis, per reporting year."""
    return Q.secondary_only_share(_staged(spark, folder))


def locality_label_conflicts(spark, folder):
    """Municipality codes whose population labels differ between elements."""
    return Q.locality_label_conflicts(_population(spark, folder))


def facility_state_conflicts(spark, folder):
    """Facilities seen under hospital municipalities of two or more states."""
    staged, population = staged_inputs(spark, folder)
    return Q.facility_state_conflicts(staged, population)


def unmatched_residence_codes(spark, folder):
    """Residence codes with no population element."""
    staged, population = staged_inputs(spark, folder)
    return Q.unmatched_residence_codes(staged, population)


def population_quality_report(spark, folder):
    """Usable, sentinel, missing and other population values per year."""
    return Q.population_quality_report(_population(spark, folder))


def population_revisions(spark, folder):
    """Values revised between the last two valid responses of each period list."""
    return Q.population_revisions(inputs.population_responses(spark, folder))


def population_by_state_year(spark, folder):
    """Population per state and year from staged elements, with growth."""
    return Q.population_by_state_year(_population(spark, folder))


# ---------------------------------------------------------------- analyses

def travel_share_by_municipality(spark, folder):
    """Share of admissions treated in another municipality, and the main destination."""
    return A.travel_share_by_municipality(_staged(spark, folder))


def patient_flow_matrix(spark, folder):
    """Admissions by hospital file state and residence state code, with shares."""
    return A.patient_flow_matrix(_staged(spark, folder))


def icu_days_by_group(spark, folder):
    """Intensive-care days by disease group and reporting year."""
    return A.icu_days_by_group(inputs.landed_admissions(spark, folder))


def cost_quantiles_by_group(spark, folder):
    """Exact median, 90th and 99th percentile and mean amount paid per disease group."""
    return A.cost_quantiles_by_group(_staged(spark, folder))


def approx_cost_quantiles(spark, folder):
    """One-pass approximate percentiles of the amount paid per disease group."""
    return A.approx_cost_quantiles(_staged(spark, folder))


def stay_length_histogram(spark, folder):
    """Length-of-stay buckets of eligible admissions per disease group."""
    return A.stay_length_histogram(_staged(spark, folder))


def cost_per_stay_day(spark, folder):
    """Amount paid per day of stay by reporting year and disease group."""
    return A.cost_per_stay_day(_staged(spark, folder))


def lethality_by_facility(spark, folder):
    """Lethality of facilities with at least 50 eligible admissions, ranked."""
    return A.lethality_by_facility(_staged(spark, folder))


def attributable_vs_total_cost(spark, folder):
    """Amount paid against its attributable part by year and disease group."""
    return A.attributable_vs_total_cost(_staged(spark, folder))


def procedure_mix_by_group(spark, folder):
    """The five most frequent procedures per disease group."""
    return A.procedure_mix_by_group(inputs.landed_admissions(spark, folder))


def stay_continuations(spark, folder):
    """Record numbers presented in two or more reporting months, linked into stays."""
    return A.stay_continuations(_staged(spark, folder))


def smoothed_municipal_rates(spark, folder):
    """Municipal admission rates shrunk toward the national rate (empirical Bayes)."""
    staged, population = staged_inputs(spark, folder)
    return A.smoothed_municipal_rates(staged, population)


def approx_distinct_records_per_batch(spark, folder):
    """Staged rows and approximate distinct record numbers per batch."""
    return A.approx_distinct_records_per_batch(_staged(spark, folder))


def approx_facility_catchment(spark, folder):
    """Admissions and approximate distinct residence municipalities per facility."""
    return A.approx_facility_catchment(_staged(spark, folder))


def approx_heavy_facilities(spark, folder):
    """Facilities holding at least 1 % of their state's staged admissions."""
    return A.approx_heavy_facilities(_staged(spark, folder))


def audit_sample_by_batch(spark, folder):
    """Draw the one-percent audit sample, write it per batch, return what was written."""
    sample = A.audit_sample_by_batch(ST.kept_by_diagnosis(inputs.landed_admissions(spark, folder)))
    out = new_run_dir(spark, "audit_sample")
    A.write_audit_sample(sample, out)
    return spark.read.parquet(out).select(*sample.columns)




# ---------------------------------------------------------------- flow graph

def health_regions_by_flow(spark, folder):
    """Regions: connected components of flows of at least 20 admissions."""
    return FL.health_regions_by_flow(_staged(spark, folder))


def referral_centrality(spark, folder):
    """PageRank of municipalities over the residence-to-hospital flow graph."""
    return FL.referral_centrality(_staged(spark, folder))


# ---------------------------------------------------------------- models

def death_risk_model(spark, folder):
    """Death-risk model trained on 2011-2019, scored on later years."""
    return M.death_risk_model(_staged(spark, folder), new_run_dir(spark, "death_risk_model"))


def stay_length_model(spark, folder):
    """Length-of-stay model trained on 2011-2019, scored on later years."""
    return M.stay_length_model(_staged(spark, folder), new_run_dir(spark, "stay_length_model"))


def municipality_rate_clusters(spark, folder):
    """Clusters of residence municipalities by admission rate per disease group."""
    star = star_of(spark, folder)
    fact = R.admissions_with(star, "locality", "diagnosis")
    adm = fact.groupBy("cd_municipio", "desc_doenca").agg(R.total_admissions())
    py = (R.member_years(star).join(star.locality, F.col("Id_localidade") ==
                                    F.col("sk_localidade"))
          .groupBy("cd_municipio").agg(F.sum("person_years").alias("person_years")))
    rates = adm.join(py.filter(F.col("person_years") > 0), "cd_municipio")
    return M.municipality_rate_clusters(rates)


def admissions_forecast(spark, folder):
    """Monthly attributable admissions and cost per residence state, next twelve months."""
    star = star_of(spark, folder)
    monthly = (R.admissions_with(star, "locality", "calendar")
               .withColumnRenamed("no_uf_locality", "no_uf")
               .groupBy("no_uf", "nu_ano", "nu_mes").agg(R.total_admissions(), R.total_cost()))
    return M.admissions_forecast(monthly)


def cost_anomaly_flags(spark, folder):
    """Admissions with an unusual amount for their group, age band and stay."""
    return M.cost_anomaly_flags(_staged(spark, folder))


# ---------------------------------------------------------------- label history and patients

def build_dim_locality_history(spark, folder, table=None):
    """Locality dimension with years of validity: one label per municipality and year. ``table``
    is the folder to replace, a new one by default."""
    table = table or new_run_dir(spark, "d_localidade_historia")
    replace_table(H.locality_history(_population(spark, folder)), table)
    return spark.read.parquet(table)


def municipal_burden_by_valid_label(spark, folder):
    """Admissions, deaths, cost and population per year and municipality under its label then."""
    return H.municipal_burden(*staged_inputs(spark, folder))


def readmissions_by_group(spark, folder):
    """Share of admissions followed by another of the same patient within 30 days, by group."""
    return P.readmissions_by_group(inputs.landed_admissions(spark, folder),
                                   inputs.patient_links(spark, folder))


def daily_bed_occupancy(spark, folder):
    """Beds that the study's patients occupy per state and day."""
    return P.daily_bed_occupancy(_staged(spark, folder))


def resent_file_changes(spark, folder):
    """Records added, removed or changed by re-sent admission files, with both amounts."""
    return P.resent_file_changes(inputs.landed_admissions(spark, folder))
