"""Staging admission files continuously as they land.

The landing folder is read with the file stream source, oldest file first. Each
micro-batch stages its files by the batch staging rules and publishes, per batch (state,
year, month), the highest file version seen so far; a newer version replaces the batch's
rows and an older or repeated one changes nothing. Progress lives in the checkpoint, and
publishing is idempotent, so a restart at any point neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burdenmart import schemas
from burdenmart.operators.filters import stamp_load_time
from burdenmart.plans.staging import STAGED_COLUMNS, diagnosis_kept
from burdenmart.sources import versioned
from burdenmart.sources.tables import work_dir
from burdenmart.plans.star import _sql_list
from burdenmart.study import SMOKING, STUDY_PREFIXES, Study

BATCH = list(schemas.BATCH_COLUMNS)


def landed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Admission files landing in ``landing`` as a stream, oldest first."""
    reader = spark.readStream.schema(schemas.LANDED_ADMISSIONS).options(
        latestFirst="false", ignoreCorruptFiles="true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def publish_batches(rows: DataFrame, staging: str, study: Study = SMOKING,
                    load_time: dt.datetime | None = None, by_batch: bool = True) -> DataFrame:
    """Stage one micro-batch of landed rows into the versioned staging table.

    For every batch in ``rows`` the highest file version offered is staged if it is at
    least the batch's current version; its kept rows (possibly none) become the batch's
    rows. ``by_batch`` gives each batch a folder of its own. Returns (state, batch_year, batch_month, _rank) of the batches replaced.
    """
    spark = rows.sparkSession
    offered = rows.groupBy(*BATCH).agg(F.max("file_version").alias(versioned.RANK))
    current = versioned.current_versions(spark, staging, BATCH)
    if current is not None:
        newer = (offered.join(F.broadcast(current.select(
                     *BATCH, F.col(versioned.RANK).alias("_current"))), BATCH, "left")
                 .filter(F.col("_current").isNull()
                         | (F.col(versioned.RANK) >= F.col("_current")))
                 .drop("_current"))
    else:
        newer = offered
    work_dir(spark)
    newer = newer.checkpoint(eager=True)
    kept = (rows.withColumnRenamed("file_version", versioned.RANK)
            .join(F.broadcast(newer), BATCH + [versioned.RANK], "left_semi")
            .filter(diagnosis_kept(rows, study)))
    staged = stamp_load_time(kept.select(*STAGED_COLUMNS), load_time)
    versioned.write_versions(staged, newer, staging, BATCH, by_key=by_batch)
    return newer


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """The current staging table written by :func:`publish_batches`."""
    cur = versioned.read_current(spark, staging, BATCH, schemas.STAGED_ADMISSIONS)
    return cur.select(*STAGED_COLUMNS, "data_carga")


def ingest_stream(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                  study: Study = SMOKING, files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start the continuous staging of ``landing`` into ``staging``."""
    def each(batch: DataFrame, _epoch: int) -> None:
        publish_batches(batch, staging, study)

    writer = (landed_stream(spark, landing, files_per_trigger).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def days_after_month(year: Column, month: Column, days: int) -> Column:
    """00:00 UTC of the first day after a month, plus some days."""
    # plain arithmetic, because adding months or days follows the session's time zone
    next_month = F.make_timestamp((year + F.floor(month / 12)).cast("int"), month % 12 + 1,
                                  F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.timestamp_seconds(F.unix_seconds(next_month) + F.lit(days * 86_400))


def on_time_counts(rows: DataFrame, study: Study = SMOKING, grace_days: int = 90) -> DataFrame:
    """Kept rows by (state, reporting year, month) split into on-time and late.

    A row is on time when it landed before 00:00 UTC of the first day after its reporting
    month plus ``grace_days`` days. Works on a stream (as a stateful aggregation) or a batch.
    """
    year = F.nullif(F.trim("ANO_CMPT"), F.lit("")).cast("int")
    month = F.nullif(F.trim("MES_CMPT"), F.lit("")).cast("int")
    on_time = F.col("landed_at") < days_after_month(year, month, grace_days)
    kept = (rows.filter(diagnosis_kept(rows, study))
            .select("state", year.alias("year"), month.alias("month"), on_time.alias("_ok"))
            .filter(F.col("year").isNotNull() & F.col("month").isNotNull()))
    return kept.groupBy("state", "year", "month").agg(
        F.count_if(F.col("_ok")).alias("on_time_rows"),
        F.count_if(~F.col("_ok")).alias("late_rows"))


def on_time_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   study: Study = SMOKING, files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Keep ``output`` equal to the on-time/late counts of every file landed so far.

    The aggregation state is kept in the checkpoint; each micro-batch replaces ``output``
    with the complete, updated counts (groups are states x months, a bounded set).
    """
    def each(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    counts = on_time_counts(landed_stream(spark, landing, files_per_trigger), study)
    writer = (counts.writeStream.outputMode("complete").foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# The on-time counts stated in SQL over every landed row, all file versions counted.
ON_TIME_COUNTS_SQL = f"""
SELECT state, year, month,
  count(*) FILTER (WHERE landed_at < timezone('UTC', make_timestamp(year, month, 1, 0, 0, 0)
                     + INTERVAL 1 MONTH + INTERVAL 90 DAY)) AS on_time_rows,
  count(*) FILTER (WHERE NOT (landed_at < timezone('UTC', make_timestamp(year, month, 1, 0, 0, 0)
                     + INTERVAL 1 MONTH + INTERVAL 90 DAY))) AS late_rows
FROM (SELECT state, landed_at, CAST(nullif(trim(ANO_CMPT), '') AS INTEGER) AS year,
        CAST(nullif(trim(MES_CMPT), '') AS INTEGER) AS month
      FROM admission_records
      WHERE substr(DIAG_PRINC, 1, 3) IN ({_sql_list(STUDY_PREFIXES)})
         OR substr(DIAG_SECUN, 1, 3) IN ({_sql_list(STUDY_PREFIXES)})) t
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
"""
