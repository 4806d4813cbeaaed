"""Batches that are overdue, reported as admission files land.

The clock is the latest landing time seen. Each micro-batch notes which batches arrived and when,
then reports the expected batches whose deadline the clock has passed without them. Both notes stand
in a folder of the micro-batch's number: one that is repeated after a stop writes the same rows again
and looks only at reports of earlier ones, so nothing is reported twice or forgotten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burdenmart.streaming.ingest import BATCH, days_after_month, landed_stream

GRACE_DAYS = 60
_ARRIVALS = "state string, batch_year int, batch_month int, first timestamp, last timestamp, write long"
_REPORTS = "state string, batch_year int, batch_month int, due_at timestamp, write long"


def _noted(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("basePath", folder).parquet(folder)


def report_overdue(landed: DataFrame, expected: DataFrame, folder: str, write: int,
                   grace_days: int = GRACE_DAYS) -> None:
    """Note the arrivals of micro-batch number ``write`` and report newly overdue batches.

    ``expected`` (state, batch_year, batch_month) may repeat batches. Notes have a row per batch.
    """
    spark = landed.sparkSession
    arrivals, reports = os.path.join(folder, "arrivals"), os.path.join(folder, "reports")
    (landed.groupBy(*BATCH).agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
     .write.mode("overwrite").parquet(os.path.join(arrivals, f"write={write}")))
    seen = _noted(spark, arrivals, _ARRIVALS)
    clock = seen.agg(F.unix_micros(F.max("last"))).first()[0]
    came = seen.groupBy(*BATCH).agg(F.min("first").alias("first"))
    due = days_after_month(F.col("batch_year"), F.col("batch_month"), grace_days)
    overdue = (expected.select(*BATCH).distinct().withColumn("due_at", due)
               .join(came, BATCH, "left").filter("first IS NULL OR first > due_at")
               .filter(F.unix_micros("due_at") < F.lit(clock))
               .select(*BATCH, "due_at"))
    if write > 0:
        before = _noted(spark, reports, _REPORTS).filter(F.col("write") < write)
        overdue = overdue.join(before, BATCH, "left_anti")
    overdue.write.mode("overwrite").parquet(os.path.join(reports, f"write={write}"))


def overdue_batches(spark: SparkSession, folder: str) -> DataFrame:
    """(state, batch_year, batch_month, due_at) of all batches reported so far, once each."""
    return _noted(spark, os.path.join(folder, "reports"), _REPORTS).select(*BATCH, "due_at")


def overdue_stream(spark: SparkSession, landing: str, expected: DataFrame, folder: str,
                   checkpoint: str, files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start reporting the ``expected`` batches that don't land in time in ``landing``."""
    def each(batch: DataFrame, write: int) -> None:
        report_overdue(batch, expected, folder, write)

    writer = (landed_stream(spark, landing, files_per_trigger).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# The overdue batches stated in SQL over all landed rows.
OVERDUE_BATCHES_SQL = f"""
SELECT state, batch_year, batch_month, due_at FROM (
  SELECT DISTINCT state, batch_year, batch_month, timezone('UTC', make_timestamp(
    batch_year, batch_month, 1, 0, 0, 0) + INTERVAL 1 MONTH + INTERVAL {GRACE_DAYS} DAY) AS due_at
  FROM source_files) e
WHERE due_at < (SELECT max(landed_at) FROM admission_records) AND NOT EXISTS (
  SELECT 1 FROM admission_records a WHERE a.state = e.state AND a.batch_year = e.batch_year
    AND a.batch_month = e.batch_month AND a.landed_at <= e.due_at)
"""
