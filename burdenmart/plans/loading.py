"""Loading a folder of landed admission files of which some may be damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burdenmart.sources.admissions import BATCH, checked_files, read_sound_files
from burdenmart.sources.tables import saved
from burdenmart.streaming.ingest import publish_batches, read_staging
from burdenmart.study import SMOKING, Study

#: Group, state, year, month and version in the name of a landed file, e.g. RD_SP_2015_08_v1.
FILE_NAME = r"([A-Z]+_([A-Z]{2})_(\d{4})_(\d{2})_v(\d+))"


def load_sound_files(spark: SparkSession, landing: str, staging: str,
                     study: Study = SMOKING) -> DataFrame:
    """Stage the landed files in ``landing`` and say what became of each.

    A damaged file counts as not landed, so its batch keeps the highest version that can be read. A
    landed file stored in several parts is damaged if one of them is. Returns (src_file, state,
    batch_year, batch_month, file_version, status, rows_read, rows_staged) with the status staged,
    superseded or unreadable. Files are known by their names, as a damaged one tells nothing else.
    """
    def named(group: int, type_: str = "string"):
        return F.regexp_extract("file", FILE_NAME, group).cast(type_)

    parts = saved(checked_files(spark, landing).withColumn("src_file", named(1)), "checked-files")
    files = saved(
        parts.groupBy("src_file", named(2).alias("state"), named(3, "int").alias("batch_year"),
                      named(4, "int").alias("batch_month"), named(5, "int").alias("file_version"))
        .agg(F.when(F.count("rows") == F.count(F.lit(1)), F.sum("rows")).alias("rows_read")), "files")
    sound = files.filter("rows_read IS NOT NULL")
    publish_batches(read_sound_files(spark, landing, parts.join(sound, "src_file", "left_semi")),
                    staging, study, by_batch=False)

    latest = F.max(F.when(F.col("rows_read").isNotNull(), F.col("file_version"))).over(
        Window.partitionBy(*BATCH))
    status = (F.when(F.col("rows_read").isNull(), "unreadable")
              .when(F.col("file_version") < F.col("latest"), "superseded").otherwise("staged"))
    staged = read_staging(spark, staging).groupBy(*BATCH).agg(F.count(F.lit(1)).alias("staged"))
    return (files.withColumn("latest", latest).withColumn("status", status).join(staged, BATCH, "left")
            .select("src_file", *BATCH, "file_version", "status", "rows_read", F.when(
                F.col("status") == "staged", F.coalesce("staged", F.lit(0))).otherwise(0)
                .cast("long").alias("rows_staged")))
