"""Landed admission files: reading them, choosing each batch's latest version, the file listing."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart import schemas
from burdenmart.sources.tables import saved

BATCH = list(schemas.BATCH_COLUMNS)


def read_landed_admissions(spark: SparkSession, path: str) -> DataFrame:
    """Read landed admission records with an explicit all-text schema.

    Every source value stays text, so leading zeros and padding survive. Files that can't be opened
    are left out (:func:`checked_files` names them); a file that turns out to be damaged later on
    fails the job instead of losing rows.
    """
    return _read(spark, path, _rows_by_file(_reader(spark, ignore=True).parquet(path)))


def _reader(spark: SparkSession, ignore: bool = False):
    return spark.read.schema(schemas.LANDED_ADMISSIONS).option("ignoreCorruptFiles", ignore)


def _rows_by_file(rows: DataFrame, *counts: Column) -> DataFrame:
    """(file, rows, ...). Without further counts only the files' footers are read."""
    return rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *counts)


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """(file, size_bytes) of the files under ``path``; their content is not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "[!_.]*").load(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("length").alias("size_bytes")))


def _read(spark: SparkSession, path: str, sound: DataFrame) -> DataFrame:
    """The records of the ``sound`` (file) files under ``path``; the whole path if none is damaged.

    The driver holds the names of the files if some are damaged, one for each landed file.
    """
    if _listed(spark, path).join(sound, "file", "left_anti").isEmpty():
        return _reader(spark).parquet(path)
    names = [unquote(r.file) for r in sound.select("file").collect()]
    if not names:
        return spark.createDataFrame([], schemas.LANDED_ADMISSIONS)
    return _reader(spark).option("basePath", path).parquet(*names)


def checked_files(spark: SparkSession, path: str, checks: int = 2) -> DataFrame:
    """(file, size_bytes, rows) of every landed file under ``path``; ``rows`` is NULL if it has none
    or can't be read to its end.

    All columns of all files are read. A file is sound if that gives as many rows as its footer
    names. What fails is read again, up to ``checks`` times in all, so that a passing fault of the
    storage doesn't count as damage.
    """
    listed = saved(_listed(spark, path), "landed-files")
    sound, left = None, listed
    for _ in range(checks):
        names = [unquote(r.file) for r in left.select("file").collect()] if sound else [path]
        if not names:
            break
        rows = _reader(spark, ignore=True).parquet(*names)
        read = F.xxhash64(*schemas.LANDED_ADMISSIONS.fieldNames())
        found = (_rows_by_file(rows, F.bit_xor(read).alias("read"))
                 .join(_rows_by_file(rows).withColumnRenamed("rows", "named"), "file")
                 # using the hash keeps its columns in the scan
                 .filter("rows = named AND read IS NOT NULL").select("file", "rows"))
        found = saved(found if sound is None else sound.unionByName(found), "sound-files")
        sound, left = found, listed.join(found, "file", "left_anti")
    return listed.join(sound, "file", "left")


def read_sound_files(spark: SparkSession, path: str, checked: DataFrame) -> DataFrame:
    """The landed records of the files that :func:`checked_files` found sound."""
    return _read(spark, path, checked.filter("rows IS NOT NULL"))


def scan_batches(df: DataFrame, states: Iterable[str] | None = None,
                 years: Iterable[int] | None = None,
                 months: Iterable[int] | None = None) -> DataFrame:
    """Restrict landed records to chosen states, batch years and batch months.

    On a source partitioned by ``state/batch_year/batch_month`` these are partition filters,
    so Spark lists and reads only the chosen folders.
    """
    cond = F.lit(True)
    if states is not None:
        cond = cond & F.col("state").isin(list(states))
    if years is not None:
        cond = cond & F.col("batch_year").isin(list(years))
    if months is not None:
        cond = cond & F.col("batch_month").isin(list(months))
    return df.filter(cond)


def latest_file_versions(landed: DataFrame) -> DataFrame:
    """(state, batch_year, batch_month, file_version) of each batch's highest landed version.

    Reads four columns only; the result has one row per batch, so it is bounded by the
    number of landed batches (states x months), not by the rows in them.
    """
    return landed.groupBy(*BATCH).agg(F.max("file_version").alias("file_version"))


def latest_versions_only(landed: DataFrame) -> DataFrame:
    """Keep only the rows of each batch's highest landed file version.

    The version table is tiny (one row per batch), so the semi join broadcasts it and the
    records are filtered in place without a shuffle.
    """
    latest = latest_file_versions(landed)
    return landed.join(F.broadcast(latest), BATCH + ["file_version"], "left_semi")


def read_source_files(spark: SparkSession, path: str) -> DataFrame:
    """The file listing of the source server, as landed."""
    return spark.read.schema(schemas.SOURCE_FILES).parquet(path)
