"""Tables whose keyed slices are replaced by newer ones without deleting anything.

A versioned table is a Parquet folder partitioned by ``_version`` (one folder per write)
and a ledger of (key..., _rank, _version) rows that is only appended to. For each key the
current slice is the one whose ledger row has the highest ``_rank`` (for staging, the file
version), ties going to the latest write. Readers take each key's rows from the write its
current ledger row names.

A write of a slice with a higher or equal rank replaces the key's rows even when the new
slice is empty; a lower rank changes nothing. Data is written before the ledger, so a
failure in between leaves the previous slices current: no later write uses its number. A
replayed write only adds another, identical, slice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from burdenmart.sources.tables import file_names, path_exists

VERSION = "_version"
RANK = "_rank"


def _ledger(path: str) -> str:
    return os.path.join(path, "_ledger")


def _data(path: str) -> str:
    return os.path.join(path, "data")


def has_ledger(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, _ledger(path))


def current_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """(key..., _rank, _version) of every key's current slice, or None for a new table.

    One row per key: bounded by the number of keys (batches, calendar months).
    """
    if not has_ledger(spark, path):
        return None
    ledger = spark.read.parquet(_ledger(path))
    w = Window.partitionBy(*keys).orderBy(F.col(RANK).desc(), F.col(VERSION).desc())
    return (ledger.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1)
            .select(*keys, RANK, VERSION))


def next_version(spark: SparkSession, path: str) -> int:
    """A write id larger than every id in the ledger, the same until a write is complete."""
    if not has_ledger(spark, path):
        return 1
    top = spark.read.parquet(_ledger(path)).agg(F.max(VERSION)).first()[0]
    return (top or 0) + 1


def _unused_version(spark: SparkSession, path: str) -> int:
    """A write id that no earlier write has used, also none that stopped before its ledger rows."""
    used = [int(name.split("=")[1]) for name in file_names(spark, _data(path))
            if name.startswith(f"{VERSION}=")]
    return max([next_version(spark, path), *[u + 1 for u in used]])


def write_versions(df: DataFrame, slices: DataFrame, path: str, keys: list[str],
                   by_key: bool = False) -> int:
    """Write the rows of ``df`` as new slices for the keys listed in ``slices``.

    ``slices`` holds the keys being replaced, including keys whose new slice has no rows,
    with their ``_rank``; without a ``_rank`` column the write id is the rank, so the
    newest write wins. With ``by_key`` each key gets a folder of its own within the write, so
    readers of some keys skip the others. Returns the write id.
    """
    spark = df.sparkSession
    version = _unused_version(spark, path)
    if RANK not in slices.columns:
        slices = slices.withColumn(RANK, F.lit(version))
    folders = [VERSION, *keys] if by_key else [VERSION]
    rows = df.hint("rebalance", *keys) if by_key else df
    (rows.withColumn(VERSION, F.lit(version)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(_data(path)))
    (slices.select(*keys, RANK).withColumn(VERSION, F.lit(version))
     .write.mode("append").parquet(_ledger(path)))
    return version


def read_current(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The current rows: each key's rows from the write its current slice names.

    With a ``schema`` a table whose writes had no rows can be read too.
    """
    versions = current_versions(spark, path, keys)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(VERSION, IntegerType())]))
    data = reader.option("basePath", _data(path)).parquet(_data(path))
    if versions is None:
        return data.limit(0).drop(VERSION)
    return (data.join(F.broadcast(versions.drop(RANK)), keys + [VERSION], "left_semi")
            .drop(VERSION))
