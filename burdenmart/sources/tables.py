"""Writing and reading the library's own tables.

Tables are Parquet folders. A whole-table replace goes through Spark's overwrite; a batch
replace goes through dynamic partition overwrite, so a rerun of a batch replaces it instead
of appending and other batches stay as they are.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart import schemas


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none (a local run or a test), a fresh local folder is made and
    set as the checkpoint folder of this session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    folder = tempfile.mkdtemp(prefix="burdenmart-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job under the work folder, unique to the run."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage.

    Later scans of the result get column pruning, pushed filters and exact file-size
    statistics for join planning, which an in-memory cache would not give.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared work folder and read back.

    Later steps start from the files, so a lost executor costs no more than its running tasks.
    """
    return materialize(df, new_run_dir(df.sparkSession, name))


def files_state(spark: SparkSession, *paths: str) -> tuple[int, int | None]:
    """Number and checksum of the names, sizes and times of all files under ``paths``. It changes when a
    file lands, is replaced or goes; no content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "[!_.]*").load(list(paths)))
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)


def write_typed(df: DataFrame, path: str, ddl: str, max_records_per_file: int = 5_000_000) -> None:
    """Replace a table after casting every column to its declared type, in declared order."""
    typed = df.select(*[df[n].cast(t).alias(n) for n, t in schemas.ddl_fields(ddl)])
    (typed.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay (dynamic overwrite).

    A rebalance on the partition columns gathers each partition's rows into few tasks, so
    a partition is written as few files instead of one file per input task; adaptive
    execution splits a partition too large for one task and merges small ones.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def append_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append rows to a partitioned table; a rerun doubles its rows."""
    df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(
        *partition_cols).parquet(path)


def scan_sql(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
             partition_column: str | None = None, lower_bound: int | None = None,
             upper_bound: int | None = None, num_partitions: int | None = None,
             properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table or query result over JDBC.

    With ``partition_column`` and bounds the read is split into ``num_partitions`` range
    queries that run in parallel tasks instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_sql(df: DataFrame, url: str, table: str, ddl: str | None = None,
              batch_size: int = 50_000, properties: dict[str, str] | None = None) -> None:
    """Replace a database table over JDBC, in batches of ``batch_size`` rows per insert."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("batchsize", batch_size))
    if ddl is not None:
        writer = writer.option("createTableColumnTypes", ddl)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def _file_system(spark: SparkSession, path: str):
    """The file system of ``path`` (local, HDFS or object store) and the path in its terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, p = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
