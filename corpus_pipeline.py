"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns what it keeps. Its result is written
as Parquet and read again as the next stage's docs. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.llm.decontamination import decontaminated
from burdenmart.llm.grading import fit_grades, good_enough
from burdenmart.llm.jobs import quality_grades, vocabulary_file
from burdenmart.llm.line_dedup import without_repeated_lines
from burdenmart.llm.packing import packed_sequences
from burdenmart.llm.similarity_join import near_duplicate_components
from burdenmart.sources.tables import saved


#: Bytes of texts that go to a Python worker at once; Spark's default is 64 MB.
BATCH_BYTES = 4 << 20


def _small_batches(spark: SparkSession) -> None:
    """Let tasks of this session pass texts to Python in small batches: several copies of a batch are
    in memory at a time, and documents are long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if it has that column, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality grades reject."""
    _small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.filter(good_enough(fit_grades(docs, quality_grades(labels))))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document has; every document stays."""
    _small_batches(spark)
    return _with_length(without_repeated_lines(docs).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, then content hash.

    Rows are told apart by numbers of their own, as ids may be missing or repeated. Rows without
    words are copies of each other if they have the same id.
    """
    _small_batches(spark)
    rows = saved(docs.select("*", F.monotonically_increasing_id().alias("_row")), "numbered-rows")
    groups = near_duplicate_components(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id", (F.col("n_shingles") == 0).alias("_blank"))
    own_id = F.when(F.col("_blank"), F.col("doc_id"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_content", "_row"))["_row"]
    kept = (rows.select("_row", "doc_id", F.xxhash64(*docs.columns).alias("_content"))
            .join(groups, "_row")
            .groupBy(own_id.alias("_id"), F.when(own_id.isNull(), F.col("component_id")).alias("_group"))
            .agg(first.alias("_row")).select("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that the benchmark also has; every document stays."""
    _small_batches(spark)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _with_length(decontaminated(docs, benchmark).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, laid into training sequences."""
    _small_batches(spark)
    return packed_sequences(docs, vocabulary_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the ``documents`` table to packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
