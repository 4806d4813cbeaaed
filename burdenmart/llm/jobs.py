"""One ready-to-run job for each corpus operator: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenmart.llm.decontamination import with_benchmark_hits
from burdenmart.llm.grading import LEAST_PROBABILITY, fit_grades, graded
from burdenmart.llm.likelihood import judged
from burdenmart.llm.line_dedup import without_repeated_lines
from burdenmart.llm.packing import packed_sequences
from burdenmart.llm.secret_scan import KINDS, secrets
from burdenmart.llm.similarity_join import near_duplicate_components
from burdenmart.llm.toxicity import TOXIC, fit_toxicity, toxicity
from burdenmart.llm.warc import read_archives, write_archives
from burdenmart.llm.wrappers import extracted
from burdenmart.sources.tables import new_run_dir

#: The vocabulary that packing uses, in the folder of public tokenizers.
VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses to an earlier one, and a digest of what stays."""
    documents = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"))
    return without_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_components(_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    found = with_benchmark_hits(_table(spark, folder, "documents").select("doc_id", "text"),
                                _table(spark, folder, "benchmark"), "found")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"),
                        lambda total, s: total + s["end"] - s["start"])
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))


def vocabulary_file() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_sequences(_table(spark, folder, "documents"), vocabulary_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def quality_grades(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 junk, 1 readable but toxic, 2 readable."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2)).alias("grade"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of each document, and whether it is good enough to keep."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_grades(documents, quality_grades(_table(spark, folder, "labels")))
    found = documents.select("doc_id", graded(model).alias("found"))
    readable = F.get("found.tails", F.lit(0))
    return found.select("doc_id", F.col("found.expected").alias("expected_grade"),
                        readable.alias("p_readable"), (readable >= LEAST_PROBABILITY).alias("kept"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether quality rules keep it."""
    return judged(_table(spark, folder, "documents").select("doc_id", "text"),
                  _table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document. Every fourth document by a hash of its id is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, _table(spark, folder, "labels").filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
        F.col("found.sentences").alias("sentences"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: how many stand plainly, and where all of them lie."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = _table(spark, folder, "documents").select("doc_id", secrets().alias("found"))
    counts = [F.expr(f"CAST(size(filter(found.plain, s -> s.kind = '{kind}')) AS long) n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("found.plain"), 256).alias("base_sha256"),
                        listed("found.every").alias("spans"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extracted(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What new web archives of all pages hold: size and digest of each page's payload, and the
    page that it refers to if its payload is a copy."""
    def page_id(urn: str) -> Column:
        return F.nullif(F.regexp_extract(urn, r"^<urn:page:(-?\d*)", 1), F.lit("")).cast("long")

    archives = new_run_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))
