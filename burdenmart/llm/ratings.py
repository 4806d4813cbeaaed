"""The bounded sample of labelled documents that a classifier is trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, in a random but fixed choice.

    The labels are ordered by a hash of their doc_id, so the same tables give the same sample.
    Labels without a doc_id or value are ignored; of several labels for one document the lowest
    counts. ``limit`` bounds the broadcast, and no text is shuffled.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("_doc"),
                            F.col(label).cast("int").alias("_label")).dropna()
              .orderBy(F.xxhash64("_doc"), "_doc").limit(limit)
              .groupBy("_doc").agg(F.min("_label").alias("label")))
    return (documents.select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc")).select("text", "label"))
