"""The admission fact kept current as admission files land (Structured Streaming).

Each micro-batch of landed files is applied to a stored star with
:func:`burdenmart.plans.refresh.apply_landed`; a replayed micro-batch publishes the same
rows again, so nothing is lost or doubled. Offsets and commits live in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from burdenmart.plans.refresh import apply_landed
from burdenmart.streaming.ingest import landed_stream
from burdenmart.study import SMOKING, Study


def fact_stream(spark: SparkSession, landing: str, folder: str, checkpoint: str,
                population: DataFrame, study: Study = SMOKING,
                files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Start keeping the star in ``folder`` current with the files landing in ``landing``."""
    def each(batch: DataFrame, _epoch: int) -> None:
        apply_landed(spark, folder, batch, population, study)

    writer = (landed_stream(spark, landing, files_per_trigger).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
