"""Dense surrogate keys and size-checked broadcast joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burdenmart.sources.tables import saved

# Dimensions up to this many rows are broadcast to the fact's tasks; larger ones are joined
# by shuffle, where adaptive execution can still split skewed keys.
BROADCAST_MAX_ROWS = 2_000_000

# Mask of the bits of monotonically_increasing_id that count rows within a partition.
LOW_33 = (1 << 33) - 1


def surrogate_keys(df: DataFrame, name: str, order_by: Sequence[str]) -> DataFrame:
    """Prepend dense keys 1..N ordered by ``order_by`` (NULLs last), as ``bigint``.

    The numbering is distributed: the members are range-partitioned on the ordering and sorted
    within each partition, so partition p holds only members before those of p + 1. Each
    row's position inside its partition comes from ``monotonically_increasing_id`` (whose
    low 33 bits count rows within the partition); the per-partition row counts (one row per
    partition) are turned into starting offsets and broadcast back. No step sends all
    members to one task. The numbered partitions are saved first, so the counts and
    the positions come from the same rows even if a task is recomputed. Ordering by every
    key attribute makes the keys stable across reloads of the same input.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(LOW_33))))
    ranged = saved(ranged, "keys")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), "_pid")
    return keyed.select((F.col("_offset") + F.col("_pos") + 1).cast("long").alias(name),
                        *df.columns)


def broadcast_if_bounded(dim: DataFrame, rows: int | None,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose counted size is within ``max_rows``.

    ``rows`` is the member count measured when the dimension was materialised; without
    it, no hint is given and Spark decides from its own size statistics.
    """
    if rows is not None and rows <= max_rows:
        return F.broadcast(dim)
    return dim
