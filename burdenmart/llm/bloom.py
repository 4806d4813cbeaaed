"""A blocked Bloom filter made of plain columns.

The filter is a table of at most ``blocks`` rows (block, bits), each holding 64 bits. A key
sets a few bits of one block, so a lookup is one hash join with a small broadcast table. Its
size is bounded by ``blocks`` whatever the number of keys; more keys only let more false
positives through, which the caller removes with an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 131,072 blocks of 64 bits: 1 MB of bits, about 2 MB as a broadcast table.
BLOCKS = 1 << 17

#: Bits that each key sets in its block.
BITS_PER_KEY = 5


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The key's bits, from five 6-bit parts of a second hash."""
    hashed = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """(block, bits) over the non-NULL values of ``key``; combined before the shuffle."""
    return (keys.filter(F.col(key).isNotNull())
            .groupBy(_block(F.col(key), blocks).alias("block"))
            .agg(F.bit_or(_mask(F.col(key))).alias("bits")))


def with_possible_hits(rows: DataFrame, key: Column, bloom: DataFrame, flag: str,
                       blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with a boolean ``flag``: false means the key is certainly not in the filter.

    ``bloom`` has at most ``blocks`` rows, which bounds the broadcast.
    """
    table = bloom.select(F.col("block").alias("_block"), F.col("bits").alias("_bits"))
    mask = _mask(key)
    return (rows.withColumn("_at", _block(key, blocks))
            .join(F.broadcast(table), F.col("_at") == F.col("_block"), "left")
            .withColumn(flag, F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False)))
            .drop("_at", "_block", "_bits"))
