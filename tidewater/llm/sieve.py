"""A bitmap of fixed size that tells which rows may have a key of a given set.

Most keys of a corpus (text hashes, line hashes) occur once.  When only the
others matter, a bitmap of those keeps nearly all single ones out of the next
shuffle.  It is made and read by SQL functions, and its size does not depend
on the data: ``2 ** bits`` bits at most, so it can be broadcast.  With more
keys it lets more rows through, but never loses one of the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25  # 4 MB


def _slot(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << bits)) + 1


def bitmap_of(keys: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """The bitmap as rows of 4 KB, for :func:`may_match`."""
    slots = keys.select(_slot(F.col(column), bits).alias("slot"))
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_map"))


def may_match(rows: DataFrame, column: str, bitmap: DataFrame, bits: int = BITS) -> DataFrame:
    """The rows whose key may be among those of the bitmap (all that are, and few others)."""
    slot = _slot(F.col(column), bits)
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_map", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_part", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "_part")
    return found.where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns)
