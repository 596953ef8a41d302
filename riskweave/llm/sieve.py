"""A fixed-size filter of keys, small enough to broadcast at any data size.

The sieve holds one bit per hash value: ``SLOTS`` rows of 64 bits, at most
4 MB, whatever the number of keys.  Rows that pass may be false positives, so
callers follow with an exact join; rows that fail are certainly not among the
keys and needn't be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18


def _slot(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(SLOTS - 1))


def _bit(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 58).cast("int")


def build(keys: DataFrame, key: str) -> DataFrame:
    """The sieve of all values in column ``key``."""
    bits = keys.select(_slot(F.col(key)).alias("_slot"), _bit(F.col(key)).alias("_bit"))
    return bits.groupBy("_slot").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))


def split(rows: DataFrame, key: str, sieve: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a key in the sieve, and those that certainly don't."""
    marked = rows.withColumn("_slot", _slot(F.col(key))).join(F.broadcast(sieve), "_slot", "left")
    hit = F.coalesce(F.getbit(F.col("_bits"), _bit(F.col(key))) == 1, F.lit(False))
    return tuple(marked.where(test).drop("_slot", "_bits") for test in (hit, ~hit))
