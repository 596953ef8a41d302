"""Keyed tables updated in place, one hash bucket at a time.

A table is Parquet partitioned by ``bucket``.  An update reads only the
buckets its new rows touch, merges them with a reduction that is
associative, commutative and idempotent, and rewrites just those buckets
with dynamic partition overwrite.  Replaying a batch therefore changes
nothing.

The new buckets are first written in full beside the table, and a one-row
record says that they are complete.  A run that is stopped while it replaces
the old buckets may leave some of them missing; whoever uses the table next
finds the record and replaces them all again.  A table has one writer at a
time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import read_if_exists

BUCKETS = 64
#: Files after which ``insert`` rewrites a table, to one file a bucket, instead of adding more.
MOST_FILES = 64 * BUCKETS
#: States of a step, in the order that they are reached and sorted.
COMPLETE, REPLACED = "complete", "replaced"
STEPS = "step bigint, state string"


def bucket_of(key: str | Column, buckets: int = BUCKETS) -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame) -> list[int]:
    """Bucket ids present in ``rows``: at most ``BUCKETS`` integers."""
    return sorted(int(r[0]) for r in rows.select("bucket").distinct().collect())


def _log(spark: SparkSession, path: str, step: int, state: str) -> None:
    spark.createDataFrame([(step, state)], STEPS).coalesce(1).write.mode("append").parquet(f"{path}_steps")


def _last_step(spark: SparkSession, path: str) -> tuple[int, str]:
    log = read_if_exists(spark, f"{path}_steps", STEPS)
    last = log.agg(F.max(F.struct("step", "state")).alias("last")).first()["last"] if log is not None else None
    return (last.step, last.state) if last else (0, REPLACED)


def _swap(spark: SparkSession, path: str, step: int) -> None:
    """Puts the complete new buckets of a step in the place of the old ones."""
    spark.read.parquet(f"{path}_next").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("bucket").parquet(path)
    _log(spark, path, step, REPLACED)


def finish_update(spark: SparkSession, path: str) -> int:
    """Completes an update of the table that was stopped half-way; returns the number of its last step."""
    step, state = _last_step(spark, path)
    if state == COMPLETE:
        _swap(spark, path, step)
    return step


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """All rows of a keyed table, or None for a new one."""
    finish_update(spark, path)
    return read_if_exists(spark, path, schema)


def read_buckets(spark: SparkSession, path: str, schema: str, buckets: list[int]) -> DataFrame | None:
    """Rows of the given buckets (partition-pruned), or None for a new table."""
    table = read_keyed(spark, path, schema)
    if table is None:
        return None
    return table.where(F.col("bucket").isin(buckets))


def replace_buckets(df: DataFrame, path: str) -> None:
    """Rewrite exactly the buckets present in ``df``."""
    spark = df.sparkSession
    step = finish_update(spark, path) + 1
    # A bucket's rows are brought together first, or every task would write a file for every bucket.
    df.hint("rebalance", "bucket").write.mode("overwrite").parquet(f"{path}_next")
    _log(spark, path, step, COMPLETE)
    _swap(spark, path, step)


def upsert(spark: SparkSession, path: str, schema: str, rows: DataFrame,
           merge: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Merge ``rows`` (with a ``bucket`` column) into the table at ``path``.

    ``merge`` reduces a union of old and new rows to the table's rows.
    Returns the touched buckets.
    """
    buckets = touched_buckets(rows)
    if not buckets:
        return []
    current = read_buckets(spark, path, schema, buckets)
    both = rows if current is None else current.unionByName(rows.select(*current.columns))
    replace_buckets(merge(both), path)
    return buckets


def insert(spark: SparkSession, path: str, schema: str, rows: DataFrame) -> None:
    """Add those of ``rows`` (with a ``bucket`` column) that the table at ``path`` lacks, each once.

    Stored rows stay where they are, so a batch writes no more than it brings.
    If an insert was stopped half-way, repeating it adds the rest.
    """
    current = read_keyed(spark, path, schema)
    if current is not None and len(current.inputFiles()) > MOST_FILES:
        upsert(spark, path, schema, rows, lambda df: df.distinct())
        return
    both = rows.withColumn("_stored", F.lit(False))
    if current is not None:
        both = both.unionByName(current.withColumn("_stored", F.lit(True)))
    new = both.groupBy(*rows.columns).agg(F.max("_stored").alias("_stored")).where("not _stored").drop("_stored")
    new.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(path)
