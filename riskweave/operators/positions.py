"""Holdings: restated position snapshots reduced to the latest quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_KEY = ("portfolio_id", "instrument_id", "as_of")
#: Days that are summed side by side, in one row.
BLOCK_DAYS = 32


def latest_positions(positions: DataFrame) -> DataFrame:
    """One row per (portfolio, instrument, snapshot date): the latest restatement.

    The latest ``updated_at`` wins, then the larger ``position_id``.  Exact
    repeats count once.  Reducing with ``max`` of a struct is associative and
    commutative, so merging batches in any order gives the same table, and
    the reduction runs map-side before the shuffle.
    """
    best = F.max(F.struct("updated_at", "position_id", "quantity")).alias("_best")
    return positions.groupBy(*POSITION_KEY).agg(best).select(
        *POSITION_KEY,
        F.col("_best.position_id").alias("position_id"),
        F.col("_best.quantity").alias("quantity"),
        F.col("_best.updated_at").alias("updated_at"),
    )


def merge_positions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of position rows into a keyed holdings table."""
    cols = [*POSITION_KEY, "position_id", "quantity", "updated_at"]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    return latest_positions(rows)


def holdings(latest: DataFrame, portfolio_id: int, as_of) -> DataFrame:
    """``(instrument_id, quantity)`` of one portfolio at one snapshot, nulls read as 0."""
    return latest.where(
        (F.col("portfolio_id") == F.lit(int(portfolio_id))) & (F.col("as_of") == F.lit(as_of).cast("date"))
    ).select("instrument_id", F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"))


def daily_sums(changes: DataFrame, held: DataFrame, group: list[str], keys: list[str], change: str) -> DataFrame:
    """Sum of ``quantity * change`` per ``group`` of holdings, ``keys`` of changes and ``date``, as ``pnl``.

    ``changes`` has ``(instrument_id, *keys, date, change)`` and ``held``
    ``(*group, instrument_id, quantity)``.  ``BLOCK_DAYS`` days share a row, so
    the join makes far fewer rows and the sums need far less memory than with
    a row for every day.  Days without a change have no row.
    """
    days = [f"_{k}" for k in range(BLOCK_DAYS)]
    slot = F.pmod(F.unix_date("date"), F.lit(BLOCK_DAYS))
    placed = changes.select("instrument_id", *keys, (F.unix_date("date") - slot).alias("_block"), slot.alias("_slot"), change)
    blocks = placed.groupBy("instrument_id", *keys, "_block").agg(
        *(F.sum(F.when(F.col("_slot") == k, F.col(change))).alias(day) for k, day in enumerate(days)))
    sums = blocks.join(held, "instrument_id").groupBy(*group, *keys, "_block").agg(
        *(F.sum(F.col("quantity") * F.col(day)).alias(day) for day in days))
    dated = F.array(*(F.struct(F.date_from_unix_date(F.col("_block") + k).alias("date"), F.col(day).alias("pnl"))
                      for k, day in enumerate(days)))
    return sums.select(*group, *keys, F.inline(dated)).where("pnl is not null")
