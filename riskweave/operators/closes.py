"""The day-close table: latest delivered value per instrument and trade date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.sources.quotes import is_finite

CLOSE_COLUMNS = ("instrument_id", "trade_date", "value", "seq", "received_at")


def close_rows(quotes: DataFrame) -> DataFrame:
    """Valid deliveries in the shape of the day-close table."""
    return quotes.where(is_finite("adj_close")).select(
        "instrument_id", "trade_date", F.col("adj_close").alias("value"), "seq", "received_at")


def merge_day_closes(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert close rows: per (instrument, trade date) the largest ``seq`` wins.

    ``max`` of a struct led by ``seq`` is associative, commutative and
    idempotent, so batches merge in any order, replays change nothing, and
    the reduction runs map-side before the shuffle.
    """
    rows = batch.select(*CLOSE_COLUMNS)
    if current is not None:
        rows = current.select(*CLOSE_COLUMNS).unionByName(rows)
    best = F.max(F.struct("seq", "value", "received_at")).alias("_b")
    return rows.groupBy("instrument_id", "trade_date").agg(best).select(
        "instrument_id", "trade_date", F.col("_b.value").alias("value"),
        F.col("_b.seq").alias("seq"), F.col("_b.received_at").alias("received_at"))
