"""Incremental business-day panel, returns and realised P&L.

Quotes arrive in any order and late.  The store keeps, per instrument and
trade date, the first and last delivery in ``(seq, value)`` order; that is
all the panel needs (the last row of a day wins, and the first row of the
first in-range day opens the series).  After each batch, every touched
bucket's panel, returns and P&L partial sums are recomputed from the daily
table, so a late quote revises earlier days and can change which
instruments pass the history filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import series
from riskweave.plans.params import RunParams
from riskweave.sources.quotes import is_finite
from riskweave.streaming import store

DAILY = ("instrument_id bigint, trade_date date, first struct<seq:bigint,value:double>, "
         "last struct<seq:bigint,value:double>, bucket int")
PANEL = "instrument_id bigint, date date, value double, bucket int"
RETURNS = "instrument_id bigint, date date, ret double, bucket int"
PNL_PARTS = "date date, pnl double, bucket int"


def _merge_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "instrument_id", "trade_date").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))


@dataclass
class PanelStore:
    """Tables under ``path``: daily, panel, returns and (with holdings) pnl_parts."""

    spark: SparkSession
    path: str
    params: RunParams = RunParams()
    holdings: DataFrame | None = None

    def table(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def apply(self, quotes: DataFrame) -> list[int]:
        """Fold a batch of raw quote rows into every table; returns touched buckets."""
        row = F.struct("seq", F.col("adj_close").alias("value"))
        rows = quotes.where(is_finite("adj_close")).select(
            "instrument_id", "trade_date", row.alias("first"), row.alias("last"),
            store.bucket_of("instrument_id").alias("bucket"))
        buckets = store.upsert(self.spark, self.table("daily"), DAILY, rows, _merge_daily)
        if buckets:
            self._refresh(buckets)
        return buckets

    def _refresh(self, buckets: list[int]) -> None:
        p = self.params
        daily = store.read_buckets(self.spark, self.table("daily"), DAILY, buckets)
        ends = F.array(F.col("first"), F.col("last"))
        obs = daily.select("instrument_id", "trade_date", F.explode(ends).alias("r")).select(
            "instrument_id", "trade_date", F.col("r.seq").alias("seq"), F.col("r.value").alias("value"))
        panel = series.fill_business_days(obs, p.start, p.end, key="instrument_id", order=("seq",),
                                          min_years=p.min_years, days_per_year=p.days_per_year)
        panel = panel.withColumn("bucket", store.bucket_of("instrument_id"))
        store.replace_buckets(panel, self.table("panel"))
        fresh = store.read_buckets(self.spark, self.table("panel"), PANEL, buckets)
        rets = series.horizon_returns(fresh, p.horizon).withColumn("bucket", store.bucket_of("instrument_id"))
        store.replace_buckets(rets, self.table("returns"))
        if self.holdings is not None:
            stored = store.read_buckets(self.spark, self.table("returns"), RETURNS, buckets)
            held = self.holdings.select("instrument_id", F.coalesce(F.col("quantity"), F.lit(0.0)).alias("q"))
            parts = stored.join(held, "instrument_id").groupBy("bucket", "date") \
                .agg(F.sum(F.col("q") * F.col("ret")).alias("pnl"))
            store.replace_buckets(parts, self.table("pnl_parts"))

    def panel(self) -> DataFrame:
        t = store.read_keyed(self.spark, self.table("panel"), PANEL)
        return t.drop("bucket") if t is not None else self.spark.createDataFrame([], PANEL).drop("bucket")

    def returns(self) -> DataFrame:
        t = store.read_keyed(self.spark, self.table("returns"), RETURNS)
        return t.drop("bucket") if t is not None else self.spark.createDataFrame([], RETURNS).drop("bucket")

    def portfolio_pnl(self) -> DataFrame:
        t = store.read_keyed(self.spark, self.table("pnl_parts"), PNL_PARTS)
        if t is None:
            return self.spark.createDataFrame([], "date date, pnl double")
        return t.groupBy("date").agg(F.sum("pnl").alias("pnl"))
