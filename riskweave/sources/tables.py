"""Declared schemas of the input tables and a loader for a folder of them.

Every read declares its schema, so a file whose columns do not fit fails the
load instead of silently changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

QUOTES = (
    "instrument_id bigint, trade_date date, seq bigint, open double, high double, "
    "low double, close double, adj_close double, volume bigint, "
    "received_at timestamp_ntz, feed string, note string"
)
INSTRUMENTS = (
    "instrument_id bigint, ticker string, name string, asset_class string, "
    "currency string, exchange string, listed_on date, delisted_on date, "
    "updated_at timestamp_ntz"
)
POSITIONS = (
    "position_id bigint, portfolio_id bigint, instrument_id bigint, as_of date, "
    "quantity double, book string, updated_at timestamp_ntz"
)
FACTOR_QUOTES = (
    "symbol string, trade_date date, open double, high double, low double, "
    "close double, adj_close double, volume bigint"
)
FACTOR_NAMES = "symbol string, name string, position int, chart_scale double"
RISK_RUNS = (
    "run_id bigint, portfolio_id bigint, as_of date, start_date date, end_date date, "
    "min_years double, days_per_year int, horizon int, n_trials bigint, seed bigint, "
    "alpha double, replicates int, ci_p double, sampler string, "
    "requested_at timestamp_ntz"
)
STRESS_WINDOWS = "stress_name string, start_date date, end_date date"

SCHEMAS = {
    "quotes": QUOTES,
    "instruments": INSTRUMENTS,
    "positions": POSITIONS,
    "factor_quotes": FACTOR_QUOTES,
    "factor_names": FACTOR_NAMES,
    "risk_runs": RISK_RUNS,
    "stress_windows": STRESS_WINDOWS,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table at ``path`` with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class MarketData:
    """The input tables of one folder, each read lazily with its schema."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.root.rstrip('/')}/{name}.parquet", name)

    @property
    def quotes(self) -> DataFrame:
        return self.table("quotes")

    @property
    def instruments(self) -> DataFrame:
        return self.table("instruments")

    @property
    def positions(self) -> DataFrame:
        return self.table("positions")

    @property
    def factor_quotes(self) -> DataFrame:
        return self.table("factor_quotes")

    @property
    def factor_names(self) -> DataFrame:
        return self.table("factor_names")

    @property
    def risk_runs(self) -> DataFrame:
        return self.table("risk_runs")

    @property
    def stress_windows(self) -> DataFrame:
        return self.table("stress_windows")
