"""Restartable incremental update of the panel and returns tables.

Each run reads only quotes received after the last committed watermark (the
``received_at`` filter reaches the Parquet scan), folds them into the panel
store and then commits its watermark.  A run stopped before its commit is
simply repeated by the next run: the merge is idempotent, so every quote
takes effect exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.plans.params import RunParams
from riskweave.session import read_if_exists
from riskweave.streaming.panel_store import PanelStore

WATERMARKS = "run bigint, watermark timestamp_ntz"


def last_watermark(spark: SparkSession, path: str) -> tuple[int, dt.datetime | None]:
    log = read_if_exists(spark, f"{path.rstrip('/')}/_watermarks", WATERMARKS)
    if log is None:
        return 0, None
    row = log.agg(F.max("run"), F.max("watermark")).first()
    return int(row[0] or 0), row[1]


def run_update(spark: SparkSession, quotes: DataFrame, path: str, params: RunParams = RunParams(),
               until: dt.datetime | None = None) -> int:
    """Process quotes received in ``(last watermark, until]``; returns the run number."""
    run, since = last_watermark(spark, path)
    if until is None:
        until = quotes.agg(F.max("received_at")).first()[0]
    if until is None or (since is not None and until <= since):
        return run
    window = F.col("received_at") <= F.lit(until)
    if since is not None:
        window = window & (F.col("received_at") > F.lit(since))
    PanelStore(spark, path, params).apply(quotes.where(window))
    spark.createDataFrame([(run + 1, until)], WATERMARKS).coalesce(1).write.mode("append") \
        .parquet(f"{path.rstrip('/')}/_watermarks")
    return run + 1
