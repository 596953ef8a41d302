"""Structured Streaming jobs over quote deliveries.

Each job reads a folder of delivered quote files as a stream (declared
schema, files taken oldest first) and folds every micro-batch into keyed
tables with ``foreachBatch``.  Progress is checkpointed by Spark; a batch
replayed after a failure merges idempotently, so a restart neither loses
nor repeats rows.  No watermark is set: a quote arriving months late still
revises its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.operators.closes import close_rows, merge_day_closes
from riskweave.plans.params import RunParams
from riskweave.sources.quotes import quarantine_quotes, valid_quotes
from riskweave.sources.tables import QUOTES
from riskweave.streaming import store
from riskweave.streaming.panel_store import PanelStore

CLOSES = "instrument_id bigint, trade_date date, value double, seq bigint, received_at timestamp_ntz, bucket int"
OBSERVATIONS = "instrument_id bigint, trade_date date, seq bigint, value double, bucket int"
QUARANTINE = "seq bigint, instrument_id bigint, trade_date date, reason string, bucket int"
#: Files that have arrived are folded in together up to this size: a batch
#: rewrites the tables it touches, whether it brings one file or a thousand.
BYTES_PER_BATCH = 8 << 30


def quote_stream(spark: SparkSession, source: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Delivered quote files under ``source`` as a stream, oldest first."""
    return (spark.readStream.schema(QUOTES)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("recursiveFileLookup", True)
            .parquet(source))


def _start(stream: DataFrame, fn, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def day_close_stream(spark: SparkSession, source: str, table: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the latest delivered value per instrument and trade date."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = close_rows(batch).withColumn("bucket", store.bucket_of("instrument_id"))
        store.upsert(spark, table, CLOSES, rows,
                     lambda df: merge_day_closes(None, df).withColumn("bucket", store.bucket_of("instrument_id")))

    return _start(quote_stream(spark, source), fold, checkpoint_dir, available_now)


def quarantine_stream(spark: SparkSession, source: str, accepted: str, rejected: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Route valid deliveries to the observations table and rejected ones to quarantine."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        good = valid_quotes(batch).withColumn("bucket", store.bucket_of("instrument_id"))
        bad = quarantine_quotes(batch).withColumn("bucket", store.bucket_of("instrument_id"))
        store.insert(spark, accepted, OBSERVATIONS, good)
        store.insert(spark, rejected, QUARANTINE, bad)

    return _start(quote_stream(spark, source), fold, checkpoint_dir, available_now)


def panel_stream(spark: SparkSession, source: str, path: str, checkpoint_dir: str,
                 params: RunParams = RunParams(), holdings: DataFrame | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Business-day panel, returns and (with holdings) realised P&L, revised on late rows."""
    panel = PanelStore(spark, path, params, holdings)

    def fold(batch: DataFrame, batch_id: int) -> None:
        panel.apply(batch)

    return _start(quote_stream(spark, source), fold, checkpoint_dir, available_now)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A keyed table without its bucket column (empty if nothing was written)."""
    t = store.read_keyed(spark, path, schema)
    if t is None:
        t = spark.createDataFrame([], schema)
    return t.drop("bucket")


def holdings_of(latest: DataFrame, params: RunParams) -> DataFrame:
    return latest.where((F.col("portfolio_id") == F.lit(params.portfolio_id))
                        & (F.col("as_of") == F.lit(params.as_of))).select("instrument_id", "quantity")
