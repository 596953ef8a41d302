"""Streams and incremental runs reach the batch result, late rows and restarts included."""

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskweave.operators.closes import close_rows, merge_day_closes
from riskweave.plans.params import RunParams
from riskweave.sources.tables import QUOTES, MarketData
from riskweave.streaming import jobs as streams
from riskweave.streaming import store
from riskweave.streaming.incremental import run_update
from riskweave.streaming.panel_store import PanelStore
from riskweave.operators import series
from riskweave.sources.quotes import valid_quotes

from .conftest import data_dir

PARAMS = RunParams(start=dt.date(2020, 1, 1), end=dt.date(2020, 3, 2), min_years=0.1, horizon=3)


def _rows(spark):
    quotes = MarketData(spark, data_dir("sf0.001")).quotes
    return quotes.where(F.col("trade_date").between("2019-10-01", "2020-03-31"))


def _batch_panel(quotes):
    p = PARAMS
    return series.fill_business_days(valid_quotes(quotes), p.start, p.end, min_years=p.min_years,
                                     days_per_year=p.days_per_year)


def test_stream_with_restart_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="riskweave-stream-")
    src, table, ckpt = (os.path.join(base, d) for d in ("src", "closes", "ckpt"))
    quotes = _rows(spark)
    # deliveries in arrival order; the last file repeats an earlier one (a replayed delivery)
    late = quotes.where(F.col("received_at") > F.lit(dt.datetime(2020, 2, 15)))
    early = quotes.where(F.col("received_at") <= F.lit(dt.datetime(2020, 2, 15)))
    early.coalesce(1).write.parquet(os.path.join(src, "a"))
    streams.day_close_stream(spark, src, table, ckpt).awaitTermination()
    late.coalesce(1).write.parquet(os.path.join(src, "b"))
    early.coalesce(1).write.parquet(os.path.join(src, "c"))
    streams.day_close_stream(spark, src, table, ckpt).awaitTermination()
    got = streams.read_table(spark, table, streams.CLOSES)
    want = merge_day_closes(None, close_rows(quotes))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_panel_stream_revises_late_days(spark):
    base = tempfile.mkdtemp(prefix="riskweave-panel-")
    src, path, ckpt = (os.path.join(base, d) for d in ("src", "store", "ckpt"))
    quotes = _rows(spark)
    cut = dt.datetime(2020, 2, 1)
    quotes.where(F.col("received_at") <= F.lit(cut)).coalesce(1).write.parquet(os.path.join(src, "a"))
    quotes.where(F.col("received_at") > F.lit(cut)).coalesce(1).write.parquet(os.path.join(src, "b"))
    streams.panel_stream(spark, src, path, ckpt, PARAMS).awaitTermination()
    got = PanelStore(spark, path, PARAMS).panel()
    want = _batch_panel(quotes)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    rets = PanelStore(spark, path, PARAMS).returns()
    assert sorted(rets.collect()) == sorted(series.horizon_returns(want, PARAMS.horizon).collect())


def test_incremental_runs_equal_batch_and_rerun_adds_nothing(spark):
    path = tempfile.mkdtemp(prefix="riskweave-incr-")
    quotes = _rows(spark)
    for cut in (dt.datetime(2019, 12, 1), dt.datetime(2020, 2, 1)):
        run_update(spark, quotes, path, PARAMS, until=cut)
    last = run_update(spark, quotes, path, PARAMS)
    assert run_update(spark, quotes, path, PARAMS) == last
    got = PanelStore(spark, path, PARAMS).panel()
    assert sorted(got.collect()) == sorted(_batch_panel(quotes).select(*got.columns).collect())


def test_update_stopped_while_it_replaces_buckets_is_completed(spark, tmp_path, monkeypatch):
    table, schema = f"{tmp_path}/closes", "id bigint, value double, bucket int"
    rows = lambda value: spark.range(40).select("id", F.lit(value).alias("value"), store.bucket_of("id", 4).alias("bucket"))
    newest = lambda df: df.groupBy("bucket", "id").agg(F.max("value").alias("value"))
    store.upsert(spark, table, schema, rows(1.0), newest)

    def stopped(session, path, step):
        """Old buckets are gone, and only one of the new ones is in place."""
        session.read.parquet(f"{path}_next").where("bucket = 1").write.mode("overwrite").partitionBy("bucket").parquet(path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "_swap", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.upsert(spark, table, schema, rows(2.0), newest)
    assert spark.read.parquet(table).count() < 40
    assert {(r.id, r.value) for r in store.read_keyed(spark, table, schema).collect()} == {(i, 2.0) for i in range(40)}
    store.upsert(spark, table, schema, rows(3.0).where("id < 3"), newest)
    assert store.read_keyed(spark, table, schema).agg(F.sum("value")).first()[0] == 3 * 3.0 + 37 * 2.0


def test_insert_adds_only_what_is_new(spark, tmp_path, monkeypatch):
    """Stored files stay as they are; repeated rows, nulls and an insert that was stopped change nothing."""
    table, schema = tmp_path / "rows", "id bigint, value double, bucket int"
    rows = lambda end: spark.range(end).selectExpr("id", "if(id % 5 = 0, null, 1.0D) AS value").withColumn("bucket", store.bucket_of("id", 4))
    files = lambda: {(p, p.stat().st_mtime_ns) for p in table.glob("*/*.parquet")}
    stored = lambda: sorted(r.id for r in store.read_keyed(spark, str(table), schema).collect())
    store.insert(spark, str(table), schema, rows(0))
    assert stored() == []
    store.insert(spark, str(table), schema, rows(40).union(rows(20)))
    first = files()
    next(iter(table.glob("bucket=1/*.parquet"))).unlink()  # as if the insert had been stopped before this file
    store.insert(spark, str(table), schema, rows(60))
    assert stored() == list(range(60)) and len(first - files()) == 1
    full = files()
    store.insert(spark, str(table), schema, rows(60))
    assert files() == full
    monkeypatch.setattr(store, "MOST_FILES", 4)
    store.insert(spark, str(table), schema, rows(70))
    assert stored() == list(range(70)) and len(files()) == 4


def _made_up_quotes(spark):
    """Invented rows of 40 quotes, every tenth without a price."""
    known = {"instrument_id": "id % 4", "trade_date": "date_add(DATE'2020-01-01', int(id))", "seq": "id",
             "adj_close": "if(id % 10 = 0, null, 1.0)", "received_at": "TIMESTAMP_NTZ'2020-03-01 00:00:00'"}
    fields = spark.createDataFrame([], QUOTES).schema
    return spark.range(40).selectExpr(*(f"CAST({known.get(f.name, 'null')} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields))


@pytest.mark.parametrize("start", [
    lambda spark, src, out: streams.day_close_stream(spark, src, f"{out}/closes", f"{out}/ckpt"),
    lambda spark, src, out: streams.quarantine_stream(spark, src, f"{out}/good", f"{out}/bad", f"{out}/ckpt"),
], ids=["day_close", "quarantine"])
def test_files_that_wait_together_are_one_batch(spark, tmp_path, start):
    _made_up_quotes(spark).repartition(5).write.parquet(f"{tmp_path}/src")
    run = start(spark, f"{tmp_path}/src", tmp_path)
    run.awaitTermination()
    assert len([p for p in run.recentProgress if p["numInputRows"]]) == 1


def test_bucket_is_written_as_one_file_by_many_tasks(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 8).select("id", store.bucket_of("id", 4).alias("bucket"))
    store.replace_buckets(rows, f"{tmp_path}/table")
    assert [len(list((tmp_path / "table" / f"bucket={k}").glob("*.parquet"))) for k in range(4)] == [1] * 4


def test_panel_update_takes_the_batch_as_it_comes(spark, tmp_path, monkeypatch):
    """The batch is reduced once, together with the stored rows, not once more to find its buckets."""
    seen, upsert = [], store.upsert
    monkeypatch.setattr(store, "upsert", lambda s, path, schema, rows, merge: seen.append(rows) or upsert(s, path, schema, rows, merge))
    PanelStore(spark, str(tmp_path), PARAMS).apply(_made_up_quotes(spark))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        seen[0].explain()
    assert "Exchange" not in plan.getvalue()
