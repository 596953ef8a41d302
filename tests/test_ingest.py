"""Files that don't fit, wide factor sheets, stale prices and model fit on small rows."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tests.conftest import data_dir

from riskweave.operators import model, series
from riskweave.sources import quotes as q
from riskweave.sources.tables import QUOTES

DAY = dt.date(2020, 1, 6)  # a Monday


@pytest.fixture
def delivered(spark):
    return spark.read.schema(QUOTES).parquet(f"{data_dir('sf0.001')}/quotes.parquet").orderBy("seq").limit(50)


def test_parquet_files_must_have_every_column_and_type(spark, delivered, tmp_path):
    for name, bad in (("missing", delivered.drop("adj_close")), ("type", delivered.withColumn("volume", F.col("volume").cast("string")))):
        bad.write.parquet(f"{tmp_path}/{name}")
        with pytest.raises(ValueError, match="lacks the columns"):
            q.read_quote_files(spark, f"{tmp_path}/{name}")


def test_one_bad_file_among_good_ones_aborts_the_load(spark, delivered, tmp_path):
    good = f"{tmp_path}/quotes"
    delivered.repartition(3).write.parquet(good)
    assert q.read_quote_files(spark, good).count() == 50
    cases = {"adj_close": delivered.drop("adj_close"), "note": delivered.drop("note"), "seq": delivered.withColumn("seq", F.lit(1.5))}
    for column, bad in cases.items():
        mixed = f"{tmp_path}/with_bad_{column}"
        delivered.write.parquet(mixed)
        bad.limit(2).coalesce(1).write.mode("append").parquet(mixed)
        with pytest.raises(ValueError, match=f"lacks the columns {column} "):
            q.read_quote_files(spark, mixed)


def test_csv_matches_parquet_and_rejects_a_bad_value_in_an_unused_column(spark, delivered, tmp_path):
    rows = delivered.drop("note").withColumn("note", F.lit(None).cast("string"))
    q.write_quote_csv(rows, f"{tmp_path}/good")
    read = q.read_quote_files(spark, f"{tmp_path}/good", "csv")
    assert set(q.observations(read).collect()) == set(q.observations(rows).collect())
    q.write_quote_csv(rows.withColumn("volume", F.lit("many")), f"{tmp_path}/bad")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        q.observations(q.read_quote_files(spark, f"{tmp_path}/bad", "csv")).collect()


def test_sheets_become_one_row_for_each_symbol_and_day(spark):
    nan = float("nan")
    rows = [(1, DAY, 1.0, 5, 2.0, nan), (2, DAY, nan, 7, None, nan), (2, DAY, nan, 7, None, nan), (3, dt.date(2020, 1, 7), 4.0, None, nan, 3.0)]
    sheets = spark.createDataFrame(rows, "sheet_id long, trade_date date, adj_close_A double, volume_A long, close_B_x double, open_B_x double")
    found = {(r.symbol, r.trade_date.day, r.open, r.close, r.adj_close, r.volume) for r in q.unpivot_sheets(sheets).collect()}
    assert found == {("A", 6, None, None, None, 7), ("A", 7, None, None, 4.0, None), ("B_x", 7, 3.0, None, None, None)}


def test_staleness_counts_carried_days(spark):
    days = [DAY + dt.timedelta(n) for n in (0, 1, 2, 3, 4, 7, 8)]
    panel = spark.createDataFrame([(1, d) for d in days] + [(2, d) for d in days], "instrument_id long, date date")
    quoted = [(1, DAY + dt.timedelta(n)) for n in (1, 1, 5, 6)]
    obs = spark.createDataFrame(quoted, "instrument_id long, trade_date date")
    found = series.staleness(panel, obs, DAY, DAY + dt.timedelta(9)).orderBy("instrument_id").collect()
    assert [tuple(r) for r in found] == [(1, 7, 2, 3, DAY + dt.timedelta(7)), (2, 7, 0, 7, None)]


def test_fit_quality_of_known_residuals(spark):
    rows = [(1, float(x), r) for x, r in zip(range(5), (0.5, -0.5, 0.0, 0.5, -0.5), strict=True)] + [(2, 3.0, 0.0)] * 2
    found = model.fit_quality(spark.createDataFrame(rows, "instrument_id long, ret double, residual double"), 2).orderBy("instrument_id").collect()
    assert tuple(found[0]) == (1, 5, pytest.approx(0.9), pytest.approx((1 / 3) ** 0.5))
    assert tuple(found[1]) == (2, 2, None, None)
