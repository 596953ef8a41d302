import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from riskweave.operators.series import fill_business_days, head_tail, horizon_returns, sliding_windows, trim_and_pad

D = dt.date


def small_history(spark):
    rows = [
        ("A", D(2023, 12, 29), 1, 99.0),
        ("A", D(2024, 1, 3), 2, 10.0),
        ("A", D(2024, 1, 3), 3, 11.0),
        ("A", D(2024, 1, 6), 4, 12.0),
        ("A", D(2024, 1, 9), 5, 13.0),
        ("A", D(2024, 1, 10), 6, 14.0),
        ("B", D(2024, 1, 1), 1, 5.0),
        ("C", D(2023, 12, 1), 1, 7.0),
    ]
    return spark.createDataFrame(rows, "instrument_id string, trade_date date, seq long, value double")


def test_fill_small_case(spark):
    panel = fill_business_days(small_history(spark), D(2024, 1, 1), D(2024, 1, 10))
    got = {(r.instrument_id, r.date.day): r.value for r in panel.collect()}
    days = [1, 2, 3, 4, 5, 8, 9]
    assert got == {
        **{("A", d): v for d, v in zip(days, [10, 10, 11, 11, 11, 12, 13])},
        **{("B", d): 5.0 for d in days},
    }


def test_fill_repeats_change_nothing(spark):
    h = small_history(spark)
    a = fill_business_days(h, D(2024, 1, 1), D(2024, 1, 10)).collect()
    b = fill_business_days(h.unionByName(h), D(2024, 1, 1), D(2024, 1, 10)).collect()
    assert sorted(a) == sorted(b)


def test_pad_bounds(spark):
    t = trim_and_pad(small_history(spark), D(2024, 1, 1), D(2024, 1, 10))
    b = t.groupBy("instrument_id").agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).collect()
    assert {r.instrument_id: (r.lo, r.hi) for r in b} == {
        "A": (D(2024, 1, 1), D(2024, 1, 10)), "B": (D(2024, 1, 1), D(2024, 1, 10))}
    pad = t.where("instrument_id = 'A' and padded and trade_date = date'2024-01-01'").collect()
    assert pad[0].value == 10.0


def test_horizon_returns(spark):
    rows = [("X", D(2024, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(12)]
    rows += [("Y", D(2024, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(9)]
    panel = spark.createDataFrame(rows, "instrument_id string, date date, value double")
    got = horizon_returns(panel, 10).collect()
    assert sorted((r.instrument_id, r.ret) for r in got) == [("X", 9.0)] * 3


@pytest.mark.parametrize("finish", [head_tail, sliding_windows])
def test_panel_jobs_sort_whole_series_no_more_than_twice(spark, finish):
    """Each sort of a task holds all of its series in memory at the same time as the others."""
    day = "date_add(DATE'2020-01-01', int(id)) AS trade_date"
    obs = spark.range(30).repartition(3).selectExpr("id % 3 AS instrument_id", day, "id AS seq", "1D AS value")
    panel = fill_business_days(obs, dt.date(2020, 1, 1), dt.date(2020, 3, 2), min_years=0.0)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        finish(panel).explain()
    # What stands below the first aggregation works on one day at a time.
    whole_series = plan.getvalue().split("Aggregate")[0]
    assert len(re.findall(r"- Sort \[instrument_id", whole_series)) <= 2
