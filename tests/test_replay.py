"""Replays and forecasts on small tables, against values worked out by hand or plain Python."""

import datetime as dt
import random

from riskweave.operators import backtest, replay

CLOSES = "instrument_id long, trade_date date, value double"
HELD = "portfolio_id long, as_of date, instrument_id long, quantity double"
DAY = dt.date(2024, 3, 1)  # a Friday


def day(n):
    return DAY + dt.timedelta(days=n)


def test_replay_counts_weekend_closes_on_monday_and_starts_at_zero(spark):
    closes = spark.createDataFrame(
        [(1, day(-3), 10.0), (1, day(1), 7.0), (1, day(4), 12.0),  # Saturday, then Tuesday
         (2, day(2), 5.0), (2, day(4), 1.0),  # no value on the first day
         (3, day(-9), 4.0)], CLOSES)  # no close after the first day
    held = spark.createDataFrame([(9, DAY, i, q) for i, q in [(1, 2.0), (2, 1.0), (3, None), (4, 1.0)]], HELD)
    windows = [("week", day(0), day(7)), ("gain", day(3), day(5)), ("weekend", day(0), day(3)),
               ("no business day", day(1), day(3)), ("reversed", day(5), day(1))]
    rows = {r.stress_name: tuple(r)[3:] for r in replay.stress_replay(
        held, closes, spark.createDataFrame(windows, "stress_name string, start_date date, end_date date")).collect()}
    assert rows == {
        "week": (1, 3, 4.0, -6.0, day(3)),
        "gain": (2, 2, 6.0, 0.0, day(3)),
        "weekend": (1, 3, 0.0, 0.0, day(0)),
        "no business day": (0, 4, None, None, None),
        "reversed": (0, 4, None, None, None),
    }


def test_changes_add_up_and_unpriced_instruments_are_counted(spark):
    closes = spark.createDataFrame([(1, day(0), 10.0), (1, day(5), 12.0), (2, day(8), 3.0)], CLOSES)
    held = spark.createDataFrame(
        [(9, day(1), 1, 2.0), (9, day(1), 3, 5.0), (9, day(6), 1, 5.0), (9, day(6), 2, 1.0), (8, day(1), 1, 1.0)], HELD)
    row, = replay.explain_changes(held, closes).collect()
    assert tuple(row) == (9, day(1), day(6), 20.0, 4.0, 39.0, 63.0, 1)


def test_forecasts_use_only_periods_that_had_ended(spark):
    draw = random.Random(3)
    values = [float(draw.randint(-9, 9)) for _ in range(60)]
    table = lambda vs: spark.createDataFrame([(1, day(i), v) for i, v in enumerate(vs)], "g long, date date, pnl double")
    forecasts = lambda vs: {r.date: r.forecast for r in backtest.walk_forward(table(vs), ("g",), 20, 5, 0.1).collect()}
    found = forecasts(values)
    assert found == {day(i): sorted(values[i - 23:i - 3])[1] for i in range(23, 60)}
    changed = forecasts(values[:40] + [-99.0] * 20)
    assert all(changed[d] == found[d] for d in found if d < day(44))
    assert forecasts(values[:23]) == {}
