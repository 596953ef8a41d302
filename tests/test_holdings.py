"""Sums over holdings, day by day."""

import contextlib
import datetime as dt
import io
import random

from riskweave.operators.backtest import portfolio_pnl

DAY = dt.date(1969, 12, 20)


def test_pnl_per_day_matches_brute_force(spark):
    """Days before 1970, gaps, repeated rows and holdings without a quantity or without returns."""
    draw = random.Random(2)
    returns = [(i, DAY + dt.timedelta(k), draw.uniform(-5, 5)) for i in range(6) for k in range(90) if draw.random() < 0.1] * 2
    held = [(p, i, draw.choice([None, -2.0, 3.5])) for p in range(4) for i in range(8) if draw.random() < 0.6]
    want = {}
    for p, i, q in held:
        for j, day, ret in returns:
            if i == j:
                want[p, day] = want.get((p, day), 0.0) + (q or 0.0) * ret
    found = portfolio_pnl(spark.createDataFrame(returns, "instrument_id long, date date, ret double"),
                          spark.createDataFrame(held, "portfolio_id long, instrument_id long, quantity double"), ("portfolio_id",)).collect()
    assert len(found) == len(want) and all(abs(want[r.portfolio_id, r.date] - r.pnl) < 1e-9 for r in found)


def test_holdings_meet_blocks_of_days_and_not_single_days(spark):
    """Otherwise a task keeps a sum for every portfolio and day at once."""
    returns = spark.createDataFrame([(1, DAY, 1.0)], "instrument_id long, date date, ret double")
    held = spark.createDataFrame([(1, 2.0)], "instrument_id long, quantity double")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        portfolio_pnl(returns, held).explain()
    below_join = plan.getvalue().split("Join", 1)[1]
    assert "Aggregate(keys=[instrument_id" in below_join and "_block" in below_join
