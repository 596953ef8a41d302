"""Factor model fits of instruments with equal and with different dates."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from riskweave.operators import model


def test_loadings_for_any_set_of_dates_match_least_squares(spark):
    draw = np.random.default_rng(3)
    days = [dt.date(2020, 1, 1) + dt.timedelta(n) for n in range(60)]
    factors = draw.normal(size=(60, 1))
    features = np.hstack([np.ones((60, 1)), factors * np.abs(factors), np.sign(factors) * np.sqrt(np.abs(factors)), factors])
    kept = {1: range(60), 2: range(60), 3: range(20, 60), 4: [n for n in range(60) if n % 7], 5: range(3), 6: range(20, 60)}
    rows = [(i, days[n], float(draw.normal())) for i, own in kept.items() for n in own]
    table = spark.createDataFrame([(d, *map(float, x)) for d, x in zip(days, features, strict=True)], "date date, x0 double, x1 double, x2 double, x3 double")
    returns = spark.createDataFrame(rows, "instrument_id long, date date, ret double")
    found = model.fit_ols(returns, table).groupBy("instrument_id").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("w"))
    found = {r.instrument_id: [x.weight for x in r.w] for r in found.collect()}
    assert sorted(found) == [1, 2, 3, 4, 6]
    for i, weights in found.items():
        own = [r for _, _, r in filter(lambda row: row[0] == i, rows)]
        want = np.linalg.lstsq(features[list(kept[i])], np.array(own), rcond=None)[0]
        np.testing.assert_allclose(weights, want, rtol=1e-8, atol=1e-10)


def test_exposures_weigh_loadings_by_quantity(spark):
    held = spark.createDataFrame([(7, 1, 2.0), (7, 2, -1.0), (7, 3, None), (8, 9, 5.0)], "portfolio_id long, instrument_id long, quantity double")
    loadings = spark.createDataFrame([(i, t, float(10 * i + t)) for i in (1, 2, 3) for t in (0, 1)], "instrument_id long, term int, weight double")
    found = model.exposures(held, loadings, 3, ("portfolio_id",)).collect()
    assert {tuple(r) for r in found} == {(7, 0, 0.0), (7, 1, 1.0), (7, 2, 0.0), (8, 0, 0.0), (8, 1, 0.0), (8, 2, 0.0)}
