"""Small hand-worked cases of the statistics and distribution operators."""

import math

import pytest
from pyspark.sql import functions as F

from riskweave.operators import distributions as D
from riskweave.operators import model, stats


def one_to_five(spark):
    return spark.createDataFrame([("A", float(v)) for v in range(1, 6)], "symbol string, ret double")


def test_moments(spark):
    r = stats.moments(one_to_five(spark), ["symbol"], "ret").first()
    assert r.mean == 3.0 and r.std == pytest.approx(1.414214, abs=1e-6)


def test_histogram_four_bins(spark):
    h = stats.histogram(one_to_five(spark), ["symbol"], "ret", 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 1, 2]
    assert [round(r.density, 6) for r in h] == [0.2, 0.2, 0.2, 0.4]
    assert sum(r.density * (r.hi - r.lo) for r in h) == pytest.approx(1.0)


def test_constant_histogram_is_widened(spark):
    df = spark.createDataFrame([("A", 2.0)] * 3, "symbol string, ret double")
    h = stats.histogram(df, ["symbol"], "ret", 10).orderBy("bin").collect()
    assert h[0].lo == 1.5 and h[-1].hi == pytest.approx(2.5) and sum(r["count"] for r in h) == 3


def test_kernel_density(spark):
    rows = stats.kernel_density(one_to_five(spark), ["symbol"], "ret", 100).collect()
    assert len(rows) == 100
    at3 = [r for r in rows if abs(r.x - 3.0) < 1e-12][0]
    assert at3.density == pytest.approx(0.196583, abs=1e-6)
    assert stats.gaussian_kernel_at([1, 2, 3, 4, 5], 3.0) == pytest.approx(0.196583, abs=1e-6)


def test_constant_series_has_no_density(spark):
    df = spark.createDataFrame([("A", 1.0)] * 4, "symbol string, ret double")
    assert stats.kernel_density(df, ["symbol"], "ret").count() == 0


def test_covariance_and_correlation(spark):
    pivot = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0)], "f0 double, f1 double, f2 double")
    cov = {(r.left_symbol, r.right_symbol): r.covariance
           for r in stats.pair_matrix(pivot, ["a", "b", "c"], "covariance").collect()}
    cor = {(r.left_symbol, r.right_symbol): r.correlation
           for r in stats.pair_matrix(pivot, ["a", "b", "c"], "correlation").collect()}
    assert cov[("a", "b")] == pytest.approx(2.0) and cov[("b", "a")] == pytest.approx(2.0)
    assert cor[("a", "b")] == pytest.approx(1.0) and cor[("a", "c")] is None


def test_features_of_reference_values(spark):
    df = spark.createDataFrame([(4.0, -9.0, 25.0)], "f0 double, f1 double, f2 double")
    r = model.featurize(df, 3, keep=()).first()
    assert [r[f"x{j}"] for j in range(10)] == [1.0, 16.0, -81.0, 625.0, 2.0, -3.0, 5.0, 4.0, -9.0, 25.0]


def test_planted_loadings_recovered(spark):
    xs = [float(v) for v in range(-5, 6)]
    y = [1 + 2 * x * abs(x) - 3 * math.copysign(math.sqrt(abs(x)), x) + 4 * x for x in xs]
    feats = model.featurize(spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "date int, f0 double"), 1)
    rets = spark.createDataFrame([("A", i, v) for i, v in enumerate(y)], "instrument_id string, date int, ret double")
    w = {r.term: r.weight for r in model.fit_ols(rets, feats).collect()}
    assert [round(w[j], 8) for j in range(4)] == [1.0, 2.0, -3.0, 4.0]
    scen = spark.createDataFrame([(0, 4.0), (1, -9.0)], "scenario_id long, f0 double")
    pnl = {r.scenario_id: r.pnl for r in model.revalue(scen, [w[j] for j in range(4)], 1).collect()}
    assert pnl[0] == pytest.approx(43.0) and pnl[1] == pytest.approx(-188.0)


def test_scores_and_best_fit(spark):
    rets = one_to_five(spark)
    fits = D.closed_form_fits(rets).where(F.col("family").isin("norm", "uniform"))
    order = F.create_map(*[x for i, f in enumerate(D.FAMILIES) for x in (F.lit(f.name), F.lit(i))])
    fits = fits.withColumn("family_order", order[F.col("family")])
    hist = stats.histogram(rets, ["symbol"], "ret", 4)
    sse = {r.family: r.sse for r in D.score_fits(fits, hist).collect()}
    assert sse["norm"] == pytest.approx(0.067242, abs=1e-6) and sse["uniform"] == pytest.approx(0.03, abs=1e-9)
    best = D.best_fits(fits, D.score_fits(fits, hist)).first()
    assert best.family == "uniform"


def test_fallback_when_no_family_qualifies(spark):
    fits = spark.createDataFrame([("A", "norm", [], None, None, "failed", 14)],
                                 "symbol string, family string, shapes array<double>, loc double, scale double, "
                                 "status string, family_order int")
    scores = spark.createDataFrame([("A", "norm", 14, None)], "symbol string, family string, family_order int, sse double")
    b = D.best_fits(fits, scores).first()
    assert (b.family, b.loc, b.scale, b.status, b.sse) == ("norm", 0.0, 1.0, "fallback", None)
    assert D.describe(D.best_fits(fits, scores)).first().label == "norm(loc=0.00, scale=1.00)"


def test_describe_labels_shapes_first(spark):
    best = spark.createDataFrame([("A", "t", [5.666], -0.18, 3.4947)],
                                 "symbol string, family string, shapes array<double>, loc double, scale double")
    assert D.describe(best).first().label == "t(df=5.67, loc=-0.18, scale=3.49)"


def test_uniform_draws_stay_in_support(spark):
    u = spark.range(1000).select((F.col("id") + 0.5) / 1000.0).toDF("u")
    shapes = F.array().cast("array<double>")
    draws = u.select(D.ppf(F.lit("uniform"), F.col("u"), F.lit(0.1), F.lit(0.5), shapes).alias("x"))
    r = draws.agg(F.min("x"), F.max("x")).first()
    assert 0.1 <= r[0] and r[1] <= 0.6
