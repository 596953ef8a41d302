"""Iterative maximum-likelihood fits recover planted parameters."""

import math

import numpy as np
import pytest

from riskweave.functions.quantiles import t_quantile_scalar
from riskweave.operators import distributions as D
from riskweave.plans.fitted import with_quantile


def loglik(name, x, loc, scale, shapes):
    z = (x - loc) / scale
    if name == "logistic":
        lp = -z - 2 * np.log1p(np.exp(-z))
    elif name == "t":
        df = shapes[0]
        lp = (math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
              - (df + 1) / 2 * np.log1p(z * z / df))
    elif name == "gumbel_r":
        lp = -z - np.exp(-z)
    else:
        raise ValueError(name)
    return float(np.sum(lp - math.log(scale)))


def test_planted_parameters(spark):
    rng = np.random.default_rng(5)
    n = 2000
    samples = {
        "L": 3.0 + 2.0 * rng.logistic(size=n),
        "T": -1.0 + 0.5 * rng.standard_t(4.0, size=n),
        "G": 10.0 + 3.0 * rng.gumbel(size=n),
    }
    rows = [(k, float(v)) for k, arr in samples.items() for v in arr]
    df = spark.createDataFrame(rows, "symbol string, ret double")
    fits = {(r.symbol, r.family): r for r in D.iterative_fits(df).collect()}
    for sym, fam in (("L", "logistic"), ("T", "t"), ("G", "gumbel_r")):
        f = fits[(sym, fam)]
        assert f.status == "ok"
        x = samples[sym]
        got = loglik(fam, x, f.loc, f.scale, f.shapes)
        # a local refinement on a fine grid must not improve the likelihood by more than 1e-4 relative
        best = got
        for dl in np.linspace(-0.02, 0.02, 5):
            for ds in np.linspace(-0.02, 0.02, 5):
                sh = [s * (1 + ds) for s in f.shapes]
                best = max(best, loglik(fam, x, f.loc + dl * f.scale, f.scale * (1 + ds), sh))
        assert best - got <= 1e-4 * abs(got)
    assert fits[("L", "logistic")].loc == pytest.approx(3.0, abs=0.2)
    assert fits[("T", "t")].shapes[0] == pytest.approx(4.0, rel=0.35)


def log_density(name, z, s):
    if name == "rayleigh":
        return np.where(z > 0, np.log(np.maximum(z, 1e-300)) - z * z / 2, -np.inf)
    if name == "genlogistic":
        return math.log(s[0]) - z - (s[0] + 1) * np.logaddexp(0, -z)
    if name == "gennorm":
        return math.log(s[0] / 2) - math.lgamma(1 / s[0]) - np.abs(z) ** s[0]
    return math.log(s[1]) - np.log(2 * math.pi * (1 + z * z)) / 2 - (
        s[0] + s[1] * np.arcsinh(z)) ** 2 / 2


def test_no_random_change_improves_a_fit(spark):
    """A random search that may start anywhere near must not gain 1e-4 of the likelihood."""
    draw = np.random.default_rng(8)
    x = 0.4 + 2.0 * np.sinh((draw.standard_normal(1500) - 0.35) / 1.6)
    fits = {r.family: r for r in D.iterative_fits(spark.createDataFrame([("S", float(v)) for v in x], "symbol string, ret double")).collect()}
    assert all(r.status == "ok" for r in fits.values())
    for name in ("rayleigh", "genlogistic", "gennorm", "johnsonsu"):
        f = fits[name]
        total = lambda p: float(np.sum(log_density(name, (x - p[0]) / p[1], p[2:]) - math.log(p[1])))
        now = np.array([f.loc, f.scale, *f.shapes])
        first = best = total(now)
        for _ in range(4000):
            new = now + 10 ** draw.uniform(-4, 0) * draw.standard_normal(len(now)) * np.maximum(np.abs(now), 0.1)
            if new[1] > 0 and (len(new) < 3 or new[-1] > 0.05) and (value := total(new)) > best:
                now, best = new, value
        assert best - first <= 1e-4 * abs(first), name


def test_unbounded_families_fail(spark):
    df = spark.createDataFrame([("A", float(v)) for v in range(20)], "symbol string, ret double")
    rows = {r.family: r for r in D.unbounded_fits(df).collect()}
    assert set(rows) == {"dweibull", "gamma", "lognorm", "weibull_min", "weibull_max"}
    assert all(r.status == "failed" and r.loc is None for r in rows.values())


def test_t_quantile_values():
    assert t_quantile_scalar(0.975, 5) == pytest.approx(2.570582, abs=1e-6)
    assert t_quantile_scalar(0.01, 10) == pytest.approx(-2.763769, abs=1e-6)


@pytest.mark.parametrize("beta", [0.5, 1.0, 2.0])
def test_gennorm_quantile_inverts_its_distribution(spark, beta):
    upper_tail = {
        0.5: lambda z: (1 + math.sqrt(z)) * math.exp(-math.sqrt(z)) / 2,
        1.0: lambda z: math.exp(-z) / 2,
        2.0: lambda z: math.erfc(z) / 2,
    }[beta]
    shares = [1e-9, 0.01, 0.3, 0.4999, 0.5, 0.7, 0.99, 1 - 1e-9]
    fit = {"family": "gennorm", "shapes": [beta], "loc": 3.0, "scale": 2.0}
    rows = with_quantile(spark.createDataFrame([(u,) for u in [*shares, 0.0, 1.0, None]], "u double"), "u", fit, "q").collect()
    for u, q in rows[: len(shares)]:
        z = (q - 3.0) / 2.0
        tail = upper_tail(abs(z))
        assert tail == pytest.approx(min(u, 1 - u), rel=1e-6)
        assert (z > 0) == (u > 0.5)
    assert [r.q for r in rows[len(shares) :]] == [None] * 3
