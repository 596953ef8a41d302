"""The model, scenario, tail and bootstrap chain against NumPy and hashlib."""

import hashlib
import math

import numpy as np
import pytest

from riskweave.functions.hashing import poisson1_cdf_table
from riskweave.operators import backtest, bootstrap, tails
from riskweave.plans.params import RunParams
from riskweave.plans.pipeline import History, Report
from riskweave.sources.tables import MarketData

from .conftest import data_dir


def u_of(text: str) -> float:
    h = int(hashlib.md5(text.encode()).hexdigest()[:13], 16)
    return (h + 0.5) / 2**52


@pytest.fixture(scope="module")
def chain(spark):
    p = RunParams()
    h = History(MarketData(spark, data_dir("sf0.01")), p)
    return h, Report(h, p)


def test_loadings_give_least_squares_fit(chain):
    h, _ = chain
    feats = {r.date: [r[f"x{j}"] for j in range(13)] for r in h.features.collect()}
    rets = {}
    for r in h.returns.collect():
        rets.setdefault(r.instrument_id, []).append((r.date, r.ret))
    weights = {}
    for r in h.loadings.collect():
        weights.setdefault(r.instrument_id, [0.0] * 13)[r.term] = r.weight
    assert set(weights) == {k for k, v in rets.items() if len([d for d, _ in v if d in feats]) >= 13}
    for inst, rows in rets.items():
        rows = [(d, y) for d, y in rows if d in feats]
        x = np.array([feats[d] for d, _ in rows])
        y = np.array([v for _, v in rows])
        ref, *_ = np.linalg.lstsq(x, y, rcond=None)
        fitted = x @ np.array(weights[inst])
        np.testing.assert_allclose(fitted, x @ ref, rtol=1e-6, atol=1e-6 * max(1.0, np.abs(y).max()))


def test_normal_scenarios_match_numpy(chain):
    h, _ = chain
    x = np.array([[r[f"x{9 + k}"] for k in range(4)] for r in h.features.collect()])
    mean, cov = x.mean(axis=0), np.cov(x.T)
    chol = np.linalg.cholesky(cov)
    got = {r.scenario_id: [r.f0, r.f1, r.f2, r.f3] for r in h.normal_scenarios(50, 42).collect()}
    for s in range(50):
        z = [math.sqrt(-2 * math.log(u_of(f"42:{s}:{2 * k}"))) * math.cos(2 * math.pi * u_of(f"42:{s}:{2 * k + 1}"))
             for k in range(4)]
        np.testing.assert_allclose(got[s], mean + chol @ np.array(z), rtol=1e-9, atol=1e-9)


def test_tail_and_bootstrap_match_reference(spark, chain):
    _, rep = chain
    pnl = {r.scenario_id: r.pnl for r in rep.scenario_pnl.collect()}
    vals = sorted(pnl.values())
    n = len(vals)
    k = max(round(n * 0.05), 1)
    t = rep.tail_row
    assert (t["n"], t["k"], t["var"]) == (n, k, vals[k - 1])
    assert t["cvar"] == pytest.approx(sum(vals[:k]) / k, rel=1e-12)
    assert t["cvar"] <= t["var"]

    cdf = poisson1_cdf_table()
    small = spark.createDataFrame(sorted(pnl.items())[:300], "scenario_id long, pnl double")
    got = {r.replicate: r for r in bootstrap.bootstrap_replicates(small, 5, 42, 0.05).collect()}
    for b in range(5):
        sample = []
        for s, v in sorted(pnl.items())[:300]:
            u = u_of(f"42:boot:{b}:{s}")
            sample += [v] * sum(1 for c in cdf if c < u)
        sample.sort()
        kb = max(round(len(sample) * 0.05), 1)
        assert got[b].size == len(sample) and got[b].k == kb
        assert got[b].var == sample[kb - 1]
        assert got[b].cvar == pytest.approx(sum(sample[:kb]) / kb, rel=1e-12)


def test_breaches_are_strict(spark):
    pnl = spark.createDataFrame([(-6.0,), (-5.0,), (0.0,)], "pnl double")
    r = backtest.count_breaches(pnl, -5.0).first()
    assert (r.periods, r.failures) == (3, 1)


@pytest.mark.parametrize("t,x,a,lr,p", [
    (250, 36, 0.1, 4.801066, 0.028442),
    (100, 0, 0.05, 10.258659, 0.001360),
    (100, 5, 0.05, 0.0, 1.0),
])
def test_kupiec(spark, t, x, a, lr, p):
    from pyspark.sql import functions as F

    row = spark.range(1).select(*backtest.kupiec_columns(F.lit(t), F.lit(x), F.lit(a))).first()
    assert row.lr == pytest.approx(lr, abs=1e-6)
    assert row.p_value == pytest.approx(p, abs=1e-6)
    assert backtest.kupiec_scalar(t, x, a)[0] == pytest.approx(lr, abs=1e-6)


def test_interval_positions():
    assert bootstrap.interval_positions(100, 0.05) == (1, 98)
    assert bootstrap.interval_positions(20, 0.05) == (0, 19)


def test_interval_reads_sorted_replicates(spark):
    import random

    vals = list(range(1, 101))
    random.Random(1).shuffle(vals)
    stats = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "replicate int, var double")
    r = bootstrap.bootstrap_interval(stats, "var", 100, 0.05).first()
    assert (r.var_lo, r.var_hi) == (2.0, 99.0)


def test_contributions_sum_to_the_value_at_risk(spark, chain):
    _, rep = chain
    pnl = sorted((r.pnl, r.scenario_id) for r in rep.scenario_pnl.collect())
    tail = {s for _, s in pnl[: rep.tail_row["k"]]}
    factors = [np.array(r[1:]) for r in rep.scenarios().select("scenario_id", "f0", "f1", "f2", "f3").collect() if r[0] in tail]
    terms = [np.concatenate([[1.0], f * abs(f), np.sign(f) * np.sqrt(abs(f)), f]) for f in factors]
    weights = {}
    for r in rep.h.loadings.collect():
        weights.setdefault(r.instrument_id, {})[r.term] = r.weight
    found = {r.instrument_id: r for r in rep.contributions().collect()}
    held = {r.instrument_id: r.quantity for r in rep.holdings.collect()}
    assert found.keys() == held.keys()
    for i, row in found.items():
        if i not in weights:
            assert row.tail_pnl is row.share is row.contribution is None
            continue
        own = np.array([weights[i][t] for t in range(13)])
        assert row.tail_pnl == pytest.approx(held[i] * np.mean([own @ x for x in terms]), rel=1e-6, abs=1e-7)
    total = lambda name: sum(r[name] or 0.0 for r in found.values())
    assert total("tail_pnl") == pytest.approx(rep.tail_row["cvar"]) and total("share") == pytest.approx(1)
    assert total("contribution") == pytest.approx(rep.var)


def test_tail_scenarios_of_equal_values_have_the_smallest_ids(spark):
    pnl = spark.createDataFrame([(i, -1.0 if i == 90 else float(i % 2)) for i in range(100)], "scenario_id long, pnl double").repartition(4)
    assert sorted(r[0] for r in tails.tail_scenarios(pnl, 0.05).collect()) == [0, 2, 4, 6, 90]
    assert tails.tail_scenarios(pnl.limit(0), 0.05).count() == 0
