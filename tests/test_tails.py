import random

import pytest

from riskweave.operators.tails import BUCKETS, ranked_tail, tail_measures, value_at_risk, with_buckets
from riskweave.plans import jobs

from .conftest import data_dir


def brute(values, alpha):
    n = len(values)
    k = max(round(n * alpha), 1)
    s = sorted(values)
    return n, k, s[k - 1], sum(s[:k]) / k


@pytest.mark.parametrize("n,expected", [(10, (1, 1)), (50, (2, 1.5)), (70, (4, 2.5))])
def test_rounding_half_even(spark, n, expected):
    df = spark.createDataFrame([(float(i),) for i in range(1, n + 1)], "pnl double")
    r = value_at_risk(df).first()
    assert (r.var, r.cvar) == expected


def test_ties_beyond_k_left_out(spark):
    vals = [-10.0, -5.0, -5.0, -5.0] + [0.0] * 36
    r = value_at_risk(spark.createDataFrame([(v,) for v in vals], "pnl double")).first()
    assert (r.k, r.var, r.cvar) == (2, -5.0, -7.5)


def test_empty_input_gives_null_row(spark):
    r = value_at_risk(spark.createDataFrame([], "pnl double")).first()
    assert r.n == 0 and r.var is None and r.cvar is None


def test_grouped_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        size = rng.choice([1, 3, 19, 200, 1001])
        for i in range(size):
            # repeated values and a constant group exercise the bucket edges
            v = float(rng.choice([-3, -1, 0, 2])) if g == 2 else (5.0 if g == 3 else rng.gauss(0, 1))
            rows.append((g, i, v))
    df = spark.createDataFrame(rows, "g int, id long, v double")
    got = {r.g: (r.n, r.k, r.var, r.cvar) for r in tail_measures(df, ["g"], "v", 0.05).collect()}
    ranked = {r.g: (r.n, r.k, r.var, r.cvar) for r in ranked_tail(df, ["g"], "v", 0.05).collect()}
    for g in range(6):
        vals = [v for gg, _, v in rows if gg == g]
        n, k, var, cvar = brute(vals, 0.05)
        assert got[g][:3] == (n, k, var)
        assert got[g][3] == pytest.approx(cvar, rel=1e-12, abs=1e-12)
        assert ranked[g][2] == var and ranked[g][3] == pytest.approx(cvar, abs=1e-12)


def test_weights_equal_expanded_rows(spark):
    rng = random.Random(3)
    rows = [(i, rng.gauss(0, 1), rng.choice([0, 1, 1, 2, 3])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v double, w long")
    r = tail_measures(df, [], "v", 0.05, weight="w").first()
    expanded = [v for _, v, w in rows for _ in range(w)]
    n, k, var, cvar = brute(expanded, 0.05)
    assert (r.n, r.k, r.var) == (n, k, var)
    assert r.cvar == pytest.approx(cvar, rel=1e-12)


def test_weighted_ties_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in range(4):
        for i in range(rng.choice([1, 30, 500])):
            # rounded values give ties across and inside buckets
            rows.append((g, i, round(max(min(rng.gauss(0, 1), 3.9), -3.9), 2), rng.choice([0, 1, 1, 2])))
    df = spark.createDataFrame(rows, "g int, id long, v double, w long")
    got = {r.g: (r.n, r.k, r.var, r.cvar)
           for r in tail_measures(df, ["g"], "v", 0.05, weight="w").collect()}
    for g in {r[0] for r in rows}:
        expanded = [v for gg, _, v, w in rows if gg == g for _ in range(w)]
        if not expanded:
            assert g not in got
            continue
        n, k, var, cvar = brute(expanded, 0.05)
        assert got[g][:3] == (n, k, var)
        assert got[g][3] == pytest.approx(cvar, rel=1e-12, abs=1e-12)


def test_extreme_values_leave_the_others_in_many_buckets(spark):
    rng = random.Random(5)
    values = [rng.gauss(0, 1) for _ in range(20_000)] + [-1e300, 1e300, 1e18] + [0.25] * 500
    df = spark.createDataFrame([(v,) for v in values], "pnl double")
    r = value_at_risk(df).first()
    n, k, var, cvar = brute(values, 0.05)
    assert (r.n, r.k, r.var) == (n, k, var) and r.cvar == pytest.approx(cvar)
    counts = with_buckets(df, [], "pnl").where("pnl <> 0.25").groupBy("bucket").count().collect()
    assert len(counts) > 0.9 * BUCKETS and max(r["count"] for r in counts) < 3 * n / BUCKETS


def test_halving_finds_the_bucket_of_every_value(spark):
    rows = [(g, float(v)) for g in (1, 2) for v in range(5000 * g)]
    placed = with_buckets(spark.createDataFrame(rows, "g int, v double"), ["g"], "v")
    lows = placed.groupBy("g", "bucket").agg({"v": "min"}).toDF("g", "bucket", "low").collect()
    for g in (1, 2):
        ranked = sorted((r.low, r.bucket) for r in lows if r.g == g)
        assert [b for _, b in ranked] == list(range(BUCKETS))
        assert all(abs(low - b * 5000 * g / BUCKETS) < 25 * g for low, b in ranked)


def test_portfolio_tails_are_ranked_once(spark, monkeypatch):
    """The report reads the finished measures twice, but not the scenario values behind them."""
    written, write = {}, jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df, name: write(written.setdefault(name, df), name))
    assert jobs.risk_report_all_portfolios(spark, data_dir("sf0.001")).count()
    read = written["portfolio_reports"].inputFiles()
    assert read and not any("portfolio_scenario_pnl" in path for path in read)
