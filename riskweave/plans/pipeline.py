"""The risk report as a chain of Spark jobs.

    quotes > valid rows > history filter > trim > business-day fill > returns
    factor quotes > factor panel > factor returns > pivot > features
    returns + features > loadings;  holdings + loadings > exposures
    features > mean, covariance > scenarios > scenario P&L > VaR, CVaR, bootstrap
    returns + holdings > realised P&L > breaches > Kupiec test

Tables read by more than one later job (returns, features, loadings, scenario
P&L, realised P&L) are written once under the shared work folder and read
back, which also cuts their lineage: a lost executor recomputes one stage.
Only scalars and vectors sized by the factor count reach the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.dates import business_day_count
from riskweave.operators import backtest, bootstrap, model, positions, scenarios, series, tails
from riskweave.plans.params import RunParams
from riskweave.session import materialize
from riskweave.sources import quotes as q
from riskweave.sources.tables import MarketData


class History:
    """Return and model tables for one history range; shared by runs that agree on it."""

    def __init__(self, data: MarketData, params: RunParams):
        self.data = data
        self.p = params

    @cached_property
    def factors(self) -> list[dict]:
        return q.factor_list(self.data.factor_names)

    @property
    def symbols(self) -> list[str]:
        return [f["symbol"] for f in self.factors]

    @property
    def n_factors(self) -> int:
        return len(self.factors)

    @property
    def n_terms(self) -> int:
        return 3 * self.n_factors + 1

    @property
    def calendar_days(self) -> int:
        return business_day_count(self.p.start, self.p.end)

    def instrument_panel(self) -> DataFrame:
        p = self.p
        obs = q.valid_quotes(self.data.quotes)
        return series.fill_business_days(
            obs, p.start, p.end, key="instrument_id", order=("seq",), end_inclusive=True,
            min_years=p.min_years, days_per_year=p.days_per_year)

    def factor_panel(self) -> DataFrame:
        p = self.p
        obs = q.factor_observations(self.data.factor_quotes, self.symbols, p.start, p.end)
        return series.fill_business_days(obs, p.start, p.end, key="symbol", order=(), end_inclusive=False)

    @cached_property
    def returns(self) -> DataFrame:
        rets = series.horizon_returns(self.instrument_panel(), self.p.horizon, key="instrument_id")
        return materialize(rets, "returns")

    @cached_property
    def factor_returns(self) -> DataFrame:
        rets = series.horizon_returns(self.factor_panel(), self.p.horizon, key="symbol")
        return materialize(rets, "factor_returns")

    def pivot(self) -> DataFrame:
        return model.pivot_factors(self.factor_returns, self.symbols)

    @cached_property
    def features(self) -> DataFrame:
        return materialize(model.factor_features(self.pivot(), self.n_factors), "features")

    @cached_property
    def loadings(self) -> DataFrame:
        fit = model.fit_ols(self.returns, self.features, key="instrument_id", max_dates=self.calendar_days)
        return materialize(fit, "loadings")

    @cached_property
    def mean_cov(self):
        k = self.n_factors
        raw = self.features.select(*[F.col(f"x{1 + 2 * k + i}").alias(f"f{i}") for i in range(k)])
        return scenarios.factor_mean_cov(raw, k)

    def normal_scenarios(self, n: int, seed: int) -> DataFrame:
        mean, cov = self.mean_cov
        return scenarios.normal_scenarios(self.data.spark, n, mean, scenarios.cov_factor(cov), seed)


class Report:
    """One portfolio's risk report under one run's parameters."""

    def __init__(self, history: History, params: RunParams, latest: DataFrame | None = None):
        self.h = history
        self.p = params
        self._latest = latest

    @property
    def spark(self):
        return self.h.data.spark

    @cached_property
    def latest_positions(self) -> DataFrame:
        if self._latest is not None:
            return self._latest
        return positions.latest_positions(self.h.data.positions)

    @cached_property
    def holdings(self) -> DataFrame:
        return positions.holdings(self.latest_positions, self.p.portfolio_id, self.p.as_of)

    @cached_property
    def exposure(self) -> DataFrame:
        return model.exposures(self.holdings, self.h.loadings, self.h.n_terms)

    @cached_property
    def exposure_vector(self) -> list[float]:
        return model.exposure_vector(self.exposure, self.h.n_terms)

    def scenarios(self) -> DataFrame:
        if self.p.sampler == "fitted":
            from riskweave.plans import fitted

            return fitted.fitted_scenarios(self.h, self.p.n_trials, self.p.seed)
        return self.h.normal_scenarios(self.p.n_trials, self.p.seed)

    @cached_property
    def scenario_pnl(self) -> DataFrame:
        pnl = model.revalue(self.scenarios(), self.exposure_vector, self.h.n_factors)
        return materialize(pnl, "scenario_pnl")

    @cached_property
    def realised_pnl(self) -> DataFrame:
        return materialize(backtest.portfolio_pnl(self.h.returns, self.holdings), "realised_pnl")

    def tail(self) -> DataFrame:
        return tails.value_at_risk(self.scenario_pnl, self.p.alpha)

    @cached_property
    def tail_row(self):
        return self.tail().first()

    @property
    def var(self) -> float | None:
        return self.tail_row["var"]

    def contributions(self) -> DataFrame:
        """Each holding's part of the value at risk."""
        features = model.featurize(self.scenarios(), self.h.n_factors, keep=("scenario_id",))
        tail = features.join(tails.tail_scenarios(self.scenario_pnl, self.p.alpha), "scenario_id", "left_semi")
        means = tail.agg(*(F.avg(f"x{j}") for j in range(self.h.n_terms))).first()
        return model.tail_contributions(self.holdings, self.h.loadings, list(means), self.var, self.tail_row["cvar"])

    def replicates(self) -> DataFrame:
        return bootstrap.bootstrap_replicates(self.scenario_pnl, self.p.replicates, self.p.seed, self.p.alpha)

    def intervals(self) -> tuple[DataFrame, DataFrame]:
        reps = materialize(self.replicates(), "replicates")
        return (bootstrap.bootstrap_interval(reps, "var", self.p.replicates, self.p.ci_p),
                bootstrap.bootstrap_interval(reps, "cvar", self.p.replicates, self.p.ci_p))

    def breaches(self) -> DataFrame:
        return backtest.count_breaches(self.realised_pnl, self.var)

    def kupiec(self) -> DataFrame:
        b = self.breaches()
        return b.select("periods", "failures",
                        *backtest.kupiec_columns(F.col("periods"), F.col("failures"), F.lit(self.p.alpha)))

    def report(self) -> DataFrame:
        """One row: var, cvar, both intervals, periods, failures, lr, p_value."""
        t = self.tail_row
        var_iv, cvar_iv = self.intervals()
        vi = var_iv.first()
        ci = cvar_iv.first()
        k = self.kupiec().first()
        row = (t["var"], t["cvar"], vi["var_lo"], vi["var_hi"], ci["cvar_lo"], ci["cvar_hi"],
               int(k["periods"]), int(k["failures"]), k["lr"], k["p_value"])
        return self.spark.createDataFrame([row], REPORT_SCHEMA)


REPORT_SCHEMA = (
    "var double, cvar double, var_lo double, var_hi double, cvar_lo double, cvar_hi double, "
    "periods bigint, failures bigint, lr double, p_value double"
)
