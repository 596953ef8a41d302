"""Named jobs over a folder of input tables.

Each job takes ``(spark, root)``, where ``root`` holds ``quotes.parquet``,
``factor_quotes.parquet`` and the other input tables, runs with the standard
report parameters (:class:`~riskweave.plans.params.RunParams`) and returns a
DataFrame.  Jobs whose result is a table of record write it under the shared
work folder first and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import backtest, bootstrap, checks, closes, model, positions, replay, series, stats, tails
from riskweave.plans import batch, fitted
from riskweave.plans.params import RunParams
from riskweave.plans.pipeline import History, Report
from riskweave.session import materialize, table_path
from riskweave.sources import quotes as q
from riskweave.sources.tables import MarketData

DEFAULT = RunParams()
UNIVERSE_SIZE = 150
HISTOGRAM_BINS = 200
PNL_HISTOGRAM_BINS = 10
DENSITY_POINTS = 100
LARGE_SCENARIO_COUNT = 100_000_000
APPROX_RANK_ERROR = 0.001
FORECAST_WINDOW = 250


def _history(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> History:
    return History(MarketData(spark, root), params)


def _report(spark: SparkSession, root: str, params: RunParams = DEFAULT) -> Report:
    return Report(_history(spark, root, params), params)


# Sources and validation -----------------------------------------------------

def ingest_quote_files(spark: SparkSession, root: str) -> DataFrame:
    """Observations table: one row per distinct valid delivery."""
    raw = q.read_quote_files(spark, f"{root.rstrip('/')}/quotes.parquet", "parquet")
    return materialize(q.observations(raw), "observations")


def quarantine_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table: distinct rejected deliveries with a reason."""
    return materialize(q.quarantine_quotes(MarketData(spark, root).quotes), "quarantine")


def upsert_day_closes(spark: SparkSession, root: str) -> DataFrame:
    """Keyed day-close table after merging every valid delivery."""
    rows = closes.close_rows(MarketData(spark, root).quotes)
    return materialize(closes.merge_day_closes(None, rows), "day_closes")


def scan_factor_quotes(spark: SparkSession, root: str) -> DataFrame:
    d = MarketData(spark, root)
    return q.scan_named_factors(d.factor_quotes, d.factor_names, DEFAULT.start, DEFAULT.end)


def unpivot_factors(spark: SparkSession, root: str) -> DataFrame:
    """Long factor quotes from wide factor sheets."""
    return q.unpivot_sheets(spark.read.parquet(f"{root.rstrip('/')}/factor_sheets.parquet"))


def select_price_field(spark: SparkSession, root: str) -> DataFrame:
    d = MarketData(spark, root)
    return q.select_price_field(d.factor_quotes, d.factor_names)


def orphan_quotes(spark: SparkSession, root: str) -> DataFrame:
    d = MarketData(spark, root)
    return checks.orphan_references(d.quotes, d.positions, d.instruments)


def validate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Decision on every request; the rejected ones are also written to a quarantine table."""
    d = MarketData(spark, root)
    decided = materialize(checks.validate_runs(d.risk_runs, d.positions), "run_validation")
    materialize(decided.where(~F.col("valid")), "rejected_runs")
    return decided


def run_calendar(spark: SparkSession, root: str) -> DataFrame:
    return checks.run_calendar(MarketData(spark, root).risk_runs)


# Series ---------------------------------------------------------------------

def series_profile(spark: SparkSession, root: str) -> DataFrame:
    obs = q.observations(MarketData(spark, root).quotes)
    return series.series_profile(obs, min_years=DEFAULT.min_years, days_per_year=DEFAULT.days_per_year)


def filter_min_history(spark: SparkSession, root: str) -> DataFrame:
    obs = q.observations(MarketData(spark, root).quotes)
    return series.filter_min_history(obs, min_years=DEFAULT.min_years, days_per_year=DEFAULT.days_per_year)


def limit_universe(spark: SparkSession, root: str) -> DataFrame:
    quotes = MarketData(spark, root).quotes
    return series.limit_universe(quotes, q.observations(quotes), UNIVERSE_SIZE)


def trimmed_histories(spark: SparkSession, root: str) -> DataFrame:
    obs = q.observations(MarketData(spark, root).quotes)
    return series.trim_and_pad(obs, DEFAULT.start, DEFAULT.end)


def price_panel(spark: SparkSession, root: str) -> DataFrame:
    """Panel table: filtered, trimmed and filled business-day prices."""
    return materialize(_history(spark, root).instrument_panel(), "price_panel")


def fill_business_days(spark: SparkSession, root: str) -> DataFrame:
    p = DEFAULT
    obs = q.valid_quotes(MarketData(spark, root).quotes)
    return series.fill_business_days(obs, p.start, p.end, key="instrument_id", order=("seq",))


def factor_panel(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).factor_panel()


def horizon_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns table of every instrument."""
    return _history(spark, root).returns


def factor_returns(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).factor_returns


def series_head_tail(spark: SparkSession, root: str) -> DataFrame:
    return series.head_tail(_history(spark, root).instrument_panel(), 5)


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    return series.sliding_windows(_history(spark, root).instrument_panel(), DEFAULT.horizon)


def union_series(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return series.union_series(h.instrument_panel(), h.factor_panel())


def rescale_series(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return series.rescale_series(h.factor_panel(), h.data.factor_names)


# Factor statistics ----------------------------------------------------------

def factor_moments(spark: SparkSession, root: str) -> DataFrame:
    return stats.moments(_history(spark, root).factor_returns, ["symbol"], "ret")


def instrument_return_moments(spark: SparkSession, root: str) -> DataFrame:
    return stats.moments(_history(spark, root).returns, ["instrument_id"], "ret")


def factor_covariance(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return stats.pair_matrix(h.pivot(), h.symbols, "covariance")


def factor_correlation(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return stats.pair_matrix(h.pivot(), h.symbols, "correlation")


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(_history(spark, root).factor_returns, ["symbol"], "ret", HISTOGRAM_BINS)


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return stats.kernel_density(_history(spark, root).factor_returns, ["symbol"], "ret", DENSITY_POINTS)


def compare_densities(spark: SparkSession, root: str) -> DataFrame:
    """Density of observed factor returns next to that of the normal scenarios."""
    h = _history(spark, root)
    observed = h.factor_returns.select("symbol", F.lit("observed").alias("sample"), F.col("ret").alias("x"))
    sims = h.normal_scenarios(DEFAULT.n_trials, DEFAULT.seed)
    stacked = F.array(*[F.struct(F.lit(s).alias("symbol"), F.col(f"f{k}").alias("x"))
                        for k, s in enumerate(h.symbols)])
    simulated = sims.select(F.inline(stacked)).select("symbol", F.lit("scenario").alias("sample"), "x")
    both = observed.unionByName(simulated)
    return stats.kernel_density(both, ["symbol", "sample"], "x", DENSITY_POINTS)


# Factor model ---------------------------------------------------------------

def pivot_factors(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).pivot()


def factor_features(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).features


def fit_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """Loadings table: 3K+1 OLS weights per instrument."""
    return _history(spark, root).loadings


def model_residuals(spark: SparkSession, root: str) -> DataFrame:
    h = _history(spark, root)
    return model.model_residuals(h.returns, h.features, h.loadings, max_dates=h.calendar_days)


def factor_model_fit_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well the factor model explains each instrument's returns."""
    terms = 1 + 3 * MarketData(spark, root).factor_names.count()
    return model.fit_quality(model_residuals(spark, root), terms)


def price_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Quoted and carried-forward days of every instrument in the price panel."""
    obs = q.observations(MarketData(spark, root).quotes)
    return series.staleness(price_panel(spark, root), obs, DEFAULT.start, DEFAULT.end)


# Holdings and realised P&L --------------------------------------------------

def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Holdings table after merging every position restatement."""
    batch = MarketData(spark, root).positions
    return materialize(positions.merge_positions(None, batch), "holdings")


def portfolio_exposures(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).exposure


def portfolio_pnl(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).realised_pnl


def model_pnl_history(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    e = r.exposure_vector
    model_pnl = sum((F.lit(float(w)) * F.col(f"x{j}") for j, w in enumerate(e)), F.lit(0.0))
    predicted = r.h.features.select("date", model_pnl.alias("model_pnl"))
    realised = r.realised_pnl.select("date", F.col("pnl").alias("realised_pnl"))
    return predicted.join(realised, "date", "left")


def tail_risk_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    rets = _history(spark, root).returns
    return tails.ranked_tail(rets, ["instrument_id"], "ret", DEFAULT.alpha).select("instrument_id", "n", "var", "cvar")


def approx_tail_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quantile per instrument; small series (n < 100) are ranked exactly."""
    rets = _history(spark, root).returns
    sizes = rets.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = rets.join(sizes, "instrument_id")
    approx = tails.approx_tail(sized.where(F.col("_n") >= 100), ["instrument_id"], "ret", DEFAULT.alpha)
    exact = tails.ranked_tail(sized.where(F.col("_n") < 100), ["instrument_id"], "ret", DEFAULT.alpha)
    return approx.select("instrument_id", "n", "var").unionByName(exact.select("instrument_id", "n", "var"))


def tail_risk_by_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Historical VaR and CVaR for every portfolio snapshot."""
    d = MarketData(spark, root)
    h = History(d, DEFAULT)
    latest = positions.latest_positions(d.positions)
    snaps = latest.select("portfolio_id", "as_of").distinct()
    pnl = backtest.portfolio_pnl(h.returns, latest, group=("portfolio_id", "as_of"))
    measured = tails.ranked_tail(pnl, ["portfolio_id", "as_of"], "pnl", DEFAULT.alpha)
    return snaps.join(measured, ["portfolio_id", "as_of"], "left").select(
        "portfolio_id", "as_of", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_periods"),
        "var", "cvar")


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Kupiec test of every portfolio snapshot against forecasts made before each period."""
    d = MarketData(spark, root)
    group = ("portfolio_id", "as_of")
    latest = positions.latest_positions(d.positions)
    pnl = backtest.portfolio_pnl(History(d, DEFAULT).returns, latest, group)
    tested = backtest.walk_forward(pnl, group, FORECAST_WINDOW, DEFAULT.horizon, DEFAULT.alpha)
    counts = tested.groupBy(*group).agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(F.col("pnl") < F.col("forecast")).alias("failures"))
    counts = latest.select(*group).distinct().join(counts, [*group], "left").fillna(0, ["periods", "failures"])
    return counts.select(*group, "periods", "failures",
                         *backtest.kupiec_columns(F.col("periods"), F.col("failures"), F.lit(DEFAULT.alpha)))


def _day_closes(data: MarketData) -> DataFrame:
    return closes.merge_day_closes(None, closes.close_rows(data.quotes))


def stress_replay(spark: SparkSession, root: str) -> DataFrame:
    """What every portfolio snapshot would have gained or lost in each stress window."""
    d = MarketData(spark, root)
    return replay.stress_replay(positions.latest_positions(d.positions), _day_closes(d), d.stress_windows)


def explain_pnl(spark: SparkSession, root: str) -> DataFrame:
    """How much of each portfolio's change between snapshots came from prices and from trades."""
    d = MarketData(spark, root)
    return replay.explain_changes(positions.latest_positions(d.positions), _day_closes(d))


# Scenarios and tail measures ------------------------------------------------

def normal_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).normal_scenarios(DEFAULT.n_trials, DEFAULT.seed)


def scenario_pnl_normal(spark: SparkSession, root: str) -> DataFrame:
    """Scenario P&L table of the standard portfolio."""
    return _report(spark, root).scenario_pnl


def value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).tail().select("n", "k", "var")


def conditional_var(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).tail().select("n", "k", "cvar")


def var_contribution_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Where the standard portfolio's risk sits: each holding's part of its VaR."""
    return _report(spark, root).contributions()


def scenario_pnl_histogram(spark: SparkSession, root: str) -> DataFrame:
    pnl = _report(spark, root).scenario_pnl.withColumn("_all", F.lit(0))
    return stats.histogram(pnl, ["_all"], "pnl", PNL_HISTOGRAM_BINS).drop("_all")


def approx_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """VaR and CVaR of a very large scenario table from a quantile sketch.

    The sketch's rank error is ``n / accuracy`` (here a tenth of the allowed
    error); CVaR is the mean of the values at or below the sketched VaR.  The
    scenarios are generated and revalued once into a P&L table (the hashing
    is the costly part), then both passes read that table.
    """
    r = _report(spark, root)
    n = LARGE_SCENARIO_COUNT
    sims = r.h.normal_scenarios(n, DEFAULT.seed)
    pnl = materialize(model.revalue(sims, r.exposure_vector, r.h.n_factors), "large_scenario_pnl")
    accuracy = int(10 / APPROX_RANK_ERROR)
    var = pnl.agg(F.percentile_approx("pnl", DEFAULT.alpha, accuracy)).first()[0]
    below = pnl.where(F.col("pnl") <= F.lit(var)).agg(F.avg("pnl")).first()[0]
    return spark.createDataFrame([(n, var, below)], "n bigint, var double, cvar double")


def count_var_breaches(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).breaches()


def breach_dates(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return backtest.breach_dates(r.realised_pnl, r.var)


def kupiec_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).kupiec()


def bootstrap_replicates(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).replicates()


def bootstrap_var_interval(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).intervals()[0]


def bootstrap_cvar_interval(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).intervals()[1]


def risk_report_normal(spark: SparkSession, root: str) -> DataFrame:
    """Report row of the standard request, written to a results table."""
    return materialize(_report(spark, root, DEFAULT.with_(sampler="normal")).report(), "risk_report")


def risk_report_all_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Scenario VaR and CVaR of every portfolio snapshot on one shared scenario set."""
    d = MarketData(spark, root)
    h = History(d, DEFAULT)
    group = ("portfolio_id", "as_of")
    latest = positions.latest_positions(d.positions)
    snaps = latest.select(*group).distinct()
    expo = model.exposures(latest.select(*group, "instrument_id", "quantity"), h.loadings, h.n_terms, group)
    sims = h.normal_scenarios(DEFAULT.n_trials, DEFAULT.seed)
    pnl = materialize(model.revalue_many(sims, expo, DEFAULT.n_trials, h.n_terms, h.n_factors, group),
                      "portfolio_scenario_pnl")
    # Two joins read the measures; written first, they are ranked once.
    measured = materialize(tails.tail_measures(pnl, list(group), "pnl", DEFAULT.alpha), "portfolio_tails")
    realised = backtest.portfolio_pnl(h.returns, latest, group=group)
    counted = realised.join(measured.select(*group, "var"), list(group)).groupBy(*group).agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum((F.col("pnl") < F.col("var")).cast("long")).alias("failures"))
    out = snaps.join(measured, list(group), "left").join(counted, list(group), "left").select(
        *group, "var", "cvar",
        F.coalesce(F.col("periods"), F.lit(0)).cast("long").alias("periods"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))
    return materialize(out, "portfolio_reports")


# Request batches --------------------------------------------------------------

def risk_runs_batch(spark: SparkSession, root: str) -> DataFrame:
    """One report row per runnable request, written to a results table."""
    data = MarketData(spark, root)
    return batch.resume_runs(spark, data, table_path(spark, "run_results"), table_path(spark, "run_quarantine"))


def resume_risk_runs(spark: SparkSession, root: str) -> DataFrame:
    """A batch stopped after two reports, then started again to completion."""
    data = MarketData(spark, root)
    results, quarantine = table_path(spark, "run_results"), table_path(spark, "run_quarantine")
    batch.resume_runs(spark, data, results, quarantine, max_runs=2)
    return batch.resume_runs(spark, data, results, quarantine)


# Distribution fits and fitted scenarios ---------------------------------------

def fit_closed_form_distributions(spark: SparkSession, root: str) -> DataFrame:
    from riskweave.operators.distributions import closed_form_fits

    return closed_form_fits(_history(spark, root).factor_returns)


def fit_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Twenty family fits per factor, failed fits recorded."""
    return fitted.fits(_history(spark, root)).drop("family_order")


def score_distributions(spark: SparkSession, root: str) -> DataFrame:
    return fitted.scores(_history(spark, root)).drop("family_order")


def best_fit_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The chosen fit of each factor (written table)."""
    return fitted.best(_history(spark, root))


def describe_fits(spark: SparkSession, root: str) -> DataFrame:
    from riskweave.operators.distributions import describe

    return describe(fitted.best(_history(spark, root)))


def fitted_density_curve(spark: SparkSession, root: str) -> DataFrame:
    return fitted.density_curve(_history(spark, root))


def fitted_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return fitted.fitted_scenarios(_history(spark, root), DEFAULT.n_trials, DEFAULT.seed)


def scenario_pnl_fitted(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, DEFAULT.with_(sampler="fitted")).scenario_pnl


def risk_report_fitted(spark: SparkSession, root: str) -> DataFrame:
    """Report row under best-fit scenarios, written to a results table."""
    return materialize(_report(spark, root, DEFAULT.with_(sampler="fitted")).report(), "risk_report_fitted")


# Incremental update -------------------------------------------------------------

def incremental_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns table kept by yearly incremental runs over quote arrivals."""
    import datetime as dt

    from riskweave.streaming.incremental import run_update
    from riskweave.streaming.panel_store import PanelStore

    quotes = MarketData(spark, root).quotes
    path = table_path(spark, "incremental")
    years = [r[0] for r in quotes.select(F.year("received_at").alias("y")).distinct().orderBy("y").collect()
             if r[0] is not None]
    for y in years:
        run_update(spark, quotes, path, DEFAULT, until=dt.datetime(y, 12, 31, 23, 59, 59, 999999))
    run_update(spark, quotes, path, DEFAULT)
    return PanelStore(spark, path, DEFAULT).returns()
