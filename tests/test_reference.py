"""Jobs against independent DuckDB statements over the same tables."""

import pytest

from riskweave.plans import jobs
from riskweave.plans import reference_sql as R

from .compare import assert_same_rows, duck
from .conftest import data_dir

CASES = [
    (jobs.ingest_quote_files, R.OBSERVATIONS),
    (jobs.quarantine_quotes, R.QUARANTINE),
    (jobs.upsert_day_closes, R.DAY_CLOSES),
    (jobs.scan_factor_quotes, R.FACTOR_SCAN),
    (jobs.select_price_field, R.PRICE_FIELD),
    (jobs.orphan_quotes, R.ORPHANS),
    (jobs.validate_runs, R.RUN_VALIDATION),
    (jobs.run_calendar, R.RUN_CALENDAR),
    (jobs.series_profile, R.SERIES_PROFILE),
    (jobs.filter_min_history, R.MIN_HISTORY_ROWS),
    (jobs.limit_universe, R.FIRST_N_INSTRUMENTS),
    (jobs.trimmed_histories, R.TRIMMED_HISTORIES),
    (jobs.price_panel, R.PRICE_PANEL),
    (jobs.fill_business_days, R.FILLED_PANEL),
    (jobs.factor_panel, R.FACTOR_PANEL),
    (jobs.horizon_returns, R.HORIZON_RETURNS),
    (jobs.factor_returns, R.FACTOR_RETURNS),
    (jobs.series_head_tail, R.HEAD_TAIL),
    (jobs.union_series, R.SERIES_UNION),
    (jobs.rescale_series, R.RESCALED_FACTORS),
    (jobs.factor_moments, R.FACTOR_MOMENTS),
    (jobs.instrument_return_moments, R.INSTRUMENT_RETURN_MOMENTS),
    (jobs.factor_covariance, R.FACTOR_COVARIANCE),
    (jobs.factor_correlation, R.FACTOR_CORRELATION),
    (jobs.return_histogram, R.RETURN_HISTOGRAM),
    (jobs.kernel_density, R.KERNEL_DENSITY),
    (jobs.pivot_factors, R.FACTOR_PIVOT),
    (jobs.factor_features, R.FACTOR_FEATURES),
    (jobs.latest_positions, R.LATEST_POSITIONS),
    (jobs.portfolio_pnl, R.PORTFOLIO_PNL),
    (jobs.tail_risk_by_instrument, R.INSTRUMENT_TAIL_RISK),
    (jobs.tail_risk_by_portfolio, R.PORTFOLIO_TAIL_RISK),
    (jobs.walk_forward_backtest, R.WALK_FORWARD),
    (jobs.stress_replay, R.STRESS_REPLAY),
    (jobs.explain_pnl, R.SNAPSHOT_CHANGES),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, sf, job, sql):
    root = data_dir(sf)
    got = job(spark, root)
    ref = duck(root).execute(sql)
    ref_cols = [d[0] for d in ref.description]
    expected = ref.fetchall()
    rows = got.select(*ref_cols).collect()
    assert_same_rows(rows, expected, ref_cols, rel=1e-9, abs_tol=1e-7)
