"""Reference statements in DuckDB SQL for the standard-parameter jobs.

Each constant states, in a second engine and by a different formulation
(an ``ASOF`` join for the fill, a self-join for covariance, ordered
aggregates for first and last rows), what the job of the same purpose
returns over the input tables registered as views.  Tests compare the two.
"""

VALID_QUOTES = """
    SELECT instrument_id, trade_date, seq, adj_close AS value
    FROM quotes
    WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND NOT isinf(adj_close)
"""

OBSERVATIONS = f"SELECT DISTINCT * FROM ({VALID_QUOTES})"

QUARANTINE = """
    SELECT DISTINCT seq, instrument_id, trade_date,
           CASE WHEN adj_close IS NULL THEN 'missing' ELSE 'not_finite' END AS reason
    FROM quotes
    WHERE adj_close IS NULL OR isnan(adj_close) OR isinf(adj_close)
"""

DAY_CLOSES = """
    SELECT instrument_id, trade_date, value, seq, received_at FROM (
        SELECT instrument_id, trade_date, adj_close AS value, seq, received_at,
               row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY seq DESC) AS r
        FROM quotes
        WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND NOT isinf(adj_close))
    WHERE r = 1
"""

FACTOR_SCAN = """
    SELECT symbol, trade_date, open, high, low, close, adj_close, volume
    FROM factor_quotes
    WHERE symbol IN (SELECT symbol FROM factor_names)
      AND trade_date >= DATE '2018-01-23' AND trade_date < DATE '2023-01-23'
"""

PRICE_FIELD = """
    SELECT q.symbol, n.name, n.position, q.trade_date, q.adj_close
    FROM factor_quotes q JOIN factor_names n ON q.symbol = n.symbol
"""

ORPHANS = """
    SELECT instrument_id, 'quotes' AS source, count(*) AS rows FROM quotes
    WHERE instrument_id IS NOT NULL AND instrument_id NOT IN (SELECT instrument_id FROM instruments)
    GROUP BY instrument_id
    UNION ALL
    SELECT instrument_id, 'positions' AS source, count(*) AS rows FROM positions
    WHERE instrument_id NOT IN (SELECT instrument_id FROM instruments)
    GROUP BY instrument_id
"""

RUN_VALIDATION = """
    SELECT run_id, reason IS NULL AS valid, reason FROM (
        SELECT r.run_id,
            CASE
                WHEN r.start_date >= r.end_date THEN 'bad_range'
                WHEN lower(trim(r.sampler)) NOT IN ('normal', 'fitted') THEN 'bad_sampler'
                WHEN r.n_trials < 1 OR r.horizon < 2 OR r.replicates < 1 OR r.alpha <= 0 OR r.alpha >= 1
                     OR r.ci_p <= 0 OR r.ci_p >= 1 OR r.days_per_year < 1 THEN 'bad_parameters'
                WHEN NOT EXISTS (SELECT 1 FROM positions p
                                 WHERE p.portfolio_id = r.portfolio_id AND p.as_of = r.as_of) THEN 'no_holdings'
            END AS reason
        FROM risk_runs r)
"""

RUN_CALENDAR = """
    SELECT r.run_id, CAST(d.d AS DATE) AS date
    FROM risk_runs r,
         LATERAL (SELECT unnest(generate_series(CAST(r.start_date AS TIMESTAMP),
                                                CAST(r.end_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                                INTERVAL 1 DAY)) AS d) d
    WHERE r.start_date < r.end_date AND isodow(d.d) < 6
"""

SERIES_PROFILE = f"""
    SELECT instrument_id,
           min(trade_date) AS first_date, first(value ORDER BY trade_date, seq, value) AS first_value,
           max(trade_date) AS last_date, last(value ORDER BY trade_date, seq, value) AS last_value,
           count(*) AS n_rows,
           date_diff('day', min(trade_date), max(trade_date)) / 260.0 AS years,
           date_diff('day', min(trade_date), max(trade_date)) / 260.0 >= 5 AS kept
    FROM ({OBSERVATIONS}) GROUP BY instrument_id
"""

MIN_HISTORY_ROWS = f"""
    SELECT * FROM ({OBSERVATIONS})
    WHERE instrument_id IN (
        SELECT instrument_id FROM ({OBSERVATIONS}) GROUP BY instrument_id
        HAVING date_diff('day', min(trade_date), max(trade_date)) / 260.0 >= 5)
"""

FIRST_N_INSTRUMENTS = f"""
    SELECT * FROM ({OBSERVATIONS})
    WHERE instrument_id IN (
        SELECT DISTINCT instrument_id FROM quotes WHERE instrument_id IS NOT NULL
        ORDER BY instrument_id LIMIT 150)
"""

TRIMMED_HISTORIES = f"""
    WITH r AS (
        SELECT * FROM ({OBSERVATIONS})
        WHERE trade_date BETWEEN DATE '2018-01-23' AND DATE '2023-01-23'),
    b AS (
        SELECT instrument_id, min(trade_date) AS lo, max(trade_date) AS hi,
               first(value ORDER BY trade_date, seq, value) AS fv,
               last(value ORDER BY trade_date, seq, value) AS lv
        FROM r GROUP BY instrument_id)
    SELECT instrument_id, trade_date, seq, value, false AS padded FROM r
    UNION ALL
    SELECT instrument_id, DATE '2018-01-23', NULL, fv, true FROM b WHERE lo <> DATE '2018-01-23'
    UNION ALL
    SELECT instrument_id, DATE '2023-01-23', NULL, lv, true FROM b WHERE hi <> DATE '2023-01-23'
"""

CALENDAR = """
    SELECT CAST(d AS DATE) AS date
    FROM generate_series(TIMESTAMP '2018-01-23', TIMESTAMP '2023-01-22', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) < 6
"""


def _filled(rows: str, key: str, order: str) -> str:
    """As-of fill of in-range ``rows`` (key, trade_date, value, ...) over the calendar."""
    return f"""
    WITH r AS ({rows}),
    opening AS (
        SELECT {key}, first(value ORDER BY {order}) AS open_value FROM r GROUP BY {key}),
    days AS (
        SELECT {key},
               CASE isodow(trade_date) WHEN 6 THEN trade_date + 2 WHEN 7 THEN trade_date + 1
                    ELSE trade_date END AS eff,
               last(value ORDER BY {order}) AS value
        FROM r GROUP BY ALL),
    grid AS (SELECT o.{key}, c.date, o.open_value FROM opening o CROSS JOIN ({CALENDAR}) c)
    SELECT g.{key}, g.date, coalesce(d.value, g.open_value) AS value
    FROM grid g ASOF LEFT JOIN days d ON g.{key} = d.{key} AND g.date >= d.eff
    """


PRICE_PANEL = _filled(f"""
    SELECT * FROM ({VALID_QUOTES})
    WHERE trade_date BETWEEN DATE '2018-01-23' AND DATE '2023-01-23'
      AND instrument_id IN (
        SELECT instrument_id FROM ({VALID_QUOTES}) GROUP BY instrument_id
        HAVING date_diff('day', min(trade_date), max(trade_date)) / 260.0 >= 5)
""", "instrument_id", "trade_date, seq, value")

FILLED_PANEL = _filled(f"""
    SELECT * FROM ({VALID_QUOTES})
    WHERE trade_date BETWEEN DATE '2018-01-23' AND DATE '2023-01-23'
""", "instrument_id", "trade_date, seq, value")

FACTOR_PANEL = _filled("""
    SELECT symbol, trade_date, adj_close AS value FROM factor_quotes
    WHERE symbol IN (SELECT symbol FROM factor_names)
      AND trade_date >= DATE '2018-01-23' AND trade_date < DATE '2023-01-23'
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND NOT isinf(adj_close)
""", "symbol", "trade_date, value")

HORIZON_RETURNS = f"""
    SELECT instrument_id, date, ret FROM (
        SELECT instrument_id, date,
               value - lag(value, 9) OVER (PARTITION BY instrument_id ORDER BY date) AS ret
        FROM ({PRICE_PANEL}))
    WHERE ret IS NOT NULL
"""

FACTOR_RETURNS = f"""
    SELECT symbol, date, ret FROM (
        SELECT symbol, date, value - lag(value, 9) OVER (PARTITION BY symbol ORDER BY date) AS ret
        FROM ({FACTOR_PANEL}))
    WHERE ret IS NOT NULL
"""

HEAD_TAIL = f"""
    WITH p AS (
        SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY date) AS rh,
                  row_number() OVER (PARTITION BY instrument_id ORDER BY date DESC) AS rt
        FROM ({PRICE_PANEL}))
    SELECT instrument_id, 'head' AS side, rh AS rank, date, value FROM p WHERE rh <= 5
    UNION ALL
    SELECT instrument_id, 'tail' AS side, rt AS rank, date, value FROM p WHERE rt <= 5
"""

SERIES_UNION = f"""
    SELECT CAST(instrument_id AS VARCHAR) AS series_id, 'instrument' AS kind, date, value FROM ({PRICE_PANEL})
    UNION ALL
    SELECT symbol AS series_id, 'factor' AS kind, date, value FROM ({FACTOR_PANEL})
"""

RESCALED_FACTORS = f"""
    SELECT p.symbol, p.date, p.value, p.value * n.chart_scale AS scaled
    FROM ({FACTOR_PANEL}) p JOIN factor_names n USING (symbol)
"""

FACTOR_MOMENTS = f"""
    SELECT symbol, count(ret) AS n, min(ret) AS min, max(ret) AS max, avg(ret) AS mean, stddev_pop(ret) AS std
    FROM ({FACTOR_RETURNS}) GROUP BY symbol
"""

INSTRUMENT_RETURN_MOMENTS = f"""
    SELECT instrument_id, count(ret) AS n, min(ret) AS min, max(ret) AS max, avg(ret) AS mean,
           stddev_pop(ret) AS std
    FROM ({HORIZON_RETURNS}) GROUP BY instrument_id
"""

FACTOR_COVARIANCE = f"""
    WITH r AS ({FACTOR_RETURNS})
    SELECT a.symbol AS left_symbol, b.symbol AS right_symbol, covar_samp(a.ret, b.ret) AS covariance
    FROM r a JOIN r b ON a.date = b.date
    WHERE a.symbol IN (SELECT symbol FROM factor_names) AND b.symbol IN (SELECT symbol FROM factor_names)
    GROUP BY ALL
"""

FACTOR_CORRELATION = f"""
    WITH r AS ({FACTOR_RETURNS})
    SELECT a.symbol AS left_symbol, b.symbol AS right_symbol, corr(a.ret, b.ret) AS correlation
    FROM r a JOIN r b ON a.date = b.date
    GROUP BY ALL
"""

RETURN_HISTOGRAM = f"""
    WITH r AS ({FACTOR_RETURNS}),
    s AS (
        SELECT symbol, count(*) AS n,
               CASE WHEN min(ret) = max(ret) THEN min(ret) - 0.5 ELSE min(ret) END AS lo,
               CASE WHEN min(ret) = max(ret) THEN max(ret) + 0.5 ELSE max(ret) END AS hi
        FROM r GROUP BY symbol),
    c AS (
        SELECT r.symbol, least(CAST(floor((r.ret - s.lo) / ((s.hi - s.lo) / 200)) AS INTEGER), 199) AS bin,
               count(*) AS cnt
        FROM r JOIN s USING (symbol) GROUP BY ALL)
    SELECT s.symbol, CAST(b.bin AS INTEGER) AS bin,
           s.lo + b.bin * ((s.hi - s.lo) / 200) AS lo,
           s.lo + (b.bin + 1) * ((s.hi - s.lo) / 200) AS hi,
           s.lo + (b.bin + 0.5) * ((s.hi - s.lo) / 200) AS center,
           coalesce(c.cnt, 0) AS count,
           coalesce(c.cnt, 0) / (s.n * ((s.hi - s.lo) / 200)) AS density
    FROM s CROSS JOIN range(200) b(bin)
    LEFT JOIN c ON c.symbol = s.symbol AND c.bin = b.bin
"""

KERNEL_DENSITY = f"""
    WITH r AS ({FACTOR_RETURNS}),
    s AS (
        SELECT symbol, count(*) AS n, min(ret) AS mn, max(ret) AS mx,
               1.06 * stddev_pop(ret) * pow(count(*), -0.2) AS h
        FROM r GROUP BY symbol HAVING max(ret) > min(ret)),
    g AS (SELECT s.*, i.i, s.mn + i.i * (s.mx - s.mn) / 100 AS x FROM s CROSS JOIN range(100) i(i))
    SELECT g.symbol, CAST(g.i AS INTEGER) AS i, g.x,
           sum(exp(-0.5 * ((g.x - r.ret) / g.h) * ((g.x - r.ret) / g.h))) / sqrt(2 * pi()) / (g.n * g.h) AS density
    FROM g JOIN r USING (symbol)
    GROUP BY g.symbol, g.i, g.x, g.n, g.h
"""

FACTOR_PIVOT = f"""
    SELECT r.date,
           max(r.ret) FILTER (WHERE n.position = 0) AS f0,
           max(r.ret) FILTER (WHERE n.position = 1) AS f1,
           max(r.ret) FILTER (WHERE n.position = 2) AS f2,
           max(r.ret) FILTER (WHERE n.position = 3) AS f3
    FROM ({FACTOR_RETURNS}) r JOIN factor_names n USING (symbol)
    GROUP BY r.date
"""

FACTOR_FEATURES = f"""
    SELECT date, 1.0 AS x0,
           f0 * abs(f0) AS x1, f1 * abs(f1) AS x2, f2 * abs(f2) AS x3, f3 * abs(f3) AS x4,
           sign(f0) * sqrt(abs(f0)) AS x5, sign(f1) * sqrt(abs(f1)) AS x6,
           sign(f2) * sqrt(abs(f2)) AS x7, sign(f3) * sqrt(abs(f3)) AS x8,
           f0 AS x9, f1 AS x10, f2 AS x11, f3 AS x12
    FROM ({FACTOR_PIVOT})
    WHERE f0 IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL
"""

LATEST_POSITIONS = """
    SELECT portfolio_id, instrument_id, as_of, position_id, quantity, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY portfolio_id, instrument_id, as_of
                                     ORDER BY updated_at DESC, position_id DESC) AS r
        FROM (SELECT DISTINCT * FROM positions))
    WHERE r = 1
"""

PORTFOLIO_PNL = f"""
    SELECT r.date, sum(coalesce(p.quantity, 0) * r.ret) AS pnl
    FROM ({HORIZON_RETURNS}) r
    JOIN ({LATEST_POSITIONS}) p ON p.instrument_id = r.instrument_id
    WHERE p.portfolio_id = 7000000000001 AND p.as_of = DATE '2023-01-20'
    GROUP BY r.date
"""

INSTRUMENT_TAIL_RISK = f"""
    WITH r AS (
        SELECT instrument_id, ret,
               row_number() OVER (PARTITION BY instrument_id ORDER BY ret) AS rk,
               count(*) OVER (PARTITION BY instrument_id) AS n
        FROM ({HORIZON_RETURNS})),
    k AS (SELECT *, greatest(round_even(n * 0.05, 0), 1) AS k FROM r)
    SELECT instrument_id, any_value(n) AS n, max(ret) AS var, avg(ret) AS cvar
    FROM k WHERE rk <= k GROUP BY instrument_id
"""

PORTFOLIO_TAIL_RISK = f"""
    WITH lp AS ({LATEST_POSITIONS}),
    pnl AS (
        SELECT p.portfolio_id, p.as_of, r.date, sum(coalesce(p.quantity, 0) * r.ret) AS pnl
        FROM ({HORIZON_RETURNS}) r JOIN lp p ON p.instrument_id = r.instrument_id
        GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY portfolio_id, as_of ORDER BY pnl) AS rk,
                  count(*) OVER (PARTITION BY portfolio_id, as_of) AS n
        FROM pnl),
    m AS (
        SELECT portfolio_id, as_of, any_value(n) AS n, max(pnl) AS var, avg(pnl) AS cvar
        FROM ranked WHERE rk <= greatest(round_even(n * 0.05, 0), 1) GROUP BY ALL)
    SELECT s.portfolio_id, s.as_of, coalesce(m.n, 0) AS n_periods, m.var, m.cvar
    FROM (SELECT DISTINCT portfolio_id, as_of FROM lp) s
    LEFT JOIN m USING (portfolio_id, as_of)
"""

WALK_FORWARD = f"""
    WITH lp AS ({LATEST_POSITIONS}),
    pnl AS (
        SELECT p.portfolio_id, p.as_of, r.date, sum(coalesce(p.quantity, 0) * r.ret) AS pnl
        FROM ({HORIZON_RETURNS}) r JOIN lp p ON p.instrument_id = r.instrument_id
        GROUP BY ALL),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY portfolio_id, as_of ORDER BY date) - 1 AS i FROM pnl),
    forecast AS (
        SELECT a.portfolio_id, a.as_of, a.i, any_value(a.pnl) AS pnl, list_sort(list(b.pnl))[12] AS var
        FROM placed a JOIN placed b
          ON a.portfolio_id = b.portfolio_id AND a.as_of = b.as_of AND b.i BETWEEN a.i - 258 AND a.i - 9
        WHERE a.i >= 258 GROUP BY ALL),
    counted AS (
        SELECT portfolio_id, as_of, count(*) AS periods, count(*) FILTER (pnl < var) AS failures
        FROM forecast GROUP BY ALL)
    SELECT s.portfolio_id, s.as_of, coalesce(periods, 0) AS periods, coalesce(failures, 0) AS failures
    FROM (SELECT DISTINCT portfolio_id, as_of FROM lp) s LEFT JOIN counted USING (portfolio_id, as_of)
"""

STRESS_REPLAY = f"""
    WITH lp AS ({LATEST_POSITIONS}),
    closes AS ({DAY_CLOSES}),
    opening AS (
        SELECT w.*, c.instrument_id, max_by(c.value, c.trade_date) AS base
        FROM stress_windows w JOIN closes c ON c.trade_date <= w.start_date
        WHERE EXISTS (FROM closes l WHERE l.instrument_id = c.instrument_id
                      AND l.trade_date > w.start_date AND l.trade_date < w.end_date)
        GROUP BY ALL),
    days AS (
        SELECT stress_name, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM stress_windows),
    moves AS (
        SELECT o.instrument_id, o.stress_name, o.day, c.value - o.base AS move
        FROM (SELECT * FROM opening JOIN days USING (stress_name) WHERE isodow(day) <= 5) o
        ASOF JOIN closes c ON o.instrument_id = c.instrument_id AND o.day >= c.trade_date),
    pnl AS (
        SELECT portfolio_id, as_of, stress_name, day, sum(coalesce(quantity, 0) * move) AS pnl
        FROM lp JOIN moves USING (instrument_id) GROUP BY ALL),
    measured AS (
        SELECT portfolio_id, as_of, stress_name, max_by(pnl, day) AS final_pnl, min(pnl) AS worst_pnl
        FROM pnl GROUP BY ALL),
    counted AS (
        SELECT portfolio_id, as_of, w.stress_name, count(o.instrument_id) AS covered,
               count(*) - count(o.instrument_id) AS uncovered
        FROM lp CROSS JOIN stress_windows w
        LEFT JOIN opening o ON o.instrument_id = lp.instrument_id AND o.stress_name = w.stress_name
        GROUP BY ALL)
    SELECT * FROM counted LEFT JOIN measured USING (portfolio_id, as_of, stress_name)
"""

SNAPSHOT_CHANGES = f"""
    WITH lp AS ({LATEST_POSITIONS}),
    closes AS ({DAY_CLOSES}),
    pairs AS (
        SELECT * FROM (
            SELECT portfolio_id, as_of AS from_date,
                   lead(as_of) OVER (PARTITION BY portfolio_id ORDER BY as_of) AS to_date
            FROM (SELECT DISTINCT portfolio_id, as_of FROM lp))
        WHERE to_date IS NOT NULL),
    held AS (
        SELECT p.*, l.instrument_id,
               coalesce(sum(quantity) FILTER (as_of = from_date), 0) AS q0,
               coalesce(sum(quantity) FILTER (as_of = to_date), 0) AS q1
        FROM pairs p JOIN lp l ON l.portfolio_id = p.portfolio_id AND l.as_of IN (p.from_date, p.to_date)
        GROUP BY ALL),
    valued AS (
        SELECT h.*, coalesce(a.value, f.value) AS v0, coalesce(b.value, f.value) AS v1
        FROM held h
        ASOF LEFT JOIN closes a ON a.instrument_id = h.instrument_id AND a.trade_date <= h.from_date
        ASOF LEFT JOIN closes b ON b.instrument_id = h.instrument_id AND b.trade_date <= h.to_date
        LEFT JOIN (SELECT instrument_id, min_by(value, trade_date) AS value FROM closes GROUP BY ALL) f
          ON f.instrument_id = h.instrument_id)
    SELECT portfolio_id, from_date, to_date, coalesce(sum(q0 * v0), 0) AS start_value,
           coalesce(sum(q0 * (v1 - v0)), 0) AS price_pnl, coalesce(sum((q1 - q0) * v1), 0) AS trade_value,
           coalesce(sum(q1 * v1), 0) AS end_value, count(*) FILTER (v1 IS NULL) AS unpriced
    FROM valued GROUP BY ALL
"""
