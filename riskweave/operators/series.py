"""Price series: history filters, trimming, padding, the business-day panel
and horizon returns.

All per-series work first reduces raw deliveries to one row per series and
trade date with a partial (map-side) aggregation keyed by series *and* date.
A single very active instrument therefore never lands whole in one task;
only its day-grain rows (bounded by the calendar, about 260 a year) are ever
grouped by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.dates import as_date, roll_to_monday, weekdays_between


def series_profile(obs: DataFrame, key: str = "instrument_id", *, min_years: float = 5.0,
                   days_per_year: int = 260) -> DataFrame:
    """First and last observation, row count, history length and the filter decision.

    ``obs`` holds distinct valid rows ``(key, trade_date, seq, value)``; order
    within a series is ``(trade_date, seq, value)``.
    """
    order = F.struct("trade_date", "seq", "value")
    prof = obs.groupBy(key).agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("n_rows")
    )
    years = F.datediff("last.trade_date", "first.trade_date") / F.lit(float(days_per_year))
    return prof.select(
        key,
        F.col("first.trade_date").alias("first_date"),
        F.col("first.value").alias("first_value"),
        F.col("last.trade_date").alias("last_date"),
        F.col("last.value").alias("last_value"),
        "n_rows",
        years.alias("years"),
        (years >= F.lit(float(min_years))).alias("kept"),
    )


def filter_min_history(obs: DataFrame, key: str = "instrument_id", *, min_years: float = 5.0,
                       days_per_year: int = 260) -> DataFrame:
    """Keep every row of series whose untrimmed span is at least ``min_years``.

    The span is ``(last - first trade_date in days) / days_per_year``.  The
    per-series span is a partial aggregation; the kept keys are joined back
    with a left-semi join that the planner may broadcast when small.
    """
    span = obs.groupBy(key).agg(
        (F.datediff(F.max("trade_date"), F.min("trade_date")) / F.lit(float(days_per_year))).alias("years")
    )
    kept = span.where(F.col("years") >= F.lit(float(min_years))).select(key)
    return obs.join(kept, key, "left_semi")


def limit_universe(quotes: DataFrame, obs: DataFrame, n: int, key: str = "instrument_id") -> DataFrame:
    """Rows of ``obs`` for the ``n`` smallest ids seen in ``quotes`` (valid or not).

    The n ids are a top-n of the distinct ids, so the kept set is bounded by
    ``n`` and can be broadcast.
    """
    ids = quotes.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    return obs.join(F.broadcast(ids), key, "left_semi")


def trim_and_pad(obs: DataFrame, start, end, key: str = "instrument_id") -> DataFrame:
    """Rows with ``start <= trade_date <= end``, padded to start and end.

    If a series has no row on ``start`` a pad row there copies its first
    in-range value; if none on ``end`` a pad copies its last.  Pads have a null
    ``seq`` and ``padded`` true.  Series with no row in range are absent.
    """
    start, end = as_date(start), as_date(end)
    rows = obs.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    order = F.struct("trade_date", "seq", "value")
    bounds = rows.groupBy(key).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    head = bounds.where(F.col("first.trade_date") != F.lit(start)).select(
        key, F.lit(start).alias("trade_date"), F.lit(None).cast("bigint").alias("seq"),
        F.col("first.value").alias("value"), F.lit(True).alias("padded"),
    )
    tail = bounds.where(F.col("last.trade_date") != F.lit(end)).select(
        key, F.lit(end).alias("trade_date"), F.lit(None).cast("bigint").alias("seq"),
        F.col("last.value").alias("value"), F.lit(True).alias("padded"),
    )
    return rows.select(key, "trade_date", "seq", "value", F.lit(False).alias("padded")) \
        .unionByName(head).unionByName(tail)


def fill_business_days(obs: DataFrame, start, end, *, key: str = "instrument_id",
                       order: tuple[str, ...] = ("seq",), end_inclusive: bool = True,
                       min_years: float | None = None, days_per_year: int = 260) -> DataFrame:
    """Backward as-of fill of each series onto the weekdays of ``[start, end)``.

    ``obs`` has ``(key, trade_date, *order, value)``; within a day the last row
    in ``(trade_date, *order, value)`` order wins.  Weekend rows count from the
    next Monday.  Days before a series' first in-range row take the first
    in-range row's value.  Rows are trimmed to ``[start, end]`` (or
    ``[start, end)`` with ``end_inclusive=False``) before filling, and with
    ``min_years`` series whose untrimmed span is too short are dropped first.

    Plan: one partial aggregation to (series, trade date); one window per
    series over day rows (no join to a calendar): each day row emits the
    weekdays until the next row's effective date with ``explode``.
    """
    start, end = as_date(start), as_date(end)
    if end <= start:
        raise ValueError(f"empty calendar: start {start} is not before end {end}")
    s_lit, e_lit = F.lit(start), F.lit(end)
    tie = F.struct(*order, "value")
    day = obs.groupBy(key, "trade_date").agg(F.max(tie).alias("last"), F.min(tie).alias("first"))
    w = Window.partitionBy(key).orderBy("trade_date")
    if min_years is not None:
        # In the order of the window below, so that a task sorts its series once for both.
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        span = F.datediff(F.max("trade_date").over(whole), F.min("trade_date").over(whole))
        day = day.withColumn("_years", span / F.lit(float(days_per_year))) \
            .where(F.col("_years") >= F.lit(float(min_years))).drop("_years")
    upper = F.col("trade_date") <= e_lit if end_inclusive else F.col("trade_date") < e_lit
    day = day.where((F.col("trade_date") >= s_lit) & upper)
    day = day.select(
        key,
        roll_to_monday(F.col("trade_date")).alias("eff"),
        F.col("last.value").alias("day_value"),
        F.first("first").over(w)["value"].alias("open_value"),
        F.lead(roll_to_monday(F.col("trade_date"))).over(w).alias("next_eff"),
        (F.row_number().over(w) == 1).alias("is_first"),
    )
    frm = F.when(F.col("is_first"), s_lit).otherwise(F.col("eff"))
    to = F.date_sub(F.least(F.coalesce(F.col("next_eff"), e_lit), e_lit), 1)
    panel = day.select(
        key, "eff", "day_value", "open_value",
        F.explode(weekdays_between(frm, to)).alias("date"),
    )
    return panel.select(
        key, "date",
        F.when(F.col("date") < F.col("eff"), F.col("open_value")).otherwise(F.col("day_value")).alias("value"),
    )


def horizon_returns(panel: DataFrame, horizon: int = 10, *, key: str = "instrument_id") -> DataFrame:
    """Absolute change over ``horizon`` rows: ``value[i] - value[i - horizon + 1]``.

    Dated by the window's last row; series shorter than ``horizon`` give none.
    """
    if horizon < 2:
        raise ValueError("horizon must be at least 2")
    w = Window.partitionBy(key).orderBy("date")
    ret = F.col("value") - F.lag("value", horizon - 1).over(w)
    return panel.select(key, "date", ret.alias("ret")).where(F.col("ret").isNotNull())


def sliding_windows(panel: DataFrame, size: int = 10, *, key: str = "instrument_id") -> DataFrame:
    """Every full window of ``size`` consecutive rows, step one, as an array of structs."""
    w = Window.partitionBy(key).orderBy("date").rowsBetween(1 - size, 0)
    pts = F.collect_list(F.struct("date", "value")).over(w)
    return panel.select(key, F.col("date").alias("end_date"), pts.alias("points")) \
        .where(F.size("points") == size)


def head_tail(panel: DataFrame, n: int = 5, *, key: str = "instrument_id") -> DataFrame:
    """The first and last ``n`` rows of each series, ranked from each end.

    Both ranks come from one sorted pass: the rank from the end is what the
    series' length leaves.
    """
    order = Window.partitionBy(key).orderBy("date")
    length = F.count(F.lit(1)).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = panel.select(key, "date", "value", F.row_number().over(order).alias("r_head"), length.alias("_length"))
    side = lambda name, rank: F.struct(F.lit(name).alias("side"), rank.cast("int").alias("rank"))
    sides = F.array(side("head", F.col("r_head")), side("tail", F.col("_length") - F.col("r_head") + 1))
    return ranked.where((F.col("r_head") <= n) | (F.col("_length") - F.col("r_head") < n)).select(
        key, F.inline(sides), "date", "value").where(F.col("rank") <= n)


def union_series(instrument_panel: DataFrame, factor_panel: DataFrame) -> DataFrame:
    """Instrument and factor panels stacked as one series table, duplicates kept."""
    inst = instrument_panel.select(
        F.col("instrument_id").cast("string").alias("series_id"), F.lit("instrument").alias("kind"),
        "date", "value")
    fac = factor_panel.select(
        F.col("symbol").alias("series_id"), F.lit("factor").alias("kind"), "date", "value")
    return inst.unionByName(fac)


def rescale_series(factor_panel: DataFrame, factor_names: DataFrame) -> DataFrame:
    """Factor values times each factor's chart scale, to share one axis."""
    scales = F.broadcast(factor_names.select("symbol", "chart_scale"))
    return factor_panel.join(scales, "symbol").select(
        "symbol", "date", "value", (F.col("value") * F.col("chart_scale")).alias("scaled"))


def staleness(panel: DataFrame, obs: DataFrame, start, end, *, key: str = "instrument_id") -> DataFrame:
    """How many dates of a filled ``panel`` carry a quote, and the longest run without one.

    ``obs`` holds the valid quotes; weekend rows from ``start`` to ``end``
    count on the next Monday.
    """
    in_range = (F.col("trade_date") >= F.lit(as_date(start))) & (F.col("trade_date") <= F.lit(as_date(end)))
    quoted = obs.where(in_range).select(key, roll_to_monday(F.col("trade_date")).alias("date")).distinct()
    days = panel.select(key, "date").join(quoted.withColumn("quoted", F.lit(1)), [key, "date"], "left")
    run = F.count("quoted").over(Window.partitionBy(key).orderBy("date"))
    runs = days.withColumn("run", run).groupBy(key, "run").agg(
        F.count("*").alias("days"), F.count("quoted").alias("quoted"), F.max(F.when(F.col("quoted") == 1, F.col("date"))).alias("last")
    )
    return runs.groupBy(key).agg(
        F.sum("days").alias("business_days"), F.sum("quoted").alias("quoted_days"),
        F.max(F.col("days") - F.col("quoted")).alias("longest_gap"), F.max("last").alias("last_quoted"),
    )
