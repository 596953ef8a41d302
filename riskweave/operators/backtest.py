"""Realised portfolio P&L and the Kupiec proportion-of-failures backtest.

The backtest is in-sample and its horizon windows overlap, while the Kupiec
test assumes independent breaches; the statistic is reported as defined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.special import chi2_sf_1dof
from riskweave.operators.positions import daily_sums


def portfolio_pnl(returns: DataFrame, holdings: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Sum of ``quantity * ret`` per date over held instruments with a return.

    ``holdings`` has ``(*group, instrument_id, quantity)``.
    """
    held = holdings.select(*group, "instrument_id", F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"))
    return daily_sums(returns, held, list(group), [], "ret")


def count_breaches(pnl: DataFrame, var: float | None) -> DataFrame:
    """``periods``, ``failures`` (pnl strictly below VaR) and ``failure_rate``."""
    v = F.lit(var).cast("double")
    out = pnl.agg(
        F.count(F.lit(1)).alias("periods"),
        F.coalesce(F.sum((F.col("pnl") < v).cast("long")), F.lit(0)).cast("long").alias("failures"),
    )
    return out.withColumn(
        "failure_rate",
        F.when(F.col("periods") > 0, F.col("failures") / F.col("periods")),
    )


def walk_forward(pnl: DataFrame, group: tuple[str, ...], window: int, horizon: int, alpha: float) -> DataFrame:
    """Each period's P&L beside the VaR that was known when the period began.

    A P&L covers ``horizon`` panel days, so its ``forecast`` is taken from the
    ``window`` P&L values that had ended by then: their k-th smallest, with
    ``k = max(round(window * alpha), 1)``.  Periods without a full window are
    left out.  A row sorts ``window`` values, however long the history is.
    """
    rank = max(round(window * alpha), 1)
    known = Window.partitionBy(*group).orderBy("date").rowsBetween(-(window + horizon - 2), -(horizon - 1))
    past = pnl.select(*group, "date", "pnl", F.collect_list("pnl").over(known).alias("past"))
    full = past.where(F.size("past") == window)
    return full.select(*group, "date", "pnl", F.array_sort("past")[rank - 1].alias("forecast"))


def breach_dates(pnl: DataFrame, var: float | None) -> DataFrame:
    """Dates with pnl strictly below VaR and the shortfall ``var - pnl``."""
    v = F.lit(var).cast("double")
    return pnl.where(F.col("pnl") < v).select("date", "pnl", (v - F.col("pnl")).alias("shortfall"))


def _xlogy(x: Column, y: Column) -> Column:
    """``x * ln(y)`` with the convention ``0 * ln(0) = 0``."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x * F.log(y))


def kupiec_lr(periods: Column, failures: Column, alpha: Column) -> Column:
    """Kupiec (1995) likelihood ratio, floored at 0; null when there is no period."""
    t = periods.cast("double")
    x = failures.cast("double")
    q = x / t
    lr = F.lit(2.0) * (_xlogy(x, q / alpha) + _xlogy(t - x, (F.lit(1.0) - q) / (F.lit(1.0) - alpha)))
    return F.when(periods > 0, F.greatest(lr, F.lit(0.0)))


def kupiec_columns(periods: Column, failures: Column, alpha: Column) -> list[Column]:
    lr = kupiec_lr(periods, failures, alpha)
    return [lr.alias("lr"), chi2_sf_1dof(lr).alias("p_value")]


def kupiec_scalar(periods: int, failures: int, alpha: float) -> tuple[float | None, float | None]:
    """The same statistic on the driver, for scalars already known there."""
    if periods <= 0:
        return None, None
    q = failures / periods

    def xlogy(a, b):
        return 0.0 if a == 0 else a * math.log(b)

    lr = max(2.0 * (xlogy(failures, q / alpha) + xlogy(periods - failures, (1 - q) / (1 - alpha))), 0.0)
    return lr, math.erfc(math.sqrt(lr / 2.0))
