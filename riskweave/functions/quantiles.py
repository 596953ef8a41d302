"""Quantiles without a closed form, by Newton steps on a quadrature CDF.

Student's t: with ``z = sqrt(df) tan(theta)`` the CDF is
``1/2 + C * integral_0^theta cos(t)^(df-1) dt``, ``C = Gamma((df+1)/2) /
(Gamma(df/2) sqrt(pi))``; the integrand is smooth, so a fixed Gauss-Legendre
rule is accurate, and Newton steps on ``theta`` converge in a few rounds.
Each step is a separate projection so the expression stays linear in size.
The same algorithm is provided for driver-side scalars.

Generalised normal: ``|z|^beta`` has a gamma distribution with shape
``1/beta``, whose distribution function is a series of positive terms.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riskweave.functions.special import norm_ppf

NODES, WEIGHTS = np.polynomial.legendre.leggauss(24)
NEWTON_STEPS = 12
HALF_PI = math.pi / 2


def t_constant(df: float) -> float:
    return math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)


def t_quantile_scalar(u: float, df: float) -> float:
    """Standard t quantile on the driver."""
    c = t_constant(df)
    z0 = _norm_ppf_scalar(u)
    z0 = z0 + (z0 ** 3 + z0) / (4 * df)
    th = math.atan(z0 / math.sqrt(df))
    for _ in range(NEWTON_STEPS):
        half = th / 2
        integral = half * sum(w * math.cos(half * (x + 1)) ** (df - 1) for x, w in zip(NODES, WEIGHTS))
        g = c * math.cos(th) ** (df - 1)
        th = th - (c * integral - (u - 0.5)) / g
        th = min(max(th, -HALF_PI + 1e-12), HALF_PI - 1e-12)
    return math.sqrt(df) * math.tan(th)


def _norm_ppf_scalar(p: float) -> float:
    """Standard normal quantile by bisection on erfc (driver helper)."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(-mid / math.sqrt(2)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def with_t_quantile(df: DataFrame, u: str, dof: float, out: str) -> DataFrame:
    """Add column ``out``: the standard t quantile of column ``u`` with ``dof`` degrees of freedom.

    The starting point (a normal quantile with a Cornish-Fisher term) is a
    column expression; the Newton steps run vectorised over each Arrow batch,
    which keeps the plan small however many steps are taken.  The function
    shipped to the tasks captures only NumPy and numbers.
    """
    dof = float(dof)
    c = t_constant(dof)
    nodes, weights = NODES + 1.0, WEIGHTS.copy()
    steps, lim, root = NEWTON_STEPS, HALF_PI - 1e-12, math.sqrt(dof)

    @pandas_udf("double")
    def newton(uu: pd.Series, zz: pd.Series) -> pd.Series:
        uv = uu.to_numpy(dtype=float, na_value=np.nan)
        zv = zz.to_numpy(dtype=float, na_value=np.nan)
        ok = np.isfinite(uv) & np.isfinite(zv)
        th = np.arctan(np.where(ok, zv, 0.0) / root)
        for _ in range(steps):
            half = th / 2
            integral = half * (np.power(np.cos(np.multiply.outer(half, nodes)), dof - 1) @ weights)
            g = c * np.power(np.cos(th), dof - 1)
            th = np.clip(th - (c * integral - (np.where(ok, uv, 0.5) - 0.5)) / g, -lim, lim)
        return pd.Series(root * np.tan(th)).where(ok, None)

    z0 = norm_ppf(F.col(u))
    z0 = z0 + (F.pow(z0, 3) + z0) / F.lit(4 * dof)
    return df.withColumn(out, newton(F.col(u), z0))


def with_gennorm_quantile(df: DataFrame, u: str, beta: float, out: str) -> DataFrame:
    """Add column ``out``: the standard generalised normal quantile of column ``u``.

    Null unless ``0 < u < 1``.  The distribution function is concave right of
    the centre, so Newton steps from a tabulated point left of the root approach
    it without overshooting.
    """
    shape = 1.0 / float(beta)
    log_gamma = math.lgamma(shape)

    def inside(y: np.ndarray) -> np.ndarray:
        """Probability of ``|z|^beta <= y``."""
        term = np.full(len(y), 1.0 / shape)
        total = term.copy()
        for n in range(1, 200):
            term = term * y / (shape + n)
            total += term
        return np.power(y, shape) * np.exp(-y - log_gamma) * total

    @pandas_udf("double")
    def quantile(uu: pd.Series) -> pd.Series:
        uv = uu.to_numpy(dtype=float, na_value=np.nan)
        ok = (uv > 0) & (uv < 1)
        share = np.where(ok, np.abs(2 * uv - 1), 0.0)
        table = np.linspace(0.0, 45.0, 4097)
        y = table[np.searchsorted(inside(table), share, side="right").clip(1, len(table)) - 1]
        for _ in range(5):
            z = np.power(y, shape) + (share - inside(y)) * shape * np.exp(y + log_gamma)
            y = np.power(z.clip(0), 1 / shape).clip(0, 45)
        return pd.Series(np.sign(uv - 0.5) * np.power(y, shape)).where(ok, None)

    return df.withColumn(out, quantile(F.col(u)))
