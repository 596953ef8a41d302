"""Special functions as Spark column expressions (Spark has no erfc or lgamma).

They stay in generated JVM code, so per-row use costs no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the Chebyshev-fitted erfc of Numerical Recipes (erfcc),
# fractional error below 1.2e-7 everywhere.
ERFC_COEFFS = (
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
)

# Lanczos approximation of the gamma function, g = 7, n = 9.
LANCZOS_G = 7.0
LANCZOS_COEFFS = (
    0.99999999999980993, 676.5203681218851, -1259.1392167224028,
    771.32342877765313, -176.61502916214059, 12.507343278686905,
    -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7,
)

# Acklam's rational approximation of the standard normal quantile.
ACKLAM_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
            1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
ACKLAM_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
            6.680131188771972e+01, -1.328068155288572e+01)
ACKLAM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
            -2.549671089575050e+00, 4.374664141464968e+00, 2.938163982698783e+00)
ACKLAM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
            3.754408661907416e+00)

SQRT2 = math.sqrt(2.0)
LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def _poly(x: Column, coeffs) -> Column:
    """Horner evaluation of ``coeffs[0] + coeffs[1] x + ...``."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def _horner_high_first(x: Column, coeffs) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def erfc(x: Column) -> Column:
    """Complementary error function."""
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    ans = t * F.exp(-z * z + _poly(t, ERFC_COEFFS))
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def norm_cdf(x: Column) -> Column:
    return F.lit(0.5) * erfc(-x / F.lit(SQRT2))


def norm_logpdf(x: Column) -> Column:
    return F.lit(-LOG_SQRT_2PI) - F.lit(0.5) * x * x


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile: Acklam's approximation, good to about 1e-9."""
    plow = 0.02425
    q = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _horner_high_first(q, ACKLAM_C) / (_horner_high_first(q, ACKLAM_D) * q + F.lit(1.0))
    qh = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_horner_high_first(qh, ACKLAM_C) / (_horner_high_first(qh, ACKLAM_D) * qh + F.lit(1.0))
    qc = p - F.lit(0.5)
    r = qc * qc
    central = _horner_high_first(r, ACKLAM_A) * qc / (_horner_high_first(r, ACKLAM_B) * r + F.lit(1.0))
    x = F.when(p < plow, low).when(p > 1 - plow, high).otherwise(central)
    return F.when((p <= 0) | (p >= 1), F.lit(None).cast("double")).otherwise(x)


def lgamma(x: Column) -> Column:
    """Log-gamma for ``x > 0``: Lanczos for ``x >= 0.5``, else ``lgamma(x + 1) - ln x``."""
    return F.when(x < 0.5, _lanczos(x + F.lit(1.0)) - F.log(x)).otherwise(_lanczos(x))


def _lanczos(x: Column) -> Column:
    z = x - F.lit(1.0)
    s = F.lit(LANCZOS_COEFFS[0])
    for i, c in enumerate(LANCZOS_COEFFS[1:], start=1):
        s = s + F.lit(c) / (z + F.lit(float(i)))
    t = z + F.lit(LANCZOS_G + 0.5)
    return F.lit(LOG_SQRT_2PI) + (z + F.lit(0.5)) * F.log(t) - t + F.log(s)


def chi2_sf_1dof(x: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return F.least(erfc(F.sqrt(x / F.lit(2.0))), F.lit(1.0))
