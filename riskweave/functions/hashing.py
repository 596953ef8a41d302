"""Reproducible random numbers as column expressions.

A uniform is read from an MD5 digest of a text key, so a draw depends only on
its key (seed, stream, row) and never on partitioning, task order or engine:
``u = (h + 0.5) / 2**52`` where ``h`` is the first 13 hex digits of
``md5('part:part:...')`` as an integer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2**52)


def _text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def hashed_uniform(*parts) -> Column:
    """Uniform in (0, 1) keyed by the ``:``-joined text of ``parts``."""
    digest = F.md5(F.concat_ws(":", *[_text(p) for p in parts]))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_52)


def box_muller(u1: Column, u2: Column) -> Column:
    """Standard normal ``sqrt(-2 ln u1) * cos(2 pi u2)`` (Box and Muller, 1958)."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def poisson1_cdf_table(max_count: int = 30) -> list[float]:
    """Cumulative probabilities of Poisson(1) at 0..max_count."""
    out, term, total = [], math.exp(-1.0), 0.0
    for m in range(max_count + 1):
        if m > 0:
            term /= m
        total += term
        out.append(total)
    return out


def poisson1_from_uniform(u: Column, max_count: int = 30) -> Column:
    """Smallest m >= 0 with Poisson(1) CDF(m) >= u, as a long.

    That m equals the number of CDF values strictly below u, which is a sum
    of comparisons and stays inside generated code.
    """
    terms = [(u > F.lit(c)).cast("long") for c in poisson1_cdf_table(max_count)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
