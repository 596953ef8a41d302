"""Descriptive statistics of return series: moments, covariance and
correlation matrices, equal-width histograms and Gaussian kernel densities.

Matrices are computed from the date-pivoted table with one aggregation (no
self-join); histograms and densities emit a fixed number of bins or grid
points per observation and aggregate them, so cost is linear in the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.special import LOG_SQRT_2PI


def moments(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``n``, ``min``, ``max``, ``mean`` and population ``std`` per group."""
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"))


def pair_matrix(pivot: DataFrame, names: list[str], kind: str) -> DataFrame:
    """Covariance (divisor n - 1) or Pearson correlation of every ordered pair.

    ``pivot`` has one column ``fK`` per series; a pair uses the dates where
    both are present.  Correlation is null for a constant side.
    """
    k = len(names)
    aggs = []
    for i in range(k):
        for j in range(k):
            a, b = F.col(f"f{i}"), F.col(f"f{j}")
            both = a.isNotNull() & b.isNotNull()
            cov = F.covar_samp(a, b)
            if kind == "covariance":
                val = cov
            else:
                sa = F.stddev_samp(F.when(both, a))
                sb = F.stddev_samp(F.when(both, b))
                val = F.try_divide(cov, sa * sb)
                val = F.when(F.abs(val) > 1, F.signum(val)).otherwise(val)
            aggs.append(val.alias(f"c_{i}_{j}"))
    wide = pivot.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(names[i]).alias("left_symbol"), F.lit(names[j]).alias("right_symbol"),
                 F.col(f"c_{i}_{j}").alias(kind))
        for i in range(k) for j in range(k)
    ])
    return wide.select(F.inline(pairs))


def histogram(df: DataFrame, keys: list[str], value: str, bins: int) -> DataFrame:
    """Equal-width histogram per group, empty bins included.

    Range ``[min, max]`` (a constant sample uses ``[min - 0.5, max + 0.5]``),
    the last bin closed; ``density = count / (n * width)``.
    """
    stats = df.groupBy(*keys).agg(F.count(value).alias("n"), F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    const = F.col("_mn") == F.col("_mx")
    stats = stats.select(
        *keys, "n",
        F.when(const, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(const, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    idx = F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int")
    counts = df.where(F.col(value).isNotNull()).join(stats.select(*keys, "_lo", "_w"), keys) \
        .groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*keys, "n", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
        (F.col("_lo") + (F.col("bin") + 0.5) * F.col("_w")).alias("center"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "n", "_w",
    )
    return out.withColumn("density", F.col("count") / (F.col("n") * F.col("_w"))).drop("n", "_w")


def kernel_density(df: DataFrame, keys: list[str], value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points per group (Silverman, 1986).

    Bandwidth ``1.06 * std_pop * n^(-1/5)``; grid ``min + i (max - min) / points``
    for ``i < points``.  Constant samples give no rows.  Each observation
    emits its kernel value at every grid point, summed per point.
    """
    stats = df.groupBy(*keys).agg(
        F.count(value).alias("_n"), F.min(value).alias("_mn"), F.max(value).alias("_mx"),
        F.stddev_pop(value).alias("_sd"),
    ).where((F.col("_mx") > F.col("_mn")) & (F.col("_sd") > 0))
    stats = stats.withColumn("_h", F.lit(1.06) * F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    step = (F.col("_mx") - F.col("_mn")) / F.lit(float(points))
    rows = df.where(F.col(value).isNotNull()).join(stats, keys).select(
        *keys, F.col(value).alias("_r"), "_n", "_h", "_mn", step.alias("_step"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.col("_mn") + F.col("i") * F.col("_step")
    z = (x - F.col("_r")) / F.col("_h")
    kern = F.exp(F.lit(-LOG_SQRT_2PI) - F.lit(0.5) * z * z)
    return rows.groupBy(*keys, "i").agg(
        F.first(x).alias("x"),
        (F.sum(kern) / (F.first("_n") * F.first("_h"))).alias("density"),
    ).select(*keys, F.col("i").cast("int").alias("i"), "x", "density")


def gaussian_kernel_at(samples: list[float], x: float) -> float:
    """Density of a small sample at one point (a reference helper for checks)."""
    n = len(samples)
    mean = sum(samples) / n
    sd = math.sqrt(sum((s - mean) ** 2 for s in samples) / n)
    h = 1.06 * sd * n ** -0.2
    return sum(math.exp(-0.5 * ((x - s) / h) ** 2) for s in samples) / (n * h * math.sqrt(2 * math.pi))
