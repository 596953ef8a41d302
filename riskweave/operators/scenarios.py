"""Scenario tables: factor vectors generated from a fitted model.

Rows come from ``spark.range`` and every draw is a hashed uniform keyed by
(seed, scenario, stream), so a scenario table is identical for any number of
partitions or executors and can be regenerated instead of stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.hashing import box_muller, hashed_uniform

ROWS_PER_PARTITION = 1 << 20


def factor_mean_cov(features_or_pivot: DataFrame, n_factors: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean vector and sample covariance (divisor n - 1) of ``f0..`` columns.

    One aggregation; the result is K + K*K numbers.
    """
    fs = [f"f{k}" for k in range(n_factors)]
    aggs = [F.avg(f) for f in fs]
    for i in range(n_factors):
        for j in range(i, n_factors):
            aggs.append(F.covar_samp(fs[i], fs[j]))
    row = features_or_pivot.agg(*aggs).first()
    mean = np.array([row[k] if row[k] is not None else np.nan for k in range(n_factors)], dtype=float)
    cov = np.zeros((n_factors, n_factors))
    pos = n_factors
    for i in range(n_factors):
        for j in range(i, n_factors):
            v = row[pos]
            cov[i, j] = cov[j, i] = v if v is not None else np.nan
            pos += 1
    return mean, cov


def cov_factor(cov: np.ndarray) -> np.ndarray:
    """Lower Cholesky factor of ``cov``, or its symmetric square root if none exists."""
    try:
        return np.linalg.cholesky(cov)
    except np.linalg.LinAlgError:
        vals, vecs = np.linalg.eigh(cov)
        return (vecs * np.sqrt(np.clip(vals, 0.0, None))) @ vecs.T


def scenario_ids(spark: SparkSession, n: int) -> DataFrame:
    parallel = spark.sparkContext.defaultParallelism
    parts = max(1, min(max(int(n) // ROWS_PER_PARTITION + 1, min(parallel, int(n) // 1000 + 1)), 100_000))
    return spark.range(0, int(n), numPartitions=parts).withColumnRenamed("id", "scenario_id")


def normal_scenarios(spark: SparkSession, n: int, mean, chol, seed: int = 42) -> DataFrame:
    """``n`` correlated normal factor vectors ``f = mean + L z``.

    ``z_k = sqrt(-2 ln u(s, 2k)) cos(2 pi u(s, 2k+1))`` with ``u(a, b)`` the
    hashed uniform of ``'seed:a:b'``.
    """
    mean = np.asarray(mean, dtype=float)
    chol = np.asarray(chol, dtype=float)
    k = len(mean)
    ids = scenario_ids(spark, n)
    s = F.col("scenario_id")
    zs = [box_muller(hashed_uniform(seed, s, 2 * j), hashed_uniform(seed, s, 2 * j + 1)).alias(f"z{j}")
          for j in range(k)]
    z = ids.select("scenario_id", *zs)
    fs = []
    for i in range(k):
        expr = F.lit(float(mean[i]))
        for j in range(i + 1 if np.allclose(chol[i, i + 1:], 0) else k):
            if chol[i, j] != 0.0:
                expr = expr + F.lit(float(chol[i, j])) * F.col(f"z{j}")
        fs.append(expr.alias(f"f{i}"))
    return z.select("scenario_id", *fs)
