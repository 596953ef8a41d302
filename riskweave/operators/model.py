"""The factor model: pivoted factor returns, the regression design, one
ordinary least-squares fit per instrument, residuals and portfolio exposures.

The fit sums each instrument's products of features and returns with a partial
aggregation.  The products of features with each other depend on the dates
alone, so they are summed once for all instruments with returns on the same
dates.  The small (3K+1)-square systems are solved with NumPy inside
``mapInPandas`` tasks: one row per instrument in, 3K+1 rows out.  No series is
ever collected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import materialize

BROADCAST_LIMIT_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_rows: int, row_bytes: int) -> DataFrame:
    """Broadcast ``df`` only when its proven row bound fits the limit."""
    if max_rows * row_bytes <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    return df


def pivot_factors(factor_returns: DataFrame, symbols: list[str]) -> DataFrame:
    """One row per date, column ``fK`` holding the return of the factor at position K."""
    cols = [F.max(F.when(F.col("symbol") == F.lit(s), F.col("ret"))).alias(f"f{k}")
            for k, s in enumerate(symbols)]
    return factor_returns.groupBy("date").agg(*cols)


def feature_columns(n_factors: int) -> list[str]:
    return [f"x{j}" for j in range(3 * n_factors + 1)]


def featurize(df: DataFrame, n_factors: int, keep: tuple[str, ...] = ("date",)) -> DataFrame:
    """Intercept, signed squares, signed square roots, then the raw values.

    ``x0 = 1``; ``x(1+k) = f*|f|``; ``x(1+K+k) = sign(f)*sqrt|f|``;
    ``x(1+2K+k) = f`` for factor columns ``f0..f(K-1)``.
    """
    fs = [F.col(f"f{k}") for k in range(n_factors)]
    squares = [(f * F.abs(f)) for f in fs]
    roots = [(F.signum(f) * F.sqrt(F.abs(f))) for f in fs]
    terms = [F.lit(1.0)] + squares + roots + fs
    return df.select(*keep, *[t.alias(f"x{j}") for j, t in enumerate(terms)])


def factor_features(pivot: DataFrame, n_factors: int) -> DataFrame:
    """The regression design on dates where every factor has a return."""
    complete = pivot
    for k in range(n_factors):
        complete = complete.where(F.col(f"f{k}").isNotNull())
    return featurize(complete, n_factors)


def _feature_scaling(features: DataFrame, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each feature (a (3K+1)-vector pair)."""
    aggs = []
    for j in range(1, n_terms):
        aggs += [F.avg(f"x{j}"), F.stddev_pop(f"x{j}")]
    row = features.agg(*aggs).first()
    mu = np.zeros(n_terms)
    sd = np.ones(n_terms)
    if row is None or row[0] is None:
        return mu, sd
    for j in range(1, n_terms):
        mu[j] = row[2 * (j - 1)]
        s = row[2 * (j - 1) + 1]
        sd[j] = s if s and s > 0 else 1.0
    return mu, sd


def fit_ols(returns: DataFrame, features: DataFrame, *, key: str = "instrument_id",
            max_dates: int | None = None) -> DataFrame:
    """OLS loadings ``(key, term, weight)`` of ``ret`` on every feature ``x0..``.

    Features are centred and scaled before the sums are taken, and the
    systems are solved with a pseudo-inverse, so a rank-deficient design
    still yields a least-squares solution (the minimum-norm one in the scaled
    space).  Instruments with fewer joined dates than terms are absent.
    ``max_dates`` bounds the feature table (it has one row per date) so it
    can be broadcast to the join.
    """
    xcols = [c for c in features.columns if c.startswith("x")]
    n_terms = len(xcols)
    mu, sd = _feature_scaling(features, n_terms)
    z = [F.lit(1.0).alias("z0")] + [
        ((F.col(f"x{j}") - F.lit(float(mu[j]))) / F.lit(float(sd[j]))).alias(f"z{j}")
        for j in range(1, n_terms)
    ]
    scaled = features.select("date", *z)
    if max_dates is not None:
        scaled = bounded_broadcast(scaled, max_dates, 8 * (n_terms + 1))
    joined = returns.select(key, "date", "ret").join(scaled, "date")
    # Two hashes and the number of dates stand for the set of dates.
    dates = ["n", "date_bits", "date_sum"]
    own = joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("date")).alias("date_bits"),
        F.sum(F.hash("date").cast("long")).alias("date_sum"),
        *(F.sum(F.col(f"z{i}") * F.col("ret")).alias(f"b_{i}") for i in range(n_terms)))
    own = materialize(own.where(F.col("n") >= n_terms), "return_products")
    one_each = own.groupBy(*dates).agg(F.min(key).alias(key))
    products = [F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"a_{i}_{j}") for i in range(n_terms) for j in range(i, n_terms)]
    shared = returns.select(key, "date").join(one_each, key).join(scaled, "date").groupBy(*dates).agg(*products)
    normal = own.join(shared, dates)

    key_type = returns.schema[key].dataType.simpleString()
    out_schema = f"{key} {key_type}, term int, weight double"
    mu_l, sd_l = mu.tolist(), sd.tolist()

    def solve(batches):
        mu_v, sd_v = np.array(mu_l), np.array(sd_l)
        iu = np.triu_indices(n_terms)
        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            a = np.zeros((m, n_terms, n_terms))
            tri = pdf[[f"a_{i}_{j}" for i in range(n_terms) for j in range(i, n_terms)]].to_numpy(float)
            a[:, iu[0], iu[1]] = tri
            a[:, iu[1], iu[0]] = tri
            b = pdf[[f"b_{i}" for i in range(n_terms)]].to_numpy(float)
            beta = np.einsum("mij,mj->mi", np.linalg.pinv(a, rcond=1e-12, hermitian=True), b)
            w = beta / sd_v
            w[:, 0] = beta[:, 0] - (beta[:, 1:] * mu_v[1:] / sd_v[1:]).sum(axis=1)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), n_terms),
                "term": np.tile(np.arange(n_terms, dtype=np.int32), m),
                "weight": w.reshape(-1),
            })

    return normal.mapInPandas(solve, out_schema)


def loadings_wide(loadings: DataFrame, n_terms: int, *, key: str = "instrument_id") -> DataFrame:
    """One row per instrument with weight columns ``w0..``."""
    cols = [F.max(F.when(F.col("term") == j, F.col("weight"))).alias(f"w{j}") for j in range(n_terms)]
    return loadings.groupBy(key).agg(*cols)


def model_residuals(returns: DataFrame, features: DataFrame, loadings: DataFrame, *,
                    key: str = "instrument_id", max_dates: int | None = None) -> DataFrame:
    """Fitted value and residual of every instrument and fitted date."""
    xcols = [c for c in features.columns if c.startswith("x")]
    n_terms = len(xcols)
    feats = features if max_dates is None else bounded_broadcast(features, max_dates, 8 * (n_terms + 1))
    wide = loadings_wide(loadings, n_terms, key=key)
    fitted = sum((F.col(f"w{j}") * F.col(f"x{j}") for j in range(n_terms)), F.lit(0.0))
    return (
        returns.select(key, "date", "ret")
        .join(wide, key)
        .join(feats, "date")
        .select(key, "date", "ret", fitted.alias("fitted"))
        .withColumn("residual", F.col("ret") - F.col("fitted"))
    )


def fit_quality(residuals: DataFrame, n_terms: int, *, key: str = "instrument_id") -> DataFrame:
    """``n``, ``r_squared`` and ``residual_std`` of every instrument's factor model.

    ``r_squared`` is null for returns without variance, ``residual_std`` when
    there are no more dates than terms.
    """
    left = F.sum(F.col("residual") * F.col("residual"))
    found = residuals.groupBy(key).agg(
        F.count("*").alias("n"), left.alias("left"), (F.var_pop("ret") * F.count("*")).alias("total"),
        (F.min("ret") < F.max("ret")).alias("varies"),
    )
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - F.col("left") / F.nullif(F.col("total"), F.lit(0.0))))
    return found.select(
        key, "n", F.when(F.col("varies"), share).alias("r_squared"),
        F.when(F.col("n") > n_terms, F.sqrt(F.col("left") / F.nullif(F.col("n") - n_terms, F.lit(0)))).alias("residual_std"),
    )


def exposures(holdings: DataFrame, loadings: DataFrame, n_terms: int,
              group: tuple[str, ...] = ()) -> DataFrame:
    """Quantity-weighted sums of loadings per regression term.

    ``holdings`` has ``(*group, instrument_id, quantity)``.  Every group gets
    all ``n_terms`` rows; terms without a contribution are 0.
    """
    group = list(group)
    contrib = (
        holdings.select(*group, "instrument_id", F.coalesce(F.col("quantity"), F.lit(0.0)).alias("q"))
        .join(loadings, "instrument_id")
        .groupBy(*group, "term")
        .agg(F.sum(F.col("q") * F.col("weight")).alias("exposure"))
    )
    terms = holdings.select(*group).distinct() if group else holdings.sparkSession.range(1).select()
    grid = terms.select(*group, F.explode(F.sequence(F.lit(0), F.lit(n_terms - 1))).alias("term"))
    return (
        grid.join(contrib, [*group, "term"], "left")
        .select(*group, "term", F.coalesce(F.col("exposure"), F.lit(0.0)).alias("exposure"))
    )


def tail_contributions(holdings: DataFrame, loadings: DataFrame, tail_features: list[float], var: float, cvar: float) -> DataFrame:
    """What each holding adds to the value at risk.

    P&L is linear in the features, so a holding's mean over the tail scenarios
    is its P&L at their mean features.  ``tail_pnl`` sums to ``cvar``, ``share``
    to 1 and ``contribution`` to ``var``.  Holdings without loadings have nulls.
    """
    mean = F.get(F.lit(tail_features).cast("array<double>"), F.col("term"))
    unit = loadings.groupBy("instrument_id").agg(F.sum(F.col("weight") * mean).alias("unit_pnl"))
    held = holdings.join(unit, "instrument_id", "left").withColumn("tail_pnl", F.col("quantity") * F.col("unit_pnl"))
    held = held.withColumn("share", F.col("tail_pnl") / F.nullif(F.lit(float(cvar)), F.lit(0.0)))
    return held.select("instrument_id", "tail_pnl", "share", (F.col("share") * F.lit(float(var))).alias("contribution"))


def exposure_vector(exposure: DataFrame, n_terms: int) -> list[float]:
    """A single portfolio's exposures as a list (3K+1 numbers)."""
    vec = [0.0] * n_terms
    for r in exposure.select("term", "exposure").collect():
        vec[int(r.term)] = float(r.exposure)
    return vec


def revalue(scenarios: DataFrame, exposure: list[float], n_factors: int) -> DataFrame:
    """P&L of each scenario: exposures dotted with the scenario's features."""
    feats = featurize(scenarios, n_factors, keep=("scenario_id",))
    pnl = sum((F.lit(float(e)) * F.col(f"x{j}") for j, e in enumerate(exposure)), F.lit(0.0))
    return feats.select("scenario_id", pnl.alias("pnl"))


def revalue_many(scenarios: DataFrame, exposure: DataFrame, n_scenarios: int, n_terms: int,
                 n_factors: int, group: tuple[str, ...]) -> DataFrame:
    """P&L of every scenario for every exposure group, by equi-join on scenario id.

    Scenario ids are ``0..n_scenarios-1``.  Each group row emits the ids of
    its scenarios, which are joined to the scenario features; the planner
    broadcasts the scenario table when it is small and shuffles it otherwise.
    """
    group = list(group)
    wide = exposure.groupBy(*group).agg(
        *[F.max(F.when(F.col("term") == j, F.col("exposure"))).alias(f"e{j}") for j in range(n_terms)])
    ids = wide.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                F.lit(int(n_scenarios) - 1).cast("bigint"))).alias("scenario_id"))
    feats = featurize(scenarios, n_factors, keep=("scenario_id",))
    pnl = sum((F.col(f"e{j}") * F.col(f"x{j}") for j in range(n_terms)), F.lit(0.0))
    return ids.join(feats, "scenario_id").select(*group, "scenario_id", pnl.alias("pnl"))
