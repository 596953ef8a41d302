"""Best-fit distributions of the factors and scenarios drawn from them.

Each factor's horizon returns are fitted by twenty families, scored against
the 200-bin histogram, and the best family's quantile function turns hashed
uniforms into scenario values.  Factors are drawn independently by design,
so the correlation between factors is not carried into these scenarios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.hashing import hashed_uniform
from riskweave.functions.quantiles import with_gennorm_quantile, with_t_quantile
from riskweave.operators import distributions as D
from riskweave.operators import stats
from riskweave.operators.scenarios import scenario_ids
from riskweave.session import materialize

HISTOGRAM_BINS = 200
CURVE_POINTS = 10_000


def _memo(h, name, build):
    cache = h.__dict__.setdefault("_fit_cache", {})
    if name not in cache:
        cache[name] = build()
    return cache[name]


def fits(h) -> DataFrame:
    """All family fits of every factor (a written table)."""
    return _memo(h, "fits", lambda: materialize(D.fit_distributions(h.factor_returns), "factor_fits"))


def histogram(h) -> DataFrame:
    return stats.histogram(h.factor_returns, ["symbol"], "ret", HISTOGRAM_BINS)


def scores(h) -> DataFrame:
    return _memo(h, "scores", lambda: materialize(D.score_fits(fits(h), histogram(h)), "fit_scores"))


def best(h) -> DataFrame:
    """The chosen fit of each factor (a written table)."""
    return _memo(h, "best", lambda: materialize(D.best_fits(fits(h), scores(h)), "best_fits"))


def best_by_position(h) -> list[dict]:
    """Chosen fits in factor position order: K rows, read once."""
    rows = {r["symbol"]: r.asDict() for r in best(h).collect()}
    return [rows.get(s, {"symbol": s, "family": "norm", "shapes": [], "loc": 0.0, "scale": 1.0})
            for s in h.symbols]


def with_quantile(df: DataFrame, u: str, fit: dict, out: str) -> DataFrame:
    """Add ``out``: the fitted quantile at uniform column ``u``."""
    name = fit["family"]
    shapes = [float(v) for v in (fit["shapes"] or [])]
    loc, scale = float(fit["loc"]), float(fit["scale"])
    numeric = {"t": with_t_quantile, "gennorm": with_gennorm_quantile}
    if name in numeric:
        z = f"_{out}_z"
        return numeric[name](df, u, shapes[0], z).withColumn(
            out, F.lit(loc) + F.lit(scale) * F.col(z)).drop(z)
    std = D.std_ppf(name, F.col(u), [F.lit(v) for v in shapes])
    if std is None:
        raise NotImplementedError(f"no quantile function for family {name}")
    return df.withColumn(out, F.lit(loc) + F.lit(scale) * std)


def fitted_scenarios(h, n: int, seed: int) -> DataFrame:
    """``f_K = Q_K(u)`` with ``u`` hashed from ``'seed:fit:s:K'``; K independent."""
    ids = scenario_ids(h.data.spark, n)
    s = F.col("scenario_id")
    df = ids.select("scenario_id", *[hashed_uniform(seed, "fit", s, k).alias(f"_u{k}") for k in range(h.n_factors)])
    for k, fit in enumerate(best_by_position(h)):
        df = with_quantile(df, f"_u{k}", fit, f"f{k}")
    return df.select("scenario_id", *[f"f{k}" for k in range(h.n_factors)])


def density_curve(h, points: int = CURVE_POINTS) -> DataFrame:
    """Fitted density at ``points`` even points from the 1% to the 99% quantile."""
    spark = h.data.spark
    parts = []
    for fit in best_by_position(h):
        ends = spark.createDataFrame([(0.01,), (0.99,)], "p double")
        q = {round(r.p, 2): r.q for r in with_quantile(ends, "p", fit, "q").collect()}
        lo, hi = q[0.01], q[0.99]
        grid = spark.range(points).select(
            F.lit(fit["symbol"]).alias("symbol"), F.col("id").cast("int").alias("i"),
            (F.lit(lo) + F.col("id") * F.lit((hi - lo) / (points - 1))).alias("x"))
        shapes = F.array(*[F.lit(float(v)) for v in (fit["shapes"] or [])]).cast("array<double>")
        parts.append(grid.withColumn(
            "density", D.pdf(F.lit(fit["family"]), F.col("x"), F.lit(float(fit["loc"])),
                             F.lit(float(fit["scale"])), shapes)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
