"""Distribution families as column expressions, and fitting them with Spark.

Each family has a standard log-density ``logf(z; shapes)`` and a quantile
function; with location and scale, ``pdf(x) = f((x - loc) / scale) / scale``.
Log-densities are null outside the support.

Fitting is maximum likelihood:

* closed-form families (norm, laplace, expon, uniform, halfnorm) are one
  grouped aggregation;
* the others are fitted together by Newton steps, one Spark job each: the
  small table of candidate parameter sets of every (series, family) is
  broadcast to the returns, each row adds its log-density under every
  candidate of its series, and the sums give slope and curvature;
* families whose likelihood has no finite maximum when the location is free
  (a shape below one puts infinite density on a sample point: dweibull,
  gamma, weibull_min, weibull_max; and the three-parameter lognormal, whose
  likelihood grows without bound as the location nears the sample minimum)
  are recorded as failed with null parameters.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskweave.functions.special import LOG_SQRT_2PI, lgamma, norm_ppf

LOG_PI = math.log(math.pi)
LOG2 = math.log(2.0)


@dataclass(frozen=True)
class Family:
    name: str
    shapes: tuple[str, ...] = ()
    kind: str = "iterative"  # closed, iterative or unbounded


# Candidate families in the order that breaks ties, with their shape names.
FAMILIES = (
    Family("cauchy"),
    Family("dweibull", ("c",), "unbounded"),
    Family("expon", (), "closed"),
    Family("genlogistic", ("c",)),
    Family("gennorm", ("beta",)),
    Family("gamma", ("a",), "unbounded"),
    Family("gumbel_r"),
    Family("gumbel_l"),
    Family("halfnorm", (), "closed"),
    Family("hypsecant"),
    Family("johnsonsu", ("a", "b")),
    Family("laplace", (), "closed"),
    Family("logistic"),
    Family("lognorm", ("s",), "unbounded"),
    Family("norm", (), "closed"),
    Family("rayleigh"),
    Family("t", ("df",)),
    Family("uniform", (), "closed"),
    Family("weibull_min", ("c",), "unbounded"),
    Family("weibull_max", ("c",), "unbounded"),
)
BY_NAME = {f.name: f for f in FAMILIES}
ORDER = {f.name: i for i, f in enumerate(FAMILIES)}
CLOSED_FORM = ("norm", "laplace", "expon", "uniform", "halfnorm")
_ITERATIVE = tuple(f.name for f in FAMILIES if f.kind == "iterative")
_SEARCH_GROUPS = tuple(_ITERATIVE[i:i + 4] for i in range(0, len(_ITERATIVE), 4))


def _pos(z: Column, expr: Column) -> Column:
    return F.when(z > 0, expr)


def std_logpdf(name: str, z: Column, s: list[Column]) -> Column:
    """Standard log-density of family ``name`` at ``z`` with shape columns ``s``."""
    one = F.lit(1.0)
    if name == "cauchy":
        return F.lit(-LOG_PI) - F.log1p(z * z)
    if name == "dweibull":
        c = s[0]
        return F.when(z != 0, F.log(c / 2) + (c - 1) * F.log(F.abs(z)) - F.pow(F.abs(z), c))
    if name == "expon":
        return F.when(z >= 0, -z)
    if name == "genlogistic":
        c = s[0]
        return F.log(c) - z - (c + 1) * _log1pexp(-z)
    if name == "gennorm":
        b = s[0]
        return F.log(b) - F.lit(LOG2) - lgamma(one / b) - F.pow(F.abs(z), b)
    if name == "gamma":
        a = s[0]
        return _pos(z, (a - 1) * F.log(z) - z - lgamma(a))
    if name == "gumbel_r":
        return -z - F.exp(-z)
    if name == "gumbel_l":
        return z - F.exp(z)
    if name == "halfnorm":
        return F.when(z >= 0, F.lit(0.5 * math.log(2.0 / math.pi)) - z * z / 2)
    if name == "hypsecant":
        return F.lit(-LOG_PI) - (F.abs(z) + F.log1p(F.exp(-2 * F.abs(z))) - F.lit(LOG2))
    if name == "johnsonsu":
        a, b = s[0], s[1]
        t = a + b * F.asinh(z)
        return F.log(b) - F.lit(LOG_SQRT_2PI) - F.lit(0.5) * F.log1p(z * z) - F.lit(0.5) * t * t
    if name == "laplace":
        return F.lit(-LOG2) - F.abs(z)
    if name == "logistic":
        return -F.abs(z) - 2 * F.log1p(F.exp(-F.abs(z)))
    if name == "lognorm":
        sh = s[0]
        return _pos(z, -F.log(sh * z) - F.lit(LOG_SQRT_2PI) - F.pow(F.log(z), 2) / (2 * sh * sh))
    if name == "norm":
        return F.lit(-LOG_SQRT_2PI) - z * z / 2
    if name == "rayleigh":
        return _pos(z, F.log(z) - z * z / 2)
    if name == "t":
        df = s[0]
        return (lgamma((df + 1) / 2) - lgamma(df / 2) - F.lit(0.5) * F.log(df * F.lit(math.pi))
                - (df + 1) / 2 * F.log1p(z * z / df))
    if name == "uniform":
        return F.when((z >= 0) & (z <= 1), F.lit(0.0))
    if name == "weibull_min":
        c = s[0]
        return _pos(z, F.log(c) + (c - 1) * F.log(z) - F.pow(z, c))
    if name == "weibull_max":
        c = s[0]
        return F.when(z < 0, F.log(c) + (c - 1) * F.log(-z) - F.pow(-z, c))
    raise ValueError(name)


def _log1pexp(x: Column) -> Column:
    """``ln(1 + e^x)`` without overflow."""
    return F.when(x > 30, x).otherwise(F.log1p(F.exp(x)))


def std_ppf(name: str, u: Column, s: list[Column]) -> Column | None:
    """Standard quantile function, or None where it has no closed form."""
    one = F.lit(1.0)
    if name == "cauchy":
        return F.tan(F.lit(math.pi) * (u - 0.5))
    if name == "dweibull":
        c = s[0]
        return F.when(u < 0.5, -F.pow(-F.log(2 * u), one / c)).otherwise(F.pow(-F.log(2 * (one - u)), one / c))
    if name == "expon":
        return -F.log1p(-u)
    if name == "genlogistic":
        c = s[0]
        return -F.log(F.pow(u, -one / c) - 1)
    if name == "gumbel_r":
        return -F.log(-F.log(u))
    if name == "gumbel_l":
        return F.log(-F.log1p(-u))
    if name == "halfnorm":
        return norm_ppf((one + u) / 2)
    if name == "hypsecant":
        return F.log(F.tan(F.lit(math.pi) * u / 2))
    if name == "johnsonsu":
        a, b = s[0], s[1]
        return F.sinh((norm_ppf(u) - a) / b)
    if name == "laplace":
        return F.when(u < 0.5, F.log(2 * u)).otherwise(-F.log(2 - 2 * u))
    if name == "logistic":
        return F.log(u / (one - u))
    if name == "lognorm":
        return F.exp(s[0] * norm_ppf(u))
    if name == "norm":
        return norm_ppf(u)
    if name == "rayleigh":
        return F.sqrt(-2 * F.log1p(-u))
    if name == "uniform":
        return u
    if name == "weibull_min":
        return F.pow(-F.log1p(-u), one / s[0])
    if name == "weibull_max":
        return -F.pow(-F.log(u), one / s[0])
    return None


def _dispatch(family: Column, build, names=None) -> Column:
    """A CASE over family names; only the row's own branch is evaluated."""
    expr = None
    for f in FAMILIES:
        if names is not None and f.name not in names:
            continue
        branch = build(f.name)
        if branch is None:
            continue
        expr = F.when(family == f.name, branch) if expr is None else expr.when(family == f.name, branch)
    return expr


def logpdf(family: Column, x: Column, loc: Column, scale: Column, shapes: Column) -> Column:
    """Log-density of the fitted distribution named in ``family`` at ``x``."""
    z = (x - loc) / scale
    s = [F.try_element_at(shapes, F.lit(1)), F.try_element_at(shapes, F.lit(2))]
    return _dispatch(family, lambda n: std_logpdf(n, z, s)) - F.log(scale)


_SEARCH_EXPR: dict = {}


def _search_logpdf(names: tuple[str, ...]) -> Column:
    """Log-density over the columns ``family, _z, scale, s1, s2``, built once.

    The expression tree is large; building it through the Python API costs
    seconds, while one Column object is reusable by every iteration's plan.
    """
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), names)
    if key not in _SEARCH_EXPR:
        s = [F.col("s1"), F.col("s2")]
        body = _dispatch(F.col("family"), lambda n: std_logpdf(n, F.col("_z"), s), names)
        _SEARCH_EXPR[key] = body - F.log(F.col("scale"))
    return _SEARCH_EXPR[key]


def pdf(family: Column, x: Column, loc: Column, scale: Column, shapes: Column) -> Column:
    """Density (0 outside the support)."""
    return F.coalesce(F.exp(logpdf(family, x, loc, scale, shapes)), F.lit(0.0))


def ppf(family: Column, u: Column, loc: Column, scale: Column, shapes: Column) -> Column:
    """Quantile of the fitted distribution (null for families without a closed form)."""
    s = [F.try_element_at(shapes, F.lit(1)), F.try_element_at(shapes, F.lit(2))]
    return loc + scale * _dispatch(family, lambda n: std_ppf(n, u, s))


# Closed-form fits ------------------------------------------------------------

def closed_form_fits(returns: DataFrame, key: str = "symbol", value: str = "ret") -> DataFrame:
    """norm, laplace, expon, uniform and halfnorm fits per series.

    ``(key, family, shapes, loc, scale, status)``; a zero scale is ``failed``
    with null parameters.
    """
    x = F.col(value)
    base = returns.groupBy(key).agg(
        F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"), F.min(x).alias("mn"), F.max(x).alias("mx"),
        F.median(x).alias("med"))
    extra = returns.join(base.select(key, "med", "mn"), key).groupBy(key).agg(
        F.avg(F.abs(x - F.col("med"))).alias("mad"),
        F.sqrt(F.avg(F.pow(x - F.col("mn"), 2))).alias("rms"))
    s = base.join(extra, key)
    def fit(name: str, loc: Column, scale: Column) -> Column:
        return F.struct(F.lit(name).alias("family"), loc.alias("loc"), scale.alias("scale"))

    rows = F.array(
        fit("norm", F.col("mean"), F.col("sd")),
        fit("laplace", F.col("med"), F.col("mad")),
        fit("expon", F.col("mn"), F.col("mean") - F.col("mn")),
        fit("uniform", F.col("mn"), F.col("mx") - F.col("mn")),
        fit("halfnorm", F.col("mn"), F.col("rms")),
    )
    out = s.select(key, F.inline(rows))
    ok = F.col("scale") > 0
    return out.select(
        key, "family", F.array().cast("array<double>").alias("shapes"),
        F.when(ok, F.col("loc")).alias("loc"), F.when(ok, F.col("scale")).alias("scale"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"))


# Iterative fits --------------------------------------------------------------

def _start(name: str, m: float, sd: float, mn: float, mx: float) -> tuple[float, float, list[float]]:
    """Moment-based starting loc, scale and shapes."""
    if name == "cauchy":
        return m, 0.6745 * sd, []
    if name == "gumbel_r":
        sc = sd * math.sqrt(6) / math.pi
        return m - 0.5772 * sc, sc, []
    if name == "gumbel_l":
        sc = sd * math.sqrt(6) / math.pi
        return m + 0.5772 * sc, sc, []
    if name == "hypsecant":
        return m, 2 * sd / math.pi, []
    if name in ("logistic", "genlogistic"):
        return m, sd * math.sqrt(3) / math.pi, [1.0] if name == "genlogistic" else []
    if name == "rayleigh":
        sc = sd / math.sqrt(2 - math.pi / 2)
        return min(m - sc * math.sqrt(math.pi / 2), mn - 1e-3 * sd), sc, []
    if name == "gennorm":
        return m, sd * math.sqrt(2), [2.0]
    if name == "t":
        return m, sd * math.sqrt(3 / 5), [5.0]
    if name == "johnsonsu":
        return m, sd / 0.569, [0.0, 2.0]
    raise ValueError(name)


def _decode(name: str, theta: list[float], moments: Row) -> tuple[float, float, list[float]]:
    """Location, scale and shapes from free numbers; rayleigh's location stays below the minimum."""
    loc = moments.mn - moments.sd * math.exp(theta[0]) if name == "rayleigh" else moments.m + moments.sd * theta[0]
    scale = moments.sd * math.exp(theta[1])
    if name == "johnsonsu":
        return loc, scale, [theta[2], math.exp(theta[3])]
    return loc, scale, [math.exp(t) for t in theta[2:]]


def _encode(name: str, loc: float, scale: float, shapes: list[float], moments: Row) -> list[float]:
    first = math.log((moments.mn - loc) / moments.sd) if name == "rayleigh" else (loc - moments.m) / moments.sd
    th = [first, math.log(scale / moments.sd)]
    if name == "johnsonsu":
        return th + [shapes[0], math.log(shapes[1])]
    return th + [math.log(v) for v in shapes]


# Spacing of the points from which slope and curvature are taken, and the least
# spacing tried where the likelihood has kinks.
SPACING, LEAST_SPACING = 0.03, 1e-3
# A fit has converged when a further step would gain less than this share.
GAIN = 1e-6


class _Climb:
    """Newton search for the greatest likelihood of one series and family.

    Each round asks for the likelihood at a centre and at points around it,
    which give the slope and curvature there, and so the next centre.
    """

    def __init__(self, theta: list[float]):
        self.best, self.best_ll = np.array(theta), -math.inf
        self.move, self.spacing = np.zeros(len(theta)), SPACING
        axes = np.eye(len(theta))
        self.pairs = list(itertools.combinations(range(len(theta)), 2))
        signs = list(itertools.product((1, -1), repeat=2))
        self.offsets = np.array([0 * axes[0], *axes, *-axes, *(s * axes[i] + t * axes[j] for i, j in self.pairs for s, t in signs)])
        self.status = "running"

    def points(self) -> np.ndarray:
        return self.best + self.move + self.spacing * self.offsets

    def update(self, ll: np.ndarray) -> None:
        """Takes the likelihoods of ``points()``, minus infinity where there is none."""
        points, top = self.points(), int(np.argmax(ll))
        if ll[top] == -math.inf and self.best_ll == -math.inf:
            self.status = "failed"
            return
        least_gain = GAIN * max(abs(self.best_ll if self.best_ll > -math.inf else ll[top]), 1.0)
        if ll[0] < self.best_ll and ll[top] <= self.best_ll + least_gain:  # too far: go a part of the way
            self.move = self.move / 4
            if np.abs(self.move).max() < self.spacing / 4:
                self.move, self.spacing = 0 * self.move, self.spacing / 4
        else:
            step, gain = self._newton(ll)
            if ll[top] > ll[0] + max(gain, least_gain):
                self.best, self.best_ll, self.move = points[top], ll[top], 0 * self.move
                return
            self.best, self.best_ll, self.move = points[0], ll[0], step
            if gain <= least_gain:
                self.status = "ok"
        if self.spacing < LEAST_SPACING:
            self.status = "ok"
        if np.abs(self.best).max() > 20:  # runs off to a limit without a maximum
            self.status = "failed"

    def _newton(self, ll: np.ndarray) -> tuple[np.ndarray, float]:
        """The step to the top of the fitted parabola, at most 1 long, and what it should gain."""
        d, h = len(self.best), self.spacing
        if not np.isfinite(ll).all():
            return 0 * self.best, 0.0 if np.isfinite(ll[0]) else math.inf
        up, down = ll[1 : d + 1], ll[d + 1 : 2 * d + 1]
        slope, bend = (up - down) / (2 * h), np.diag((2 * ll[0] - up - down) / h**2)
        for (i, j), (pp, pm, mp, mm) in zip(self.pairs, ll[2 * d + 1 :].reshape(-1, 4), strict=True):
            bend[i, j] = bend[j, i] = (pm + mp - pp - mm) / (4 * h**2)
        size, axes = np.linalg.eigh(bend)
        size = np.maximum(np.abs(size), 1e-5 * max(np.abs(size).max(), 1e-300))
        along = axes.T @ slope
        step = axes @ (along / size)
        return step / max(1.0, float(np.linalg.norm(step))), float(np.sum(along**2 / size) / 2)


def iterative_fits(returns: DataFrame, key: str = "symbol", value: str = "ret", *, max_rounds: int = 200) -> DataFrame:
    """Maximum likelihood by Newton steps for the iterative families.

    Every round is one job that sums the log-densities of all searches still
    running.  Their state is a few rows per series; the returns never leave
    the executors.  A search that has not converged after ``max_rounds`` is
    ``failed``.
    """
    spark = returns.sparkSession
    names = [f.name for f in FAMILIES if f.kind == "iterative"]
    moments = {r[key]: r for r in returns.groupBy(key).agg(
        F.avg(value).alias("m"), F.stddev_pop(value).alias("sd"), F.min(value).alias("mn"),
        F.max(value).alias("mx")).collect()}
    climbs = {
        (k, name): _Climb(_encode(name, *_start(name, r.m, r.sd, r.mn, r.mx), r))
        for k, r in moments.items() if r.sd is not None and r.sd > 0 for name in names}
    key_type = returns.schema[key].dataType.simpleString()
    data = returns.select(F.col(key), F.col(value).alias("_x"))
    # A few CASE expressions over groups of families: one CASE over every
    # family is too large for generated code and would run interpreted, while
    # one branch per family costs a broadcast each per round.
    lp_exprs = {group: _search_logpdf(group) for group in _SEARCH_GROUPS}
    for _ in range(max_rounds):
        running = {at: c for at, c in climbs.items() if c.status == "running"}
        if not running:
            break
        table = spark.createDataFrame(
            [(k, name, i, float(loc), float(scale), [float(v) for v in shapes])
             for (k, name), climb in running.items() for i, theta in enumerate(climb.points())
             for loc, scale, shapes in [_decode(name, theta, moments[k])]],
            f"{key} {key_type}, family string, cand int, loc double, scale double, shapes array<double>")
        present = {name for _, name in running}
        scored = None
        for group in _SEARCH_GROUPS:
            names_here = [n for n in group if n in present]
            if not names_here:
                continue
            part = data.join(F.broadcast(table.where(F.col("family").isin(*names_here))), key).select(
                key, "family", "cand", "scale",
                ((F.col("_x") - F.col("loc")) / F.col("scale")).alias("_z"),
                F.try_element_at(F.col("shapes"), F.lit(1)).alias("s1"),
                F.try_element_at(F.col("shapes"), F.lit(2)).alias("s2"),
            ).select(key, "family", "cand", lp_exprs[group].alias("lp"))
            scored = part if scored is None else scored.unionByName(part)
        sums = scored.groupBy(key, "family", "cand").agg(
            F.sum("lp").alias("ll"), F.count("lp").alias("valid"), F.count(F.lit(1)).alias("rows")).collect()
        found = {at: np.full(len(c.offsets), -math.inf) for at, c in running.items()}
        for r in sums:
            if r.valid == r.rows and r.ll is not None and math.isfinite(r.ll):
                found[r[key], r.family][r.cand] = r.ll
        for at, climb in running.items():
            climb.update(found[at])
    rows = []
    for k in moments:
        for name in names:
            climb = climbs.get((k, name))
            if climb is None or climb.status != "ok":
                rows.append((k, name, None, None, None, "failed"))
                continue
            loc, scale, shapes = _decode(name, climb.best, moments[k])
            rows.append((k, name, [float(v) for v in shapes], float(loc), float(scale), "ok"))
    return spark.createDataFrame(
        rows, f"{key} {key_type}, family string, shapes array<double>, loc double, scale double, status string")


def unbounded_fits(returns: DataFrame, key: str = "symbol") -> DataFrame:
    """Families with no finite likelihood maximum: failed, with null parameters."""
    names = F.array(*[F.lit(f.name) for f in FAMILIES if f.kind == "unbounded"])
    return returns.select(key).distinct().select(
        key, F.explode(names).alias("family"), F.lit(None).cast("array<double>").alias("shapes"),
        F.lit(None).cast("double").alias("loc"), F.lit(None).cast("double").alias("scale"),
        F.lit("failed").alias("status"))


def fit_distributions(returns: DataFrame, key: str = "symbol", value: str = "ret") -> DataFrame:
    """All twenty families per series, in family order, failures recorded."""
    closed = closed_form_fits(returns, key, value)
    it = iterative_fits(returns, key, value)
    un = unbounded_fits(returns, key)
    cols = [key, "family", "shapes", "loc", "scale", "status"]
    allfits = closed.select(*cols).unionByName(it.select(*cols)).unionByName(un.select(*cols))
    order = F.create_map(*itertools.chain.from_iterable((F.lit(f.name), F.lit(i)) for i, f in enumerate(FAMILIES)))
    return allfits.withColumn("family_order", order[F.col("family")])


def score_fits(fits: DataFrame, histogram: DataFrame, key: str = "symbol") -> DataFrame:
    """SSE between each ok fit's density at bin centres and the histogram density."""
    ok = fits.where(F.col("status") == "ok")
    err = histogram.select(key, "center", F.col("density").alias("hd")).join(ok, key).select(
        key, "family",
        F.pow(F.col("hd") - pdf(F.col("family"), F.col("center"), F.col("loc"), F.col("scale"), F.col("shapes")),
              2).alias("e"))
    sse = err.groupBy(key, "family").agg(F.sum("e").alias("sse"))
    return fits.select(key, "family", "family_order").join(sse, [key, "family"], "left") \
        .select(key, "family", "family_order", "sse")


def best_fits(fits: DataFrame, scores: DataFrame, key: str = "symbol") -> DataFrame:
    """Lowest finite positive SSE per series, earlier family on ties; else norm(0, 1)."""
    good = scores.where(F.col("sse").isNotNull() & ~F.isnan("sse") & (F.col("sse") > 0)
                        & (F.col("sse") != F.lit(float("inf"))))
    pick = good.groupBy(key).agg(F.min(F.struct("sse", "family_order", "family")).alias("b")) \
        .select(key, F.col("b.family").alias("family"), F.col("b.sse").alias("sse"))
    chosen = pick.join(fits.select(key, "family", "shapes", "loc", "scale"), [key, "family"])
    keys = fits.select(key).distinct()
    return keys.join(chosen, key, "left").select(
        key,
        F.coalesce(F.col("family"), F.lit("norm")).alias("family"),
        F.when(F.col("family").isNull(), F.array().cast("array<double>")).otherwise(F.col("shapes")).alias("shapes"),
        F.when(F.col("family").isNull(), F.lit(0.0)).otherwise(F.col("loc")).alias("loc"),
        F.when(F.col("family").isNull(), F.lit(1.0)).otherwise(F.col("scale")).alias("scale"),
        "sse",
        F.when(F.col("family").isNull(), F.lit("fallback")).otherwise(F.lit("ok")).alias("status"),
    )


def describe(best: DataFrame, key: str = "symbol") -> DataFrame:
    """``family(shape=v, ..., loc=v, scale=v)`` with two decimals."""
    names = F.create_map(*itertools.chain.from_iterable(
        (F.lit(f.name), F.array(*[F.lit(s) for s in f.shapes]).cast("array<string>")) for f in FAMILIES))
    shape_names = F.coalesce(names[F.col("family")], F.array().cast("array<string>"))
    vals = F.coalesce(F.col("shapes"), F.array().cast("array<double>"))
    n_pairs = F.least(F.size(shape_names), F.size(vals))
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(n_pairs, F.lit(1))),
                        lambda i: F.format_string("%s=%.2f", F.element_at(shape_names, i), F.element_at(vals, i)))
    pairs = F.when(n_pairs > 0, pairs).otherwise(F.array().cast("array<string>"))
    tail = F.array(F.format_string("loc=%.2f", F.col("loc")), F.format_string("scale=%.2f", F.col("scale")))
    label = F.concat(F.col("family"), F.lit("("), F.array_join(F.concat(pairs, tail), ", "), F.lit(")"))
    return best.select(key, label.alias("label"))
