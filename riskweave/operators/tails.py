"""Value at Risk and conditional Value at Risk: exact k-th smallest values.

``k = max(round(n * alpha), 1)`` with halves rounded to even; VaR is the k-th
smallest value counting repeats, CVaR the mean of exactly the k smallest.

Exact selection at any scale, with no global sort and no task holding a whole
group:

1. a quantile sketch cuts each group into buckets of about as many rows, so
   extreme values don't crowd the others into one bucket;
2. one aggregation counts rows (or weights) per bucket; a running sum over a
   group's buckets finds the one holding rank k and the count and sum below it;
3. only that bucket is ranked, after equal values were folded into one row.

Rows may carry an integer weight (a multiplicity).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of a group; a power of two, so that halving finds a value's bucket.
BUCKETS = 256
#: The sketch's rank error is at most one in so many rows.
SKETCH_ACCURACY = 16 * BUCKETS


def tail_size(n: Column, alpha: Column) -> Column:
    """``max(round(n * alpha), 1)`` with half-even rounding, as a long."""
    return F.greatest(F.bround(n.cast("double") * alpha, 0), F.lit(1.0)).cast("long")


def with_buckets(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Adds ``bucket``: where ``value`` lies among the quantiles of its group.

    Equal values share a bucket, and larger values never have a smaller one.
    """
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    df = df if keys else df.withColumn("_all", F.lit(0))
    edges = df.groupBy(*(keys or ["_all"])).agg(F.percentile_approx(value, shares, SKETCH_ACCURACY).alias("_edges"))
    # Without keys the edges are a single row.
    placed = df.join(edges, keys) if keys else df.join(F.broadcast(edges), "_all").drop("_all")
    placed, step = placed.withColumn("bucket", F.lit(0)), BUCKETS // 2
    while step:
        above = F.get("_edges", F.col("bucket") + (step - 1)) <= F.col(value)
        placed, step = placed.withColumn("bucket", F.col("bucket") + F.when(above, step).otherwise(0)), step // 2
    return placed.drop("_edges")


def rank_bucket(sums: DataFrame, keys: list[str], alpha: Column) -> DataFrame:
    """The bucket holding rank ``k`` of each group, from ``sums(*keys, bucket, rows, total)``.

    Adds the group's ``n`` and ``k``, and what lies in lower buckets.
    """
    whole = Window.partitionBy(*(keys or [F.lit(0)]))
    lower = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sums.select(
        *keys, "bucket", "rows", F.sum("rows").over(whole).alias("n"),
        F.coalesce(F.sum("rows").over(lower), F.lit(0)).alias("rows_below"),
        F.coalesce(F.sum("total").over(lower), F.lit(0.0)).alias("total_below"), alpha.alias("_alpha"),
    ).withColumn("k", tail_size(F.col("n"), F.col("_alpha")))
    holds = (F.col("rows_below") < F.col("k")) & (F.col("rows_below") + F.col("rows") >= F.col("k"))
    return ranked.where(holds).drop("rows", "_alpha")


def rank_value(rows: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """``n``, ``k``, ``var`` and ``cvar`` of each group from the ``rows`` of its ``rank_bucket``."""
    known = ["n", "k", "rows_below", "total_below"]
    values = rows.groupBy(*keys, *known, F.col(value).alias("var")).agg(F.sum(weight).alias("w"))
    run = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("var").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumns({
        "rows_to": F.col("rows_below") + F.sum("w").over(run),
        "total_to": F.col("total_below") + F.sum(F.col("w") * F.col("var")).over(run),
    })
    # Of the value at rank k, repeats beyond k don't count.
    beyond = F.col("rows_to") - F.col("k")
    hit = values.where((beyond >= 0) & (beyond < F.col("w")))
    return hit.select(*keys, "n", "k", "var", ((F.col("total_to") - beyond * F.col("var")) / F.col("k")).alias("cvar"))


def tail_measures(df: DataFrame, keys: list[str] | tuple[str, ...], value: str, alpha,
                  *, weight: str | None = None) -> DataFrame:
    """Per group of ``keys``: ``n``, ``k``, ``var`` and ``cvar`` of ``value``.

    ``alpha`` is a number or the name of a column that is constant per group.
    Groups without rows do not appear.
    """
    keys = list(keys)
    rows = df.select(
        *keys, F.col(value).cast("double").alias("_v"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"),
        (F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))).alias("_a"),
    ).where("_w > 0")
    placed = with_buckets(rows, keys, "_v")
    sums = placed.groupBy(*keys, "bucket").agg(
        F.sum("_w").alias("rows"), F.sum(F.col("_w") * F.col("_v")).alias("total"), F.first("_a").alias("_a"))
    target = rank_bucket(sums, keys, F.col("_a"))
    # Without keys the bucket is a single row.
    chosen = placed.join(target if keys else F.broadcast(target), [*keys, "bucket"])
    return rank_value(chosen, keys, "_v", "_w")


def value_at_risk(pnl: DataFrame, alpha: float = 0.05, value: str = "pnl") -> DataFrame:
    """One row ``(n, k, var, cvar)``; ``k``, ``var`` and ``cvar`` are null when n = 0."""
    measured = tail_measures(pnl, [], value, alpha).withColumn("_o", F.lit(0))
    empty = pnl.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("k"),
        F.lit(None).cast("double").alias("var"), F.lit(None).cast("double").alias("cvar"),
        F.lit(1).alias("_o"))
    # At most two rows: the measured one, or the empty-input row when none.
    return measured.unionByName(empty).orderBy("_o").limit(1).drop("_o")


def tail_scenarios(pnl: DataFrame, alpha: float) -> DataFrame:
    """The ``scenario_id`` of exactly the ``k`` smallest values; of equal ones the smaller ids count."""
    measured = value_at_risk(pnl, alpha).first()
    if not measured["n"]:
        return pnl.select("scenario_id").limit(0)
    below, equal = (pnl.where(test).select("scenario_id") for test in (F.col("pnl") < measured["var"], F.col("pnl") == measured["var"]))
    wanted, found = measured["k"] - below.count(), equal.count()
    if wanted < found:
        last = value_at_risk(equal, wanted / found, "scenario_id").first()["var"]
        equal = equal.where(F.col("scenario_id") <= last)
    return below.union(equal)


def ranked_tail(df: DataFrame, keys: list[str], value: str, alpha: float) -> DataFrame:
    """Per group ``(n, var, cvar)`` by ranking whole groups.

    Only for groups whose size is bounded by a calendar (per-instrument or
    per-portfolio histories); :func:`tail_measures` handles any size.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    whole = Window.partitionBy(*keys)
    ranked = df.select(
        *keys, value,
        F.row_number().over(w).alias("_r"),
        F.count(F.lit(1)).over(whole).alias("n"),
    ).withColumn("k", tail_size(F.col("n"), F.lit(float(alpha))))
    return ranked.where(F.col("_r") <= F.col("k")).groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("k").alias("k"),
        F.max(value).alias("var"), F.avg(value).alias("cvar"))


def approx_tail(df: DataFrame, keys: list[str], value: str, alpha: float, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``alpha`` quantile per group with rank error about ``n / accuracy``.

    A mergeable quantile sketch per group: one partial aggregation, no sort.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, float(alpha), accuracy).alias("var"))
