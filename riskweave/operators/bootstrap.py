"""Bootstrap replicates of VaR and CVaR and their percentile intervals
(Efron, 1979).

Replicate ``b`` repeats scenario ``s`` ``w`` times, ``w`` a Poisson(1) draw
from the hashed uniform of ``'seed:boot:b:s'`` (the Poisson bootstrap, so each
replicate's size varies).  All replicates draw from the same scenarios, which
are therefore put into buckets by value once.  One pass over all draws sums
each replicate's weights per bucket; its k-th smallest value then lies in a
known bucket, and only there are the draws made again and ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.hashing import hashed_uniform, poisson1_from_uniform
from riskweave.operators.tails import rank_bucket, rank_value, with_buckets


def _weight(seed: Column, replicate: Column) -> Column:
    """How often a replicate repeats the scenario of a row."""
    return poisson1_from_uniform(hashed_uniform(seed, F.lit("boot"), replicate, F.col("scenario_id")))


def _spread(pnl: DataFrame) -> DataFrame:
    """Repartition the scenario table so that its draws use every core.

    The draws are the heavy part; the shuffle moves only the ``n`` scenario
    rows.
    """
    parts = pnl.sparkSession.sparkContext.defaultParallelism
    return pnl.repartition(parts) if pnl.rdd.getNumPartitions() < parts else pnl


def bootstrap_replicates(pnl: DataFrame, replicates, seed, alpha, group: tuple[str, ...] = ()) -> DataFrame:
    """Per replicate: ``size``, ``k``, ``var`` (k-th smallest) and ``cvar`` (mean of k smallest).

    ``replicates``, ``seed`` and ``alpha`` are numbers or names of columns of
    ``pnl`` that are constant per group.
    """
    group = list(group)
    count, seed_c, alpha_c = (F.col(x) if isinstance(x, str) else F.lit(x) for x in (replicates, seed, alpha))
    rows = pnl.select(*group, "scenario_id", "pnl", count.alias("_count"), seed_c.alias("_seed"), alpha_c.alias("_alpha"))
    placed = with_buckets(rows, group, "pnl")
    drawn = _spread(placed).select("*", F.explode(F.sequence(F.lit(0), F.col("_count").cast("int") - 1)).alias("replicate"))
    drawn = drawn.withColumn("w", _weight(F.col("_seed"), F.col("replicate")))
    sums = drawn.groupBy(*group, "replicate", "bucket").agg(
        F.sum("w").alias("rows"), F.sum(F.col("w") * F.col("pnl")).alias("total"), F.first("_alpha").alias("_alpha"))
    target = rank_bucket(sums, [*group, "replicate"], F.col("_alpha"))
    again = placed.join(target, [*group, "bucket"]).withColumn("w", _weight(F.col("_seed"), F.col("replicate")))
    measured = rank_value(again.where("w > 0"), [*group, "replicate"], "pnl", "w")
    return measured.select(*group, "replicate", F.col("n").alias("size"), "k", "var", "cvar")


def interval_positions(b: int, p: float) -> tuple[int, int]:
    """Zero-based positions ``int(B p / 2 - 1)`` and ``ceil(B (1 - p / 2))``, clamped."""
    lo = int(b * p / 2 - 1)
    hi = math.ceil(b * (1 - p / 2))
    return min(max(lo, 0), b - 1), min(max(hi, 0), b - 1)


def _position_columns(b: Column, p: Column) -> tuple[Column, Column]:
    lo = (b.cast("double") * p / F.lit(2.0) - F.lit(1.0)).cast("long")
    hi = F.ceil(b.cast("double") * (F.lit(1.0) - p / F.lit(2.0)))

    def clamp(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0)), b - 1)

    return clamp(lo), clamp(hi)


def bootstrap_interval(stats: DataFrame, stat: str, replicates, ci_p, group: tuple[str, ...] = ()) -> DataFrame:
    """Sorted replicate statistics read at the interval positions.

    ``stats`` has one row per ``(*group, replicate)``; the ``B`` values per
    group are bounded by the replicate count and ranked by a window.
    """
    group = list(group)
    b_c = F.col(replicates) if isinstance(replicates, str) else F.lit(int(replicates))
    p_c = F.col(ci_p) if isinstance(ci_p, str) else F.lit(float(ci_p))
    w = Window.partitionBy(*group).orderBy(F.col(stat).asc_nulls_first(), "replicate") if group \
        else Window.orderBy(F.col(stat).asc_nulls_first(), "replicate")
    ranked = stats.select(*group, stat, b_c.alias("_b"), p_c.alias("_p"),
                          (F.row_number().over(w) - 1).alias("_pos"))
    lo, hi = _position_columns(F.col("_b"), F.col("_p"))
    return ranked.groupBy(*group).agg(
        F.max(F.when(F.col("_pos") == lo, F.col(stat))).alias(f"{stat}_lo"),
        F.max(F.when(F.col("_pos") == hi, F.col(stat))).alias(f"{stat}_hi"),
        F.first("_b").cast("int").alias("replicates"),
    )
