"""Approximate nearest neighbours by several shifted space-filling curves.

Each curve orders the vectors by the Hilbert key of a random projection with a
random shift.  Vectors close in space tend to be close on some curve, so a
query is compared with the blocks of keys around its own on every curve; the
best of all curves are merged and ranked by their exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import materialize

CURVES = 10
#: Dimensions of each projection, and bits of a key for each of them.
DIMENSIONS, BITS = 3, 12
#: Share of all vectors in a query's window on one curve.  Vectors without any
#: structure need this much; clustered ones are found in far smaller windows.
WINDOW = 0.3
#: A curve is cut into blocks of so many vectors: as many blocks as
#: ``BLOCKS`` if they have at least ``FEW`` vectors, and more beyond ``MANY``.
BLOCKS, FEW, MANY = 24, 256, 8192
#: Queries that are compared with a block together.
QUERY_BATCH = 4096


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer ``points`` (n, d) below ``2**bits``.

    From the top bit down, a point's cell is named by the Gray code of its
    coordinate bits, after undoing the reflections and exchanges of axes that
    the larger cells have brought.
    """
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k, axis in enumerate(axes):
            reflect = (axis >> level & 1).astype(bool)
            swap = np.where(reflect, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(reflect, axes[0] ^ low, axes[0] ^ swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flip) >> level & 1)
    return keys


def _projections(width: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(seed)
    return draw.normal(size=(CURVES, width, DIMENSIONS)), draw.random((CURVES, DIMENSIONS))


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys (n, CURVES) of unit vectors, with each projection spread evenly over its cube."""
    turns, shifts = _projections(vectors.shape[1])
    keys = []
    for turn, shift in zip(turns, shifts, strict=True):
        spread = 1 / (1 + np.exp(-1.7 * (vectors @ turn)))  # near the normal distribution function
        keys.append(hilbert_keys(((spread + shift) / 2 * (1 << BITS)).astype(np.int64), BITS))
    return np.column_stack(keys)


def _keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``k0``...: curve keys, made unique by bits of the node's hash."""
    for frame in frames:
        found = np.zeros((len(frame), CURVES), np.int64)
        sizes = frame["embedding"].str.len().to_numpy()
        for size in np.unique(sizes):
            vectors = np.array(frame["embedding"][sizes == size].tolist(), float)
            found[sizes == size] = curve_keys(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        spare = 63 - DIMENSIONS * BITS
        found = found << spare | frame.pop("mixed").to_numpy()[:, None] & (1 << spare) - 1
        yield frame.assign(**{f"k{c}": found[:, c] for c in range(CURVES)})


def _compare(nearest: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in frame.groupby(frame["embedding"].str.len()):
            asks, rows = same[same["asks"]], same[~same["asks"]]
            if asks.empty or rows.empty:
                continue
            a, b = (np.array(x["embedding"].tolist(), float) for x in (asks, rows))
            a_size, b_size = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
            most, nodes = min(nearest + 1, len(rows)), rows["node"].to_numpy()
            near = (a @ b.T) / b_size
            least = np.partition(near, len(rows) - most, axis=1)[:, len(rows) - most]
            for k, asked in enumerate(asks["node"]):
                # Of equally near vectors those with the smallest ids count.
                top = np.flatnonzero(near[k] >= least[k] - 1e-12 * a_size[k])
                score = (a[k] * b[top]).sum(axis=1) / (a_size[k] * b_size[top])
                best = np.lexsort((nodes[top], -score))[:most]
                found.append(pd.DataFrame({"asked": asked, "node": nodes[top][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"asked": [], "node": [], "score": []})

    return run


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with a direction: not null, and all components finite and not all zero."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    size = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & (size > 0) & (size < float("inf")))


def search(vectors: DataFrame, queries: DataFrame, nearest: int = 5, window: float = WINDOW) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` by cosine for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; ids name the same vector in both,
    and a query isn't its own neighbour.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, with ties in the order of ``vec_id``.  Null
    and zero vectors and those with null or non-finite components take no
    part.  Equal vectors enter the index once, with their smallest ids, so
    they can't crowd out others.  Every vector is in the index.
    """
    rows = _usable(vectors)
    ranked = rows.withColumn("k", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("k") <= nearest + 1)
    distinct = ranked.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = distinct.select(F.col("ids")[0].alias("node"), "ids", "embedding", F.xxhash64(F.col("ids")[0]).alias("mixed"))
    keys = [f"k{c}" for c in range(CURVES)]
    schema = "node long, ids array<long>, embedding array<float>, " + ", ".join(f"{k} long" for k in keys)
    index = materialize(distinct.mapInPandas(_keys, schema), "curve_keys")

    asked = _usable(queries).withColumnRenamed("vec_id", "query_id").join(index.select("node", "embedding", *keys), "embedding")
    asked = materialize(asked, "asked_vectors")
    size = index.count()
    blocks = max(1, min(BLOCKS, size // FEW), -(-size // MANY))
    half = -(-int(window * blocks) // 2)
    cuts = [k / blocks for k in range(1, blocks)]
    edges = index.approxQuantile(keys, cuts, 0.1 / blocks) if size and cuts else [[]] * CURVES

    def placed(table: DataFrame) -> DataFrame:
        """A row for each curve, with the block that holds the vector's key."""
        passed = lambda c, k: F.filter(F.lit(edges[c]).cast("array<double>"), lambda edge: edge <= F.col(k))
        at = [F.struct(F.lit(c).alias("curve"), F.size(passed(c, k)).alias("block")) for c, k in enumerate(keys)]
        return table.select("node", "embedding", F.explode(F.array(*at)).alias("at")).select("node", "embedding", "at.*")

    nodes = asked.dropDuplicates(["node"])
    batches = -(-nodes.count() // QUERY_BATCH) or 1
    first = F.greatest(F.lit(0), F.least(F.col("block") - half, F.lit(blocks - 2 * half - 1)))
    last = F.least(F.lit(blocks - 1), first + 2 * half)
    visits = placed(nodes).withColumn("block", F.explode(F.sequence(first, last))).withColumn("batch", F.pmod(F.xxhash64("node"), F.lit(batches)).cast("int"))
    stored = placed(index).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    both = visits.withColumn("asks", F.lit(True)).unionByName(stored.withColumn("asks", F.lit(False)))
    found = both.groupBy("curve", "block", "batch").applyInPandas(_compare(nearest), "asked long, node long, score double")

    merged = found.groupBy("asked", "node").agg(F.max("score").alias("score"))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "node")
    merged = merged.withColumn("k", F.row_number().over(best)).where(F.col("k") <= nearest + 1)
    near = merged.join(index.select("node", "ids"), "node").select("asked", "score", F.explode("ids").alias("vec_id"))
    pairs = asked.select("query_id", F.col("node").alias("asked")).join(near, "asked").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= nearest)
