"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Rows are hashed to leaves, ``fanout`` neighbours at a time to parents, and so
on up to one root for each tree; the roots of all trees make a last tree.  A
row's proof holds the siblings met on the way up, so anyone who knows the root
can test a single row.

Places in a tree are fixed first.  The leaves of a tree are then cut into
blocks of ``fanout ** LEVELS``, and windows over a block climb its levels
together: a node stands in the row of its first leaf, its siblings are a fixed
number of rows before and behind, and first children hash their parents.  The
tops of all blocks are the leaves of the next, much smaller round, so a tree
of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import materialize

#: Levels that the windows over one block climb.
LEVELS = 9


def leaf(*fields: str | Column) -> Column:
    """Digest of a row's fields, each as its length in bytes, a colon and its text; ``-`` for null."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's ``place`` in its ``tree``, by ``key``, and the tree's ``total`` of leaves.

    Rows are dealt to tasks by ranges of tree and key.  Each task numbers its
    own rows, and only the sizes of these parts are summed up.
    """
    # Rows with equal keys are told apart, so that they can go to several tasks.
    parts = leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange("tree", "key", "leaf", "copy")
    parts = materialize(parts.withColumn("part", F.spark_partition_id()), "manifest_parts")
    sizes = parts.groupBy("tree", "part").agg(F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    sizes = sizes.select(F.col("tree").alias("t"), F.col("part").alias("p"), before.alias("before"), F.sum("size").over(tree).alias("total"))
    number = F.row_number().over(Window.partitionBy("part", "tree").orderBy("key", "leaf", "copy"))
    numbered = parts.withColumn("place", number - F.lit(1).cast("long"))
    joined = numbered.join(sizes, F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
    return joined.withColumn("place", F.col("place") + F.col("before")).drop("t", "p", "part", "before", "copy")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Adds the ``block`` of each node of ``(tree, place, total, node)``, its ``steps`` there and the block's ``top``."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    rows = nodes.withColumn("block", F.floor(F.col("place") / fanout**LEVELS)).withColumn("top", F.col("node"))
    for level in range(levels):
        width = fanout**level
        slot = F.floor(F.col("place") / width) % fanout
        first = F.col("place") % width == 0
        siblings = [F.when(slot >= k, F.lag("top", k * width).over(block)) for k in range(fanout - 1, 0, -1)]
        later = [F.when(slot + k < fanout, F.lead("top", k * width).over(block)) for k in range(1, fanout)]
        step = F.struct(F.concat_ws("", *siblings).alias("left"), F.concat_ws("", *later).alias("right"))
        # A tree stops growing at its first level with a single node.
        grows = F.col("total") > width
        rows = rows.withColumn(f"step{level}", F.when(first & grows, step))
        parent = F.when(first & (slot == 0), F.sha2(F.concat("top", f"step{level}.right"), 256))
        rows = rows.withColumn("top", F.when(grows, parent).otherwise(F.col("top")))
    # All leaves under a node share its siblings, which stand in its first row.
    below = block.rowsBetween(Window.unboundedPreceding, 0)
    steps = [F.last(f"step{k}", ignorenulls=True).over(below) for k in range(levels)]
    steps = F.array_compact(F.array(*steps)) if steps else F.array().cast("array<struct<left:string,right:string>>")
    rows = rows.withColumns({"steps": steps, "top": F.first("top").over(below)})
    return rows.drop(*(f"step{k}" for k in range(levels)))


def _rounds(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], int]:
    """The leaves of all trees, the tops of their blocks, the tops of blocks of those, and so on.

    Also returns how many levels the last of them need.
    """
    size = fanout**LEVELS
    nodes = materialize(_placed(leaves).withColumn("node", F.col("leaf")), "manifest_leaves")
    largest = nodes.agg(F.max("total")).first()[0] or 0
    rounds = [nodes]
    while largest > size:
        tops = _climb(rounds[-1].select("tree", "place", "total", "node"), fanout, LEVELS).where(F.col("place") % size == 0)
        tops = tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("node"))
        rounds.append(materialize(tops, "manifest_tops"))
        largest = -(-largest // size)
    return rounds, next(k for k in range(LEVELS + 1) if largest <= fanout**k)


def _proven(rounds: list[DataFrame], fanout: int, last_levels: int) -> DataFrame:
    """Each leaf with the ``subroot`` of its tree and the ``steps`` up to it."""
    above = _climb(rounds[-1], fanout, last_levels).withColumnRenamed("top", "subroot")
    for nodes in reversed(rounds[:-1]):
        over = above.select(F.col("tree").alias("t"), F.col("place").alias("p"), F.col("steps").alias("more"), "subroot")
        rows = _climb(nodes, fanout, LEVELS).join(over, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("p")))
        above = rows.withColumn("steps", F.concat("steps", "more"))
    return above


def manifest(rows: DataFrame, tree: str, key: str, carry: tuple[str, ...] = (), fanout: int = 2) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row that has a ``leaf``.

    Each value of the column ``tree`` has its own tree, with leaves in the
    order of ``key``; the trees' roots are joined in the order of ``tree``.
    Nulls come first and count as a value.  ``proof`` holds, level by level,
    the digests to the left and to the right.  Rows with equal keys are leaves
    of their own, in the order of their digests.  Columns named in ``carry``
    are kept; others are left out.
    """
    kept = [F.col(c).alias(f"carried{k}") for k, c in enumerate(carry)]
    leaves = rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), "leaf", *kept)
    rounds, levels = _rounds(leaves, fanout)
    roots = _climb(rounds[-1], fanout, levels).where("place = 0")
    roots = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"))
    tree_rounds, tree_levels = _rounds(roots, fanout)
    above = _proven(tree_rounds, fanout, tree_levels)
    above = above.select(F.col("key").alias("root_of"), F.col("subroot").alias("root"), F.col("steps").alias("last_steps"))
    proofs = _proven(rounds, fanout, levels).join(above, F.col("tree").eqNullSafe(F.col("root_of")))
    names = [F.col(f"carried{k}").alias(c) for k, c in enumerate(carry)]
    return proofs.select(F.col("key").alias(key), *names, "leaf", "subroot", "root", F.concat("steps", "last_steps").alias("proof"))


def folded(leaf_digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the manifest's own if neither was changed."""
    return F.aggregate(proof, leaf_digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
